"""A refreshed warehouse equals a full build over all rows that arrived. The
rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from deskpulse.plans.models import Models
from deskpulse.sources import keys, parts, versions
from deskpulse.sources.parts import PartStore
from deskpulse.streaming import warehouse
from tests.builders import rows, sources, ts


def first_rows():
    threads = [dict(id=f"t{i}", company_id=f"c{i % 3}", customer_id=f"u{i % 4}",
                    assigned_agent_id=f"a{i % 2}", created_at=ts("2026-07-01") + dt.timedelta(days=4 * i),
                    updated_at=ts("2026-09-20"), resolution_time_mins=60 * i) for i in range(16)]
    return {
        "companies": [dict(id=f"c{i}", name=f"Co {i}") for i in range(3)],
        "tenants": [dict(id="w1"), dict(id="w2", name="Second")],
        "customers": [dict(id=f"u{i}", company_id=f"c{i % 3}") for i in range(4)],
        "threads": threads,
        "sla_breaches": [dict(id="b1", thread_id="t1", company_id="c1", breached_at=ts("2026-07-05"))],
        "company_monthly_status": [dict(company_id=f"c{i}", snapshot_month=dt.date(2026, m, 1))
                                   for i in range(3) for m in (7, 8)],
    }


CHANGES = {
    "a thread moves to another month, account, user and agent": {
        "threads": [dict(id="t1", company_id="c2", customer_id="u3", assigned_agent_id="a9",
                         created_at=ts("2026-09-03"), updated_at=ts("2026-09-25"))]},
    "an account gets a new name and tier": {
        "companies": [dict(id="c1", name="Renamed", tier="pro", updated_at=ts("2026-09-01"))]},
    "a user becomes spam and another one is new": {
        "customers": [dict(id="u1", company_id="c1", is_spam=True, updated_at=ts("2026-09-01")),
                      dict(id="u9", created_at=ts("2026-05-05"))]},
    "a workspace is renamed": {"tenants": [dict(id="w1", name="Other", updated_at=ts("2026-09-01"))]},
    "late and repeated versions change nothing": {
        "threads": [dict(id="t2", company_id="c0", status="todo", created_at=ts("2026-07-09"),
                         updated_at=ts("2026-07-10")), first_rows()["threads"][3]]},
    "repeated log rows count again": {
        "sla_breaches": first_rows()["sla_breaches"] * 2,
        "company_monthly_status": [dict(company_id="c0", snapshot_month=dt.date(2026, 8, 1)),
                                   dict(company_id="c1", snapshot_month=dt.date(2026, 9, 1),
                                        is_active=False, mrr_usd=Decimal(0))]},
}


def arrive(spark, folder, batch, number=None):
    made = sources(spark, **{name: batch.get(name, []) for name in warehouse.FOLDED})
    warehouse.fold_in(spark, folder, made, batch=None if number is None else ("s", number))


def assert_like_full_build(spark, folder, *batches):
    everything = {name: [r for b in batches for r in b.get(name, [])] for name in warehouse.FOLDED}
    full = Models(sources(spark, **everything))
    for name in warehouse.MODEL_MONTHS:
        stored = warehouse.read_model(spark, folder, name)
        built = getattr(full, name)
        assert stored.columns == built.columns
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, built.collect())), name


def test_every_table_follows_all_changes(spark, tmp_path):
    folder, seen = str(tmp_path), [first_rows()]
    arrive(spark, folder, seen[0], 0)
    for number, change in enumerate(CHANGES.values(), 1):
        arrive(spark, folder, change, number)
        seen.append(change)
        arrive(spark, folder, change, number)
    assert_like_full_build(spark, folder, *seen)


def test_rows_may_arrive_backwards_and_a_stop_loses_nothing(spark, tmp_path, monkeypatch):
    folder, batches = str(tmp_path), [*reversed(CHANGES.values()), first_rows()]
    merged = {name: [r for b in batches[:3] for r in b.get(name, [])] for name in warehouse.FOLDED}
    arrive(spark, folder, merged, 0)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(parts.versions, "commit", stop)
    rest = {name: [r for b in batches[3:] for r in b.get(name, [])] for name in warehouse.FOLDED}
    with pytest.raises(KeyboardInterrupt):
        arrive(spark, folder, rest, 1)
    monkeypatch.undo()
    monkeypatch.setattr(keys, "BUCKET_KEYS", 3)
    arrive(spark, folder, rest, 1)
    assert PartStore(spark, folder).state["tables"]["threads_keys"]["buckets"] > 1
    assert_like_full_build(spark, folder, *batches)


def test_untouched_months_are_not_written(spark, tmp_path):
    folder = str(tmp_path)
    arrive(spark, folder, first_rows())
    before = versions.current(spark, folder)["tables"]
    arrive(spark, folder, {"threads": [dict(id="new", company_id="c1", customer_id="u2",
                                            assigned_agent_id="a7", created_at=ts("2026-08-30"))]})
    after = versions.current(spark, folder)["tables"]
    for name in ("threads", "fact_threads", "dim_thread", "fact_thread_measures", "fact_agent_daily",
                 "mart_support_monthly"):
        changed = {m for m, f in after[name]["parts"].items() if before[name]["parts"].get(m) != f}
        assert changed == {"202608"}, name
    for name in ("fact_mrr_monthly", "fact_company_cohorts", "sla_breaches", "companies"):
        assert after[name]["parts"] == before[name]["parts"]


def test_streams_fold_each_file_once(spark, tmp_path):
    data = first_rows()
    dirs = {name: f"{tmp_path}/in/{name}" for name in warehouse.FOLDED}
    for name, folder in dirs.items():
        rows(spark, name, *data[name]).coalesce(1).write.parquet(folder)
    args = (spark, dirs, f"{tmp_path}/w", f"{tmp_path}/c")
    warehouse.refresh_warehouse(*args)
    change = CHANGES["an account gets a new name and tier"]
    rows(spark, "companies", *change["companies"]).coalesce(1).write.mode("append").parquet(
        dirs["companies"])
    warehouse.refresh_warehouse(*args)
    warehouse.refresh_warehouse(*args)
    assert_like_full_build(spark, f"{tmp_path}/w", data, change)
