"""Reports over versions and events against SQL that looks everything up anew, and on rows
made up for the tests."""

import datetime as dt

import pytest

from deskpulse import jobs
from deskpulse.operators import (conversations, customers, distributions, hindsight, speed,
                                 support)
from deskpulse.plans import timeline
from deskpulse.plans.models import Models
from deskpulse.streaming import late_replies
from tests.builders import rows, sources, ts
from tests.conftest import assert_same_rows, data_dir, duck_for

QUERIES = {
    jobs.customer_health_history: customers.CUSTOMER_HEALTH_HISTORY_SQL,
    jobs.thread_account_at_creation: hindsight.THREAD_ACCOUNT_AT_CREATION_SQL,
    jobs.support_figures_restated: hindsight.SUPPORT_FIGURES_RESTATED_SQL,
    jobs.speed_percentiles: speed.SPEED_PERCENTILES_SQL,
    jobs.time_to_resolve: speed.TIME_TO_RESOLVE_SQL,
    jobs.agent_sessions: conversations.AGENT_SESSIONS_SQL,
    jobs.thread_reply_waits: conversations.THREAD_REPLY_WAITS_SQL,
    jobs.customer_timeline: timeline.CUSTOMER_TIMELINE_SQL,
    jobs.product_friction_monthly: support.PRODUCT_FRICTION_MONTHLY_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job", QUERIES, ids=lambda job: job.__name__)
def test_report_equals_sql(spark, duck_cache, job, folder):
    folder = data_dir(folder)
    assert_same_rows(job(spark, folder), duck_cache(folder), QUERIES[job])


def test_shifts_between_builds(spark):
    """Two made-up builds: one column moves, one number grows, the rest stays."""
    def build(regions, sizes):
        df = spark.createDataFrame(list(zip(regions, sizes, [True] * len(sizes))),
                                   "region string, size double, flag boolean")
        return distributions.column_distributions({"m": df})

    old = build(["a", "a", "b", None], [1.0, 2.0, None, 4.0])
    same = distributions.distribution_shifts(old, old).collect()
    assert {(r.column_name, r.shift, r.is_shifted) for r in same} == {
        ("region", 0.0, False), ("size", 0.0, False), ("flag", 0.0, False)}
    new = build(["a", "b", "b", "c"], [3.0, 3.0, 3.0, 4.0])
    got = {r.column_name: (r.old_rows, r.new_rows, r.shift, r.is_shifted)
           for r in distributions.distribution_shifts(old, new).collect()}
    assert got == {"region": (4, 4, 0.5, True), "size": (4, 4, 0.75, True), "flag": (4, 4, 0.0, False)}
    none = distributions.distribution_shifts(old, build([], [])).collect()
    assert {(r.old_rows, r.new_rows, r.shift, r.is_shifted) for r in none} == {(4, 0, None, False)}


def test_shift_report_covers_three_dimensions(spark):
    got = jobs.build_shift_report(spark, data_dir("sf0.001")).collect()
    assert {r.model for r in got} == {"dim_company", "dim_customer", "dim_thread"}
    assert all(0 <= r.shift <= 1 and r.is_shifted == (r.shift > 0.1) for r in got)


def test_open_threads_count_until_now(spark):
    """Worked by hand: resolved after 10, 20 and 60 minutes, open since 30 and 100."""
    def thread(i, mins=None, age=None):
        return dict(id=f"t{i}", status="done" if mins else "todo", resolution_time_mins=mins,
                    created_at=ts("2026-09-30 00:00:00") if mins else
                    ts("2026-10-01 00:00:00") - dt.timedelta(minutes=age))
    staged = Models(sources(spark, threads=[thread(1, 10), thread(2, 20), thread(3, age=30),
                                            thread(4, 60), thread(5, age=100)])).stg_threads
    got = speed.time_to_resolve(staged).first()
    # 4/5, then 3/5, then half of that.
    assert (got.threads, got.resolved_threads, got.median_mins, got.p90_mins) == (5, 3, 60, None)
    assert got.open_after_1d_pct == 30.0


def test_waits_over_midnight_and_several_messages_in_a_row(spark):
    def event(i, at, kind, actor="user"):
        return dict(id=f"e{i}", event_type=kind, actor_type=actor, occurred_at=ts(f"2026-09-{at}"))
    ask, answer = "message_received", "message_sent"
    log = [event(0, "01 08:00:00", answer), event(1, "01 10:00:00", ask, "customer"),
           event(2, "01 10:30:00", ask, "customer"), event(3, "01 11:00:00", answer),
           event(4, "01 11:05:00", answer), event(5, "01 23:00:00", ask, "customer"),
           event(6, "02 12:00:00", ask, "customer"), event(7, "03 01:00:00", answer, "machine"),
           event(8, "03 02:00:00", answer), event(9, "04 09:00:00", ask, "customer")]
    staged = Models(sources(spark, thread_events=log + log[3:6])).stg_thread_events
    got = conversations.thread_reply_waits(staged).first()
    assert (got.answered_waits, got.mean_wait_mins, got.longest_wait_mins) == (2, (60 + 1620) / 2, 1620)
    assert got.waiting_since == ts("2026-09-04 09:00:00")


def test_other_dimensions_of_speed(spark):
    m = Models.from_folder(spark, data_dir("sf0.001"))
    dims = ("priority", "region", "label", "company_id")
    counts = speed.daily_speed_counts(m.fact_threads, dims)
    got = speed.speed_percentiles(counts, ("priority",), ("month",)).where("priority is null")
    want = speed.speed_percentiles(speed.daily_speed_counts(m.thread_days), (), ("month",))
    columns = want.columns
    assert sorted(got.select(columns).collect()) == sorted(want.collect())


@pytest.mark.parametrize("order", [1, -1])
def test_alerts_come_without_a_reply_and_go_with_a_late_one(spark, tmp_path, order):
    def at(text):
        return ts(f"2026-09-01 {text}")
    threads = [dict(id="t1", created_at=at("10:00:00")), dict(id="t2", created_at=at("10:00:00")),
               dict(id="t2", created_at=at("10:00:00"), company_tier="free", updated_at=at("20:00:00")),
               dict(id="t3", created_at=at("10:00:00"), company_tier="free")]
    events = [dict(id="e1", thread_id="t1", occurred_at=at("10:30:00")),
              dict(id="e2", thread_id="t2", occurred_at=at("11:30:00")),
              dict(id="e3", thread_id="unknown", occurred_at=at("12:00:00"), event_type="note_created")]
    batches = [([t], []) for t in threads] + [([], [e]) for e in reversed(events)]
    path, seen = str(tmp_path / "alerts"), []
    for number, (t, e) in enumerate(batches[::order]):
        made = sources(spark, threads=t, thread_events=e)
        for _ in range(2):
            late_replies.fold_events(spark, path, made["threads"].withColumnRenamed("id", "thread_id"),
                                     made["thread_events"], ("s", number))
        seen.append(sorted(r.thread_id for r in late_replies.late_first_replies(spark, path).collect())
                    if "latest" in late_replies.PartStore(spark, path).state else [])
    if order == 1:
        assert seen[4:] == [["t1", "t2"], ["t1", "t2"], ["t2"]]
    assert seen[-1] == ["t2"]
    for name, made in (("threads", threads), ("thread_events", events)):
        rows(spark, name, *made).write.parquet(f"{tmp_path}/{name}.parquet")
    folder = data_dir("odd")
    con = duck_for(folder)
    for name in ("threads", "thread_events"):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS FROM read_parquet('{tmp_path}/{name}.parquet/*.parquet')")
    assert_same_rows(late_replies.late_first_replies(spark, path), con, late_replies.LATE_FIRST_REPLIES_SQL)


def test_a_look_up_reads_one_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(timeline, "BUCKET_BYTES", 5_000)
    sources_read = Models.from_folder(spark, data_dir("sf0.001")).sources
    path = str(tmp_path / "t")
    buckets = timeline.store_timelines(timeline.customer_records(sources_read), path)
    found = timeline.customer_timeline(spark, path, buckets, sources_read["customers"].first().id)
    assert buckets > 4 and found.count() > 0 and len(found.inputFiles()) > 1
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(customer_id" in plan
    assert timeline.customer_timeline(spark, path, buckets, "nobody").count() == 0
