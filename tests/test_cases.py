"""Hand-computed cases for each threshold and quirk of the models."""

import datetime as dt
from decimal import Decimal

import pytest

from deskpulse import jobs
from deskpulse.operators import agents, quality, sla, staging
from deskpulse.operators.customers import customer_health_history
from deskpulse.plans.metrics import combined_metrics
from deskpulse.plans.models import Models
from tests.builders import rows, sources, ts
from tests.conftest import data_dir


def collect(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_latest_version_wins(spark):
    t = rows(spark, "threads", dict(status="todo", updated_at=ts("2026-09-01 10:00:00")),
             dict(status="done", updated_at=ts("2026-09-02 10:00:00")),
             dict(status="done", updated_at=ts("2026-09-02 10:00:00")))
    assert collect(staging.stg_threads(t), "thread_id", "status") == [("t1", "done")]


def test_late_older_version_never_wins(spark):
    # The older row arrives last in file order.
    t = rows(spark, "threads", dict(status="done", updated_at=ts("2026-09-05 00:00:00")),
             dict(status="todo", updated_at=ts("2026-09-01 00:00:00")))
    assert collect(staging.stg_threads(t), "status") == [("done",)]


def test_spam_judged_on_newest_version(spark):
    c = rows(spark, "customers",
             dict(id="u1", is_spam=False, updated_at=ts("2024-01-01 00:00:00")),
             dict(id="u1", is_spam=True, updated_at=ts("2024-02-01 00:00:00")),
             dict(id="u2", is_spam=None), dict(id="u3", is_spam=False))
    assert collect(staging.stg_customers(c), "customer_id") == [("u3",)]


def test_paying_flags_treat_other_tiers_as_false(spark):
    c = rows(spark, "companies", dict(id="a", tier="pro"), dict(id="b", tier="Pro"),
             dict(id="c", tier=None), dict(id="d", tier="enterprise"))
    got = sorted(collect(staging.stg_companies(c), "company_id", "is_paying", "is_enterprise"))
    assert got == [("a", True, False), ("b", False, False), ("c", False, False), ("d", True, True)]


def test_detected_breach_needs_frt_strictly_above_target(spark):
    t = staging.stg_threads(rows(
        spark, "threads",
        dict(id="t1", company_tier="enterprise", first_response_time_mins=60),
        dict(id="t2", company_tier="enterprise", first_response_time_mins=61),
        dict(id="t3", company_tier="free", first_response_time_mins=9999),
        dict(id="t4", company_tier=None, first_response_time_mins=9999)))
    got = collect(sla.detect_sla_breaches(t), "thread_id", "breach_by_minutes", "target_minutes")
    assert got == [("t2", 1, 60)]
    again = collect(sla.detect_sla_breaches(t), "breach_id")
    assert again == collect(sla.detect_sla_breaches(t), "breach_id")


def test_resolution_buckets_and_open_age(spark):
    ttrs = [60, 61, 480, 1440, 10080, 10081, None]
    src = sources(spark, threads=[dict(id=f"t{i}", resolution_time_mins=v)
                                  for i, v in enumerate(ttrs)]
                  + [dict(id="open", status="todo", resolved_at=None,
                          created_at=ts("2026-09-30 10:59:00"))],
                  companies=[{}], customers=[{}])
    m = Models(src, as_of="2026-09-30 11:01:00")
    got = dict(collect(m.dim_thread, "thread_id", "resolution_bucket"))
    assert [got[f"t{i}"] for i in range(7)] == [
        "within_1h", "within_8h", "within_8h", "within_24h", "within_7d", "over_7d", "over_7d"]
    ages = dict(collect(m.dim_thread, "thread_id", "age_hours_open"))
    assert ages["open"] == 1 and ages["t0"] is None


def test_customer_speed_mean_and_interpolated_p90(spark):
    src = sources(spark, customers=[{}], companies=[{}], tenants=[{}],
                  threads=[dict(id=f"t{i}", first_response_time_mins=v)
                           for i, v in enumerate([1, 2, 4, 10, None])])
    row = Models(src).dim_customer.collect()[0]
    assert row.avg_first_response_time_mins == 4.3
    assert row.p90_first_response_time_mins == 8.2


@pytest.mark.parametrize("escalated,open_,status,expected", [
    (2, 0, "active", "healthy"), (3, 0, "active", "at_risk"),
    (0, 5, "active", "healthy"), (0, 6, "active", "needs_attention"),
    (3, 6, "churned", "churned"),
])
def test_health_status_first_match(spark, escalated, open_, status, expected):
    threads = ([dict(id=f"e{i}", is_escalated=True) for i in range(escalated)]
               + [dict(id=f"o{i}", status="todo") for i in range(open_)])
    src = sources(spark, customers=[dict(status=status)], companies=[{}], tenants=[{}],
                  threads=threads or None)
    assert Models(src).dim_customer.collect()[0].health_status == expected


@pytest.mark.parametrize("last,expected", [
    ("2026-08-02 00:00:00", "healthy"), ("2026-08-01 23:59:59", "idle")])
def test_idle_after_sixty_days(spark, last, expected):
    src = sources(spark, customers=[{}], companies=[{}], tenants=[{}],
                  threads=[dict(created_at=ts(last))])
    assert Models(src, "2026-10-01 00:00:00").dim_customer.collect()[0].health_status == expected


def test_customers_without_threads_are_healthy_or_new(spark):
    src = sources(spark, customers=[dict(id="u1", status="active"), dict(id="u2", status="idle")],
                  companies=[{}], tenants=[{}])
    got = dict(collect(Models(src).dim_customer, "customer_id", "health_status"))
    assert got == {"u1": "healthy", "u2": "new"}


def test_dangling_references_give_nulls(spark):
    src = sources(spark, customers=[dict(company_id="nowhere", tenant_id="nowhere")],
                  companies=[{}], tenants=[{}])
    row = Models(src).dim_customer.collect()[0]
    assert row.company_id is None and row.tenant_id is None and row.company_tier is None


def test_company_without_customers(spark):
    src = sources(spark, companies=[{}])
    row = Models(src).dim_company.collect()[0]
    assert row.total_customers == 0 and row.tenant_count == 0 and row.sla_breach_count == 0
    assert row.customer_churn_rate_pct is None and row.avg_frt_mins is None


@pytest.mark.parametrize("tier,n,flag", [
    ("enterprise", 1, "warning"), ("enterprise", 2, "critical"),
    ("pro", 3, "ok"), ("pro", 4, "warning"), ("starter", 9, "ok")])
def test_risk_flags(spark, tier, n, flag):
    b = rows(spark, "sla_breaches", *[dict(id=f"b{i}", thread_id=f"t{i}", company_tier=tier)
                                      for i in range(n)])
    t = staging.stg_threads(rows(spark, "threads", {}))
    got = sla.fact_sla_performance(staging.stg_sla_breaches(b), t).collect()[0]
    assert got.risk_flag == flag


def test_compliance_is_not_clamped(spark):
    b = rows(spark, "sla_breaches", dict(id="b1", thread_id="x"), dict(id="b2", thread_id="y"))
    one = staging.stg_threads(rows(spark, "threads", {}))
    none = staging.stg_threads(rows(spark, "threads", dict(created_at=ts("2025-01-01 00:00:00"))))
    r1 = sla.fact_sla_performance(staging.stg_sla_breaches(b), one).collect()[0]
    r0 = sla.fact_sla_performance(staging.stg_sla_breaches(b), none).collect()[0]
    assert r1.sla_compliance_pct == -100.0 and r0.sla_compliance_pct is None


def test_rolling_window_counts_active_days_not_calendar_days(spark):
    t = rows(spark, "threads", *[dict(id=f"t{i}", created_at=dt.datetime(2026, 1, 1) +
                                      dt.timedelta(days=10 * i)) for i in range(8)])
    b = rows(spark, "sla_breaches", dict(breached_at=ts("2026-01-02 09:00:00")))
    daily = agents.fact_agent_daily(staging.stg_threads(t), staging.stg_sla_breaches(b))
    got = sorted(collect(daily, "activity_date", "rolling_7d_threads_assigned", "sla_breaches"))
    assert got[-1][1] == 7
    assert sum(r[2] for r in got) == 0


@pytest.mark.parametrize("open_,status", [
    (5, "light"), (6, "normal"), (12, "normal"), (13, "busy"), (20, "busy"), (21, "overloaded")])
def test_workload_classes(spark, open_, status):
    t = rows(spark, "threads", *[dict(id=f"t{i}", status="todo") for i in range(open_)])
    daily = agents.fact_agent_daily(staging.stg_threads(t),
                                    staging.stg_sla_breaches(rows(spark, "sla_breaches", {})))
    assert agents.dim_agent_workload(daily).collect()[0].workload_status == status


def test_checks_on_values_with_repeats_nulls_and_strays(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("z",)], "v string")
    assert collect(quality.check_unique(df, "v"), "value", "n") == [("a", 2)]
    assert quality.check_not_null(df, "v").count() == 1
    assert collect(quality.check_accepted_values(df, "v", ["a"]), "value", "n") == [("z", 1)]


def test_mask_pii_hashes_stored_value_as_is(spark):
    import hashlib
    c = staging.stg_customers(rows(spark, "customers", dict(id="u1", email=" Ada@X.test"),
                                   dict(id="u2", email=None)))
    got = dict(collect(staging.mask_pii(c), "customer_id", "email"))
    assert got == {"u1": hashlib.sha256(" Ada@X.test".encode()).hexdigest(), "u2": None}


def test_health_history_follows_thread_and_user_versions(spark):
    day = "2026-{} 00:00:00".format
    threads = rows(spark, "threads", *[
        dict(id=f"t{i}", status=status, is_escalated=True, created_at=ts(day("06-10")),
             updated_at=ts(day(changed)))
        for i in range(3) for status, changed in (("todo", "06-10"), ("todo", "06-10"),
                                                  ("done", "08-02"))])
    threads = threads.unionByName(rows(
        spark, "threads", dict(id="moved", customer_id="u1", status="todo", is_escalated=False,
                               created_at=ts(day("07-01")), updated_at=ts(day("07-01"))),
        dict(id="moved", customer_id="u2", status="todo", is_escalated=False,
             created_at=ts(day("07-01")), updated_at=ts(day("09-01")))))
    users = rows(spark, "customers",
                 dict(id="u1", created_at=ts(day("05-20")), updated_at=ts(day("06-01"))),
                 dict(id="u1", created_at=ts(day("05-20")), updated_at=ts(day("09-30")),
                      status="churned"))
    got = customer_health_history(staging.shape_customers(users), staging.shape_threads(threads))
    assert [(str(r.month)[:7], r.open_threads, r.escalated_threads, r.health_status)
            for r in got.orderBy("month").collect()] == [
        ("2026-05", 0, 0, "healthy"), ("2026-06", 3, 3, "at_risk"), ("2026-07", 4, 3, "at_risk"),
        ("2026-08", 1, 3, "at_risk"), ("2026-09", 0, 3, "churned")]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_last_month_of_health_history_is_the_current_health(spark, name):
    got = jobs.customer_health_history(spark, data_dir(name)).filter("month = '2026-09-01'")
    want = jobs.dim_customer(spark, data_dir(name)).filter("created_at < '2026-10-01'")
    columns = ["customer_id", "open_threads", "escalated_threads", "last_thread_at",
               "health_status"]
    assert want.count() > 0
    assert got.select(columns).exceptAll(want.select(columns)).count() == 0
    assert want.select(columns).exceptAll(got.select(columns)).count() == 0


def test_metrics_of_several_models_side_by_side(spark):
    m = Models(sources(spark, threads=[dict(id="t1"), dict(id="t2")], companies=[{}],
                       company_monthly_status=[dict(snapshot_month=dt.date(2026, 9, 1)),
                                               dict(snapshot_month=dt.date(2026, 8, 1))]))
    got = combined_metrics({"threads": m.thread_days, "mrr": m.fact_mrr_monthly},
                           ["active_mrr", "thread_volume"], grain="month")
    assert [(str(r.month), float(r.active_mrr), r.thread_volume)
            for r in got.orderBy("month").collect()] == [
        ("2026-08-01", 100.0, None), ("2026-09-01", 100.0, 2)]
