"""Daily backlog, retention against signup MRR, references and metrics of several facts."""

import datetime as dt
from decimal import Decimal

import pytest

from deskpulse import jobs
from deskpulse.operators import agents, quality, staging
from deskpulse.plans.models import Models
from tests.builders import rows, sources, ts
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backlog_equals_the_state_of_every_day(spark, duck_cache, folder):
    folder = data_dir(folder)
    assert_same_rows(jobs.agent_backlog_daily(spark, folder), duck_cache(folder),
                     agents.AGENT_BACKLOG_DAILY_SQL)


def test_reopened_thread_counts_again(spark):
    day = lambda d, h=12: ts(f"2026-09-{d:02d} {h}:00:00")
    versions = [dict(created_at=day(1), updated_at=day(d), status=s, assigned_agent_id=a)
                for d, s, a in [(3, "done", "a1"), (5, "todo", "a2"), (5, "todo", "a2"), (7, "done", "a2")]]
    got = agents.agent_backlog_daily(staging.shape_threads(rows(spark, "threads", *versions))).collect()
    assert sorted((r.activity_date.day, r.agent_id, r.open_threads) for r in got) == [
        (1, "a1", 1), (2, "a1", 1), (5, "a2", 1), (6, "a2", 1)]


def test_references_are_counted(spark):
    m = Models(sources(spark, companies=[dict()], tenants=[dict(), dict(id="w2", company_id="C1")],
                       customers=[dict(), dict(id="u2", is_spam=True)],
                       threads=[dict(), dict(id="t2", customer_id="u2"), dict(id="t3", customer_id="u2"),
                                dict(id="t4", customer_id=None)]))
    tables = {f"stg_{n}": getattr(m, f"stg_{n}") for n in (
        "companies", "tenants", "customers", "threads", "thread_events", "sla_breaches",
        "company_snapshots")}
    got = {(r.model, r.column_name): tuple(r)[3:] for r in quality.relationship_report(tables).collect()}
    assert len(got) == 13
    assert got["stg_tenants", "company_id"] == (2, 0, 1, 1)
    assert got["stg_threads", "customer_id"] == (4, 1, 2, 1)
    assert got["stg_thread_events", "thread_id"] == (0, 0, 0, 0)


def test_metrics_side_by_side_equal_single_requests(spark):
    folder = data_dir("sf0.001")
    both = {(r.month, r.company_tier): r for r in jobs.metrics_across_facts(spark, folder).collect()}
    alone = jobs.metric_logo_churn_rate(spark, folder).collect()
    assert alone and all(both[r.month, r.company_tier].logo_churn_rate == r.logo_churn_rate for r in alone)
    with pytest.raises(ValueError, match="sliced"):
        jobs.metrics_across_facts(spark, folder, by=("channel",))
