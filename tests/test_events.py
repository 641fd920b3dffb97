import pytest

from deskpulse import jobs
from deskpulse.operators import events, sla
from tests.builders import rows, ts
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("event_activity_daily", events.EVENT_ACTIVITY_DAILY_SQL),
    ("event_response_times", events.EVENT_RESPONSE_TIMES_SQL),
    ("agent_event_activity", events.AGENT_EVENT_ACTIVITY_SQL),
    ("breach_reconciliation", sla.BREACH_RECONCILIATION_SQL),
    ("agent_response_sla", sla.AGENT_RESPONSE_SLA_SQL),
])
def test_event_queries_match_sql(spark, duck_cache, folder, name, sql):
    path = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck_cache(path), sql)


def test_repeated_events_count_once(spark):
    from deskpulse.operators.staging import stg_thread_events
    e = rows(spark, "thread_events", dict(id="e1"), dict(id="e1"),
             dict(id="e2", event_type="thread_escalated", actor_type="machine",
                  occurred_at=ts("2026-09-01 11:00:00")))
    got = events.event_activity_daily(stg_thread_events(e)).collect()[0]
    assert (got.events, got.active_threads, got.messages_sent, got.escalations,
            got.automated_events) == (2, 1, 1, 1, 1)


def test_reconciliation_sides(spark):
    from deskpulse.operators.staging import stg_sla_breaches, stg_threads
    t = stg_threads(rows(spark, "threads",
                         dict(id="both", first_response_time_mins=90),
                         dict(id="derived_only", first_response_time_mins=61),
                         dict(id="reported_only", first_response_time_mins=10),
                         dict(id="neither", first_response_time_mins=5)))
    b = stg_sla_breaches(rows(spark, "sla_breaches", dict(id="b1", thread_id="both"),
                              dict(id="b1", thread_id="both"),
                              dict(id="b2", thread_id="reported_only"),
                              dict(id="b3", thread_id="gone")))
    got = sla.breach_reconciliation(t, b).collect()[0]
    assert (got.threads, got.derived_breaches, got.reported_breaches, got.both,
            got.only_derived, got.only_reported) == (4, 2, 2, 1, 1, 1)


def test_response_sla_counts_only_tiers_with_targets(spark):
    from deskpulse.operators.staging import stg_threads
    t = stg_threads(rows(spark, "threads",
                         dict(id="a", company_tier="enterprise", first_response_time_mins=60),
                         dict(id="b", company_tier="enterprise", first_response_time_mins=61),
                         dict(id="c", company_tier="free", first_response_time_mins=5),
                         dict(id="d", status="todo", first_response_time_mins=None)))
    got = sla.agent_response_sla(t).collect()[0]
    assert (got.threads_assigned, got.threads_responded, got.threads_with_target,
            got.within_target, got.within_target_pct) == (4, 3, 2, 1, 50.0)
