"""Small hand-built source rows for unit tests. Every value here is made up
for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from deskpulse.sources.schemas import SOURCE_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


DEFAULTS = {
    "companies": dict(id="c1", name="Acme", tier="enterprise", domain_name="acme.test",
                      region="eu-west", is_active=True, mrr_usd=1000,
                      created_at=ts("2024-01-05 00:00:00"), updated_at=ts("2024-01-05 00:00:00")),
    "tenants": dict(id="w1", external_id="tnt_1", company_id="c1", name="Main", tier="enterprise",
                    created_at=ts("2024-01-05 00:00:00"), updated_at=ts("2024-01-05 00:00:00")),
    "customers": dict(id="u1", full_name="Ada Test", short_name="Ada", email="ada@acme.test",
                      company_id="c1", tenant_id="w1", company_tier="enterprise", is_spam=False,
                      status="active", created_at=ts("2024-02-01 00:00:00"),
                      updated_at=ts("2024-02-01 00:00:00")),
    "threads": dict(id="t1", external_id="th_1", customer_id="u1", company_id="c1",
                    tenant_id="w1", company_tier="enterprise", title="Login fails",
                    status="done", status_detail=None, priority="normal", channel="email",
                    label="bug", assigned_agent_id="a1", assigned_agent_name="Agent One",
                    first_response_time_mins=10, resolution_time_mins=100, message_count=3,
                    is_escalated=False, created_at=ts("2026-09-01 10:00:00"),
                    updated_at=ts("2026-09-01 12:00:00"), resolved_at=ts("2026-09-01 11:40:00")),
    "thread_events": dict(id="e1", thread_id="t1", customer_id="u1", company_id="c1",
                          event_type="message_sent", actor_type="user", actor_id="a1",
                          payload_summary=None, occurred_at=ts("2026-09-01 10:05:00")),
    "sla_breaches": dict(id="b1", thread_id="t1", customer_id="u1", company_id="c1",
                         company_tier="enterprise", sla_type="first_response_time",
                         target_minutes=60, actual_minutes=90, breach_by_minutes=30,
                         priority="normal", channel="email", assigned_agent_id="a1",
                         assigned_agent_name="Agent One", breached_at=ts("2026-09-01 10:00:00")),
    "company_monthly_status": dict(company_id="c1", snapshot_month=dt.date(2026, 1, 1),
                                   company_tier="pro", is_active=True,
                                   mrr_usd=Decimal("100.000")),
}


def rows(spark, name: str, *overrides: dict):
    schema = SOURCE_SCHEMAS[name]
    data = []
    for o in overrides:
        row = dict(DEFAULTS[name])
        row.update(o)
        data.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(data, schema)


def sources(spark, **tables):
    """All seven sources; tables not given hold no rows."""
    out = {}
    for name in SOURCE_SCHEMAS:
        given = tables.get(name)
        out[name] = rows(spark, name, *given) if given else spark.createDataFrame(
            [], SOURCE_SCHEMAS[name])
    return out
