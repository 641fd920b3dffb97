"""Declared schemas of the seven raw exports. Types are never inferred."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               StringType, StructField, StructType, TimestampType)


def _schema(spec: str) -> StructType:
    kinds = {"string": StringType(), "int": IntegerType(), "bool": BooleanType(),
             "ts": TimestampType(), "date": DateType(), "money": DecimalType(18, 3)}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


COMPANIES = _schema(
    "id string, name string, tier string, domain_name string, region string, "
    "is_active bool, mrr_usd int, created_at ts, updated_at ts")

TENANTS = _schema(
    "id string, external_id string, company_id string, name string, tier string, "
    "created_at ts, updated_at ts")

CUSTOMERS = _schema(
    "id string, full_name string, short_name string, email string, company_id string, "
    "tenant_id string, company_tier string, is_spam bool, status string, "
    "created_at ts, updated_at ts")

THREADS = _schema(
    "id string, external_id string, customer_id string, company_id string, tenant_id string, "
    "company_tier string, title string, status string, status_detail string, priority string, "
    "channel string, label string, assigned_agent_id string, assigned_agent_name string, "
    "first_response_time_mins int, resolution_time_mins int, message_count int, "
    "is_escalated bool, created_at ts, updated_at ts, resolved_at ts")

THREAD_EVENTS = _schema(
    "id string, thread_id string, customer_id string, company_id string, event_type string, "
    "actor_type string, actor_id string, payload_summary string, occurred_at ts")

SLA_BREACHES = _schema(
    "id string, thread_id string, customer_id string, company_id string, company_tier string, "
    "sla_type string, target_minutes int, actual_minutes int, breach_by_minutes int, "
    "priority string, channel string, assigned_agent_id string, assigned_agent_name string, "
    "breached_at ts")

COMPANY_MONTHLY_STATUS = _schema(
    "company_id string, snapshot_month date, company_tier string, is_active bool, mrr_usd money")

SOURCE_SCHEMAS: dict[str, StructType] = {
    "companies": COMPANIES,
    "tenants": TENANTS,
    "customers": CUSTOMERS,
    "threads": THREADS,
    "thread_events": THREAD_EVENTS,
    "sla_breaches": SLA_BREACHES,
    "company_monthly_status": COMPANY_MONTHLY_STATUS,
}

SOURCE_NAMES = tuple(SOURCE_SCHEMAS)
