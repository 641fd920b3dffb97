"""Reference SQL (DuckDB) for the build, publication and history jobs, used
by the tests: row counts of the loaded and staged tables, the quality
report, the serving tables and the revenue waterfall from history."""

from __future__ import annotations

from deskpulse.operators import agents, customers, history, quality, revenue, sla, staging, support
from deskpulse.sources.schemas import SOURCE_NAMES

LOAD_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in SOURCE_NAMES)

_STAGED = {
    "stg_companies": staging.STG_COMPANIES_SQL,
    "stg_tenants": staging.STG_TENANTS_SQL,
    "stg_customers": staging.STG_CUSTOMERS_SQL,
    "stg_threads": staging.STG_THREADS_SQL,
    "stg_thread_events": staging.STG_THREAD_EVENTS_SQL,
    "stg_sla_breaches": staging.STG_SLA_BREACHES_SQL,
    "stg_company_snapshots": staging.STG_COMPANY_SNAPSHOTS_SQL,
}

STAGE_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"
    for name, sql in _STAGED.items())


def _with_ym(sql: str, time_col: str) -> str:
    return (f"SELECT *, CAST(year({time_col}) * 100 + month({time_col}) AS INTEGER) AS ym "
            f"FROM ({sql})")


SERVING_THREADS_SQL = _with_ym(staging.STG_THREADS_SQL, "created_at")
SERVING_CUSTOMERS_SQL = _with_ym(staging.STG_CUSTOMERS_SQL, "created_at")
SERVING_BREACHES_SQL = _with_ym(staging.STG_SLA_BREACHES_SQL, "breached_at")

REVENUE_FROM_HISTORY_SQL = revenue.mart_revenue_monthly_sql(
    revenue.fact_mrr_monthly_sql(history.MONTHLY_STATUS_FROM_HISTORY_SQL))

# The checked columns of the cohort table: a row for each month from an account's first.
COHORT_KEYS_SQL = f"""
SELECT DISTINCT date_trunc('month', a.created_at) AS cohort_month, a.company_tier,
                1 AS cohort_size
FROM ({staging.STG_COMPANIES_SQL}) a SEMI JOIN ({staging.STG_COMPANY_SNAPSHOTS_SQL}) m
  ON m.company_id = a.company_id AND m.snapshot_month >= date_trunc('month', a.created_at)
WHERE a.company_tier <> 'free'
"""

_CHECKED_MODELS = {
    "time_spine": "SELECT CAST(range AS DATE) AS date_day FROM range(DATE '2020-01-01', "
                  "DATE '2031-01-01', INTERVAL 1 DAY)",
    "dim_customer": customers.DIM_CUSTOMER_SQL,
    "dim_company": customers.DIM_COMPANY_SQL,
    "fact_thread_measures": support.FACT_THREAD_MEASURES_SQL,
    "fact_sla_performance": sla.FACT_SLA_PERFORMANCE_SQL,
    "fact_agent_daily": agents.FACT_AGENT_DAILY_SQL,
    "dim_agent_workload": agents.DIM_AGENT_WORKLOAD_SQL,
    "fact_mrr_monthly": revenue.FACT_MRR_MONTHLY_SQL,
    "fact_company_cohorts": COHORT_KEYS_SQL,
    "mart_support_monthly": support.MART_SUPPORT_MONTHLY_SQL,
    "mart_revenue_monthly": revenue.MART_REVENUE_MONTHLY_SQL,
    "mart_sla_monthly": sla.MART_SLA_MONTHLY_SQL,
    "mart_customer_health": customers.MART_CUSTOMER_HEALTH_SQL,
}


def _check_sql(c: quality.Check) -> str:
    head = f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.kind}' AS check_name, "
    if c.kind == "not_null":
        return head + f"count(*) FILTER (WHERE {c.column} IS NULL) AS failures FROM {c.model}"
    if c.kind == "unique":
        return head + (f"(SELECT count(*) FROM (SELECT {c.column} FROM {c.model} "
                       f"WHERE {c.column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures")
    values = ", ".join(f"'{v}'" for v in c.values)
    return head + (f"count(DISTINCT {c.column}) FILTER (WHERE {c.column} NOT IN ({values})) "
                   f"AS failures FROM {c.model}")


QUALITY_REPORT_SQL = (
    "WITH " + ",\n".join(f"{name} AS MATERIALIZED ({sql})" for name, sql in _CHECKED_MODELS.items())
    + "\n" + "\nUNION ALL\n".join(_check_sql(c) for c in quality.WAREHOUSE_CHECKS))
