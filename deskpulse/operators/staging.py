"""Staging: typed, renamed and deduplicated views of the raw exports.

Versioned sources (accounts, workspaces, users, threads) keep the newest
version per id; logs (events, breaches, monthly status) keep every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.exprs import month_start, week_start


def latest_by_key(df: DataFrame, key: str | Sequence[str], version: str,
                  tie_break: Sequence[Column] = ()) -> DataFrame:
    """Keep the row with the greatest ``version`` per key.

    Rows equal in key and version are copies, so which copy survives does not
    matter; ``tie_break`` orders them when it does. A NULL version never wins
    over a real one. Spark plans ``row_number() == 1`` as a group limit that
    also runs before the shuffle, so only one row per key and map task moves.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last(), *tie_break)
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .filter(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def shape_companies(companies: DataFrame) -> DataFrame:
    """Rename account rows and add the paying and enterprise flags, row by row."""
    return companies.select(
        F.col("id").alias("company_id"),
        F.col("name").alias("company_name"),
        "domain_name",
        F.col("tier").alias("company_tier"),
        "region", "is_active", "mrr_usd",
        F.coalesce(F.col("tier").isin("enterprise", "pro"), F.lit(False)).alias("is_paying"),
        F.coalesce(F.col("tier") == "enterprise", F.lit(False)).alias("is_enterprise"),
        "created_at", "updated_at")


def stg_companies(companies: DataFrame) -> DataFrame:
    """Current account state with paying and enterprise flags."""
    return latest_by_key(shape_companies(companies), "company_id", "updated_at")


def shape_tenants(tenants: DataFrame) -> DataFrame:
    """Rename workspace rows."""
    return tenants.select(
        F.col("id").alias("tenant_id"), "external_id", "company_id",
        F.col("name").alias("tenant_name"), F.col("tier").alias("company_tier"),
        "created_at", "updated_at")


def stg_tenants(tenants: DataFrame) -> DataFrame:
    """Current workspaces, renamed."""
    return latest_by_key(shape_tenants(tenants), "tenant_id", "updated_at")


def shape_customers(customers: DataFrame) -> DataFrame:
    """Rename user rows and add status flags and the signup cohort month, row by row."""
    return customers.select(
        F.col("id").alias("customer_id"), "full_name", "short_name", "email", "company_id",
        "tenant_id", "company_tier", "is_spam", "status",
        (F.col("status") == "active").alias("is_active"),
        (F.col("status") == "churned").alias("is_churned"),
        "created_at", "updated_at", month_start("created_at").alias("cohort_month"))


def known_clean() -> Column:
    """Whether a user's spam flag is exactly false; never NULL."""
    return F.coalesce(~F.col("is_spam"), F.lit(False))


def not_spam(df: DataFrame) -> DataFrame:
    """Keep users whose spam flag is exactly false (true or NULL drops them)."""
    return df.filter(F.col("is_spam") == F.lit(False))


def stg_customers(customers: DataFrame) -> DataFrame:
    """Current end users: newest version per id, then spam (true or NULL) removed.

    Spam is judged on the newest version only, so a user flagged later
    disappears even when older versions were clean.
    """
    return not_spam(latest_by_key(shape_customers(customers), "customer_id", "updated_at"))


def shape_threads(threads: DataFrame) -> DataFrame:
    """Rename thread rows and add resolution, priority and assignment flags
    and the creation week and month, row by row."""
    return threads.select(
        F.col("id").alias("thread_id"), "external_id", "customer_id", "company_id", "tenant_id",
        "company_tier", "title", "status", "status_detail", "priority", "channel", "label",
        "assigned_agent_id", "assigned_agent_name", "first_response_time_mins",
        "resolution_time_mins", "message_count",
        (F.col("status") == "done").alias("is_resolved"),
        "is_escalated",
        F.col("priority").isin("urgent", "high").alias("is_high_priority"),
        F.col("assigned_agent_id").isNotNull().alias("is_assigned"),
        "created_at", "updated_at", "resolved_at",
        week_start("created_at").alias("created_week"),
        month_start("created_at").alias("created_month"))


def stg_threads(threads: DataFrame) -> DataFrame:
    """Current threads: newest version per id (by ``updated_at`` only, never
    by arrival order) with resolution, priority and assignment flags."""
    return latest_by_key(shape_threads(threads), "thread_id", "updated_at")


def stg_thread_events(thread_events: DataFrame) -> DataFrame:
    """The event log renamed; the free-text payload is dropped; no deduplication."""
    return thread_events.select(
        F.col("id").alias("event_id"), "thread_id", "customer_id", "company_id",
        "event_type", "actor_type", "actor_id", "occurred_at")


def stg_sla_breaches(sla_breaches: DataFrame) -> DataFrame:
    """The breach log with breach week and month; every row kept."""
    return sla_breaches.select(
        F.col("id").alias("breach_id"), "thread_id", "customer_id", "company_id",
        "company_tier", "sla_type", "target_minutes", "actual_minutes", "breach_by_minutes",
        "priority", "channel", "assigned_agent_id", "assigned_agent_name", "breached_at",
        week_start("breached_at").alias("breach_week"),
        month_start("breached_at").alias("breach_month"))


def stg_company_snapshots(company_monthly_status: DataFrame) -> DataFrame:
    """Monthly account status rows as delivered; every row kept."""
    return company_monthly_status.select(
        "company_id", F.col("snapshot_month").cast("date").alias("snapshot_month"),
        "company_tier", "is_active", F.col("mrr_usd").cast("decimal(18,3)").alias("mrr_usd"))


def mask_pii(df: DataFrame, columns: Sequence[str] = ("email",), mode: str = "hash") -> DataFrame:
    """Hide personal columns before export.

    ``hash`` replaces each value by the SHA-256 digest of its UTF-8 bytes as 64
    lower-case hex characters (NULL stays NULL, no trimming or case folding);
    ``drop`` removes the columns.
    """
    if mode == "drop":
        return df.drop(*columns)
    if mode != "hash":
        raise ValueError(f"unknown mode {mode!r}")
    return df.withColumns({c: F.sha2(F.col(c), 256) for c in columns})


# Reference SQL (DuckDB) over the raw tables, used by the tests. Instants are
# turned into UTC wall-clock timestamps first, so calendar arithmetic does not
# depend on the database's time zone setting.
def _utc(name: str) -> str:
    return f"{name} AT TIME ZONE 'UTC' AS {name}"


STG_COMPANIES_SQL = f"""
SELECT id AS company_id, name AS company_name, domain_name, tier AS company_tier, region,
       is_active, mrr_usd, coalesce(tier IN ('enterprise', 'pro'), false) AS is_paying,
       coalesce(tier = 'enterprise', false) AS is_enterprise,
       {_utc('created_at')}, {_utc('updated_at')}
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
      FROM companies) WHERE rn = 1
"""

STG_TENANTS_SQL = f"""
SELECT id AS tenant_id, external_id, company_id, name AS tenant_name, tier AS company_tier,
       {_utc('created_at')}, {_utc('updated_at')}
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
      FROM tenants) WHERE rn = 1
"""

STG_CUSTOMERS_SQL = f"""
SELECT id AS customer_id, full_name, short_name, email, company_id, tenant_id, company_tier,
       is_spam, status, status = 'active' AS is_active, status = 'churned' AS is_churned,
       {_utc('created_at')}, {_utc('updated_at')},
       date_trunc('month', created_at AT TIME ZONE 'UTC') AS cohort_month
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
      FROM customers) WHERE rn = 1 AND is_spam = false
"""

STG_THREADS_SQL = f"""
SELECT id AS thread_id, external_id, customer_id, company_id, tenant_id, company_tier, title,
       status, status_detail, priority, channel, label, assigned_agent_id, assigned_agent_name,
       first_response_time_mins, resolution_time_mins, message_count,
       status = 'done' AS is_resolved, is_escalated,
       priority IN ('urgent', 'high') AS is_high_priority,
       assigned_agent_id IS NOT NULL AS is_assigned,
       {_utc('created_at')}, {_utc('updated_at')}, {_utc('resolved_at')},
       date_trunc('week', created_at AT TIME ZONE 'UTC') AS created_week,
       date_trunc('month', created_at AT TIME ZONE 'UTC') AS created_month
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn
      FROM threads) WHERE rn = 1
"""

STG_THREAD_EVENTS_SQL = f"""
SELECT id AS event_id, thread_id, customer_id, company_id, event_type, actor_type, actor_id,
       {_utc('occurred_at')}
FROM thread_events
"""

STG_SLA_BREACHES_SQL = f"""
SELECT id AS breach_id, thread_id, customer_id, company_id, company_tier, sla_type,
       target_minutes, actual_minutes, breach_by_minutes, priority, channel,
       assigned_agent_id, assigned_agent_name, {_utc('breached_at')},
       date_trunc('week', breached_at AT TIME ZONE 'UTC') AS breach_week,
       date_trunc('month', breached_at AT TIME ZONE 'UTC') AS breach_month
FROM sla_breaches
"""

STG_COMPANY_SNAPSHOTS_SQL = """
SELECT company_id, CAST(snapshot_month AS DATE) AS snapshot_month, company_tier, is_active,
       CAST(mrr_usd AS DECIMAL(18, 3)) AS mrr_usd
FROM company_monthly_status
"""

MASKED_CUSTOMERS_SQL = f"""
SELECT customer_id, full_name, short_name, sha256(email) AS email, company_id, tenant_id,
       company_tier, is_spam, status, is_active, is_churned, created_at, updated_at, cohort_month
FROM ({STG_CUSTOMERS_SQL})
"""
