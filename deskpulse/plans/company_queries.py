"""Per-account queries: thread volume and speed, SLA performance and customer
health for one account, many accounts or all of them in a single job.

Each optional argument adds one filter. When the input is a serving table
partitioned by ``ym``, date bounds also become ``ym`` bounds, so Spark skips
whole partitions before reading a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse import DEFAULT_AS_OF
from deskpulse.functions.exprs import (approx_quantile, as_of_literal, count_if, exact_quantile,
                                       month_first_day, months_between_starts, pct, r1, ym)
from deskpulse.operators.staging import (STG_CUSTOMERS_SQL, STG_SLA_BREACHES_SQL,
                                         STG_THREADS_SQL)


def _accounts(df: DataFrame, company_ids: Sequence[str] | None) -> DataFrame:
    df = df.filter(F.col("company_id").isNotNull())
    if company_ids is not None:
        df = df.filter(F.col("company_id").isin(list(company_ids)))
    return df


def _instant(value: str):
    return as_of_literal(value)


def _from(df: DataFrame, time_col: str, date_from: str | None) -> DataFrame:
    if date_from is None:
        return df
    df = df.filter(F.col(time_col) >= _instant(date_from))
    if "ym" in df.columns:
        df = df.filter(F.col("ym") >= ym(_instant(date_from)))
    return df


def _to(df: DataFrame, time_col: str, date_to: str | None) -> DataFrame:
    if date_to is None:
        return df
    df = df.filter(F.col(time_col) <= _instant(date_to))
    if "ym" in df.columns:
        df = df.filter(F.col("ym") <= ym(_instant(date_to)))
    return df


def thread_metrics(threads: DataFrame, company_ids: Sequence[str] | None = None,
                   date_from: str | None = None, date_to: str | None = None,
                   channel: str | None = None, priority: str | None = None,
                   approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Thread volume and speed per account, UTC day, channel and priority.

    Both date bounds are inclusive and compare ``created_at``; a bare date is
    that day's midnight. ``approximate`` swaps the exact median and p90 for a
    mergeable sketch whose rank error is at most ``1 / accuracy`` of the
    group, for groups too large to hold their distinct values."""
    t = _to(_from(_accounts(threads, company_ids), "created_at", date_from), "created_at", date_to)
    if channel is not None:
        t = t.filter(F.col("channel") == channel)
    if priority is not None:
        t = t.filter(F.col("priority") == priority)
    frt = "first_response_time_mins"
    if approximate:
        median, p90 = approx_quantile(frt, 0.5, accuracy), approx_quantile(frt, 0.9, accuracy)
    else:
        median, p90 = exact_quantile(frt, 0.5), exact_quantile(frt, 0.9)
    g = (t.groupBy("company_id", F.to_date("created_at").alias("date"), "channel", "priority")
          .agg(F.count(F.lit(1)).alias("total_threads"),
               count_if(F.col("is_resolved")).alias("resolved_threads"),
               count_if(F.col("is_escalated")).alias("escalated_threads"),
               r1(F.avg(frt)).alias("avg_frt_mins"),
               r1(median).alias("median_frt_mins"),
               r1(p90).alias("p90_frt_mins"),
               r1(F.avg("resolution_time_mins")).alias("avg_ttr_mins")))
    return (g.select("company_id", "date", "channel", "priority", "total_threads",
                     "resolved_threads",
                     (F.col("total_threads") - F.col("resolved_threads")).alias("open_threads"),
                     "escalated_threads", "avg_frt_mins", "median_frt_mins", "p90_frt_mins",
                     "avg_ttr_mins",
                     pct("resolved_threads", "total_threads").alias("resolution_rate_pct"))
             .orderBy(F.col("date").desc(), F.col("company_id").asc_nulls_last(),
                      F.col("channel").asc_nulls_last(), F.col("priority").asc_nulls_last()))


def sla_performance(breaches: DataFrame, company_ids: Sequence[str] | None = None,
                    date_from: str | None = None, sla_type: str | None = None) -> DataFrame:
    """Monthly breach counts, severity and channel and priority split per
    account and SLA type. There is no upper date bound."""
    b = _from(_accounts(breaches, company_ids), "breached_at", date_from)
    if sla_type is not None:
        b = b.filter(F.col("sla_type") == sla_type)
    ch, pr = F.col("channel"), F.col("priority")
    return (b.groupBy("company_id", month_first_day("breached_at").alias("breach_month"),
                      "sla_type")
             .agg(F.count(F.lit(1)).alias("breach_count"),
                  F.countDistinct("thread_id").alias("threads_breached"),
                  r1(F.avg("breach_by_minutes")).alias("avg_breach_by_mins"),
                  F.max("breach_by_minutes").alias("worst_breach_mins"),
                  count_if(ch == "slack").alias("slack_breaches"),
                  count_if(ch == "email").alias("email_breaches"),
                  count_if(pr == "urgent").alias("urgent_breaches"),
                  count_if(pr == "high").alias("high_breaches"))
             .orderBy(F.col("company_id").asc_nulls_last(), F.col("breach_month").desc(),
                      F.col("sla_type").asc_nulls_last()))


def customer_health(customers: DataFrame, company_ids: Sequence[str] | None = None,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Status mix, retention and churn per account, signup cohort month and
    the user's own tier copy, with the cohort's age in months at ``as_of``.
    ``idle`` here is the source status, not the health status."""
    c = _accounts(customers, company_ids)
    st = F.col("status")
    g = (c.groupBy("company_id", month_first_day("created_at").alias("cohort_month"),
                   "company_tier")
          .agg(F.count(F.lit(1)).alias("total_customers"),
               count_if(st == "active").alias("active_customers"),
               count_if(st == "churned").alias("churned_customers"),
               count_if(st == "idle").alias("idle_customers")))
    return (g.select("company_id", "cohort_month", "company_tier", "total_customers",
                     "active_customers", "churned_customers", "idle_customers",
                     pct("active_customers", "total_customers").alias("retention_pct"),
                     pct("churned_customers", "total_customers").alias("churn_pct"),
                     months_between_starts("cohort_month", as_of_literal(as_of)).cast("int")
                     .alias("months_since_acquisition"))
             .orderBy(F.col("company_id").asc_nulls_last(), F.col("cohort_month").desc(),
                      F.col("company_tier").asc_nulls_last()))


# Reference SQL (DuckDB), used by the tests (every account, no optional filter).
THREAD_METRICS_SQL = f"""
SELECT company_id, CAST(created_at AS DATE) AS date, channel, priority,
       count(*) AS total_threads, count(*) FILTER (WHERE is_resolved) AS resolved_threads,
       count(*) - count(*) FILTER (WHERE is_resolved) AS open_threads,
       count(*) FILTER (WHERE is_escalated) AS escalated_threads,
       round(avg(first_response_time_mins), 1) AS avg_frt_mins,
       round(quantile_cont(first_response_time_mins, 0.5), 1) AS median_frt_mins,
       round(quantile_cont(first_response_time_mins, 0.9), 1) AS p90_frt_mins,
       round(avg(resolution_time_mins), 1) AS avg_ttr_mins,
       round(100.0 * count(*) FILTER (WHERE is_resolved) / count(*), 1) AS resolution_rate_pct
FROM ({STG_THREADS_SQL}) WHERE company_id IS NOT NULL
GROUP BY 1, 2, 3, 4 ORDER BY date DESC, company_id, channel, priority
"""

SLA_PERFORMANCE_SQL = f"""
SELECT company_id, CAST(date_trunc('month', breached_at) AS DATE) AS breach_month, sla_type,
       count(*) AS breach_count, count(DISTINCT thread_id) AS threads_breached,
       round(avg(breach_by_minutes), 1) AS avg_breach_by_mins,
       max(breach_by_minutes) AS worst_breach_mins,
       count(*) FILTER (WHERE channel = 'slack') AS slack_breaches,
       count(*) FILTER (WHERE channel = 'email') AS email_breaches,
       count(*) FILTER (WHERE priority = 'urgent') AS urgent_breaches,
       count(*) FILTER (WHERE priority = 'high') AS high_breaches
FROM ({STG_SLA_BREACHES_SQL}) WHERE company_id IS NOT NULL GROUP BY 1, 2, 3
ORDER BY company_id, breach_month DESC, sla_type
"""


def customer_health_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
SELECT company_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort_month, company_tier,
       count(*) AS total_customers,
       count(*) FILTER (WHERE status = 'active') AS active_customers,
       count(*) FILTER (WHERE status = 'churned') AS churned_customers,
       count(*) FILTER (WHERE status = 'idle') AS idle_customers,
       round(100.0 * count(*) FILTER (WHERE status = 'active') / count(*), 1) AS retention_pct,
       round(100.0 * count(*) FILTER (WHERE status = 'churned') / count(*), 1) AS churn_pct,
       CAST(datediff('month', CAST(date_trunc('month', created_at) AS DATE), TIMESTAMP '{as_of}')
            AS INTEGER) AS months_since_acquisition
FROM ({STG_CUSTOMERS_SQL}) WHERE company_id IS NOT NULL
GROUP BY company_id, CAST(date_trunc('month', created_at) AS DATE), company_tier
ORDER BY company_id, cohort_month DESC, company_tier
"""


CUSTOMER_HEALTH_SQL = customer_health_sql()
