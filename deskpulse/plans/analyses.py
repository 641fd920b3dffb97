"""Documented analyses: short reports over the finished dimensions, facts and
marts (at-risk users, intervention lists, speed rankings, retention views,
ARR, SLA and agent reports)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import DEFAULT_AS_OF
from deskpulse.functions.exprs import as_of_literal, mean_of_tenths, monday, r1, ratio
from deskpulse.operators.agents import DIM_AGENT_WORKLOAD_SQL, FACT_AGENT_DAILY_SQL
from deskpulse.operators.customers import DIM_COMPANY_SQL, DIM_CUSTOMER_SQL
from deskpulse.operators.revenue import FACT_MRR_MONTHLY_SQL
from deskpulse.operators.sla import FACT_SLA_PERFORMANCE_SQL
from deskpulse.operators.support import DIM_THREAD_SQL, FACT_THREAD_MEASURES_SQL
from deskpulse.operators.staging import STG_THREADS_SQL

NEEDS_ATTENTION = ("at_risk", "needs_attention")


def _as_of_date(as_of: str):
    return F.to_date(as_of_literal(as_of))


# Customers and accounts
def customers_at_risk(customers_dim: DataFrame, company_name: str | None = None) -> DataFrame:
    """Users at risk or needing attention, optionally of one account (exact
    stored name), most escalations first."""
    df = customers_dim.filter(F.col("health_status").isin(*NEEDS_ATTENTION))
    if company_name is not None:
        df = df.filter(F.col("company_name") == company_name)
    return (df.select("customer_id", "company_id", "company_name", "customer_name", "email",
                      "health_status", "escalated_threads", "open_threads", "last_thread_at")
              .orderBy(F.col("escalated_threads").desc(), F.col("customer_id").asc_nulls_last()))


def slowest_customers(customers_dim: DataFrame) -> DataFrame:
    """Users with threads, worst p90 first response time first."""
    return (customers_dim.filter(F.col("total_threads") > 0)
            .select("customer_id", "customer_name", "company_name", "company_tier",
                    "avg_first_response_time_mins", "p90_first_response_time_mins")
            .orderBy(F.col("p90_first_response_time_mins").desc_nulls_last(),
                     F.col("customer_id").asc_nulls_last()))


def active_customers_by_tier(customers_dim: DataFrame) -> DataFrame:
    """Active users per account tier."""
    return (customers_dim.filter(F.col("is_active")).groupBy("company_tier")
            .agg(F.count(F.lit(1)).alias("active_customers")))


def intervention_list(companies_dim: DataFrame) -> DataFrame:
    """Accounts by share of users needing attention, with SLA breach counts."""
    return (companies_dim.select("company_id", "company_name", "company_tier", "total_customers",
                                 "at_risk_customers", "needs_attention_customers",
                                 "pct_customers_needing_attention", "sla_breach_count")
            .orderBy(F.col("pct_customers_needing_attention").desc_nulls_last(),
                     F.col("company_id").asc_nulls_last()))


def account_overview(companies_dim: DataFrame) -> DataFrame:
    """Active accounts per tier with their user and at-risk user totals."""
    return (companies_dim.filter(F.col("is_active")).groupBy("company_tier")
            .agg(F.count(F.lit(1)).alias("companies"),
                 F.sum("total_customers").alias("total_customers"),
                 F.sum("at_risk_customers").alias("at_risk")))


def account_speed(companies_dim: DataFrame, tier: str = "enterprise") -> DataFrame:
    """Accounts of one tier, slowest p90 first response first."""
    return (companies_dim.filter(F.col("company_tier") == tier)
            .select("company_id", "company_name", "avg_frt_mins", "p90_frt_mins",
                    "avg_ttr_mins", "sla_breach_count")
            .orderBy(F.col("p90_frt_mins").desc_nulls_last(), F.col("company_id").asc_nulls_last()))


def revenue_at_risk(companies_dim: DataFrame, threshold_pct: float = 30.0) -> DataFrame:
    """Active non-free accounts with more than ``threshold_pct`` percent of
    users needing attention: count and MRR per tier."""
    return (companies_dim.filter(F.col("is_active") & (F.col("company_tier") != "free")
                                 & (F.col("pct_customers_needing_attention") > threshold_pct))
            .groupBy("company_tier")
            .agg(F.count(F.lit(1)).alias("accounts_at_risk"),
                 F.sum("mrr_usd").alias("mrr_at_risk"))
            .orderBy(F.col("mrr_at_risk").desc(), F.col("company_tier").asc_nulls_last()))


# Threads
def open_priority_threads(threads_dim: DataFrame) -> DataFrame:
    """Open urgent and high-priority threads, oldest first. ``threads_dim``
    holds threads with account name, title, agent name and hours open (the
    thread dimension or the lighter thread detail of the model graph)."""
    return (threads_dim.filter((F.col("is_resolved") == F.lit(False))
                               & (F.col("is_high_priority") == F.lit(True)))
            .select("thread_id", "company_name", "company_tier", "title", "assigned_agent_name",
                    "age_hours_open", "first_response_time_mins")
            .orderBy(F.col("age_hours_open").desc(), F.col("thread_id").asc_nulls_last()))


def resolution_distribution(threads_dim: DataFrame) -> DataFrame:
    """Threads and their share per resolution bucket. The share is taken over
    the grouped rows (at most six), so the window runs on a tiny input."""
    g = threads_dim.groupBy("resolution_bucket").agg(F.count(F.lit(1)).alias("threads"))
    total = F.sum("threads").over(Window.partitionBy())
    return g.select("resolution_bucket", "threads",
                    r1(F.col("threads").cast("double") * 100 / total).alias("pct"))


def weekly_frt_by_channel(measures: DataFrame, as_of: str = DEFAULT_AS_OF,
                          days: int = 84) -> DataFrame:
    """Last ``days`` days: volume and the mean of daily median FRT per week and channel."""
    return (measures.filter(F.col("created_date") >= F.date_sub(_as_of_date(as_of), days))
            .groupBy(monday("created_date").alias("week"), "channel")
            .agg(F.sum("total_threads").alias("threads"),
                 mean_of_tenths("median_frt_mins").alias("median_frt")))


def resolution_rate_by_tier(measures: DataFrame, as_of: str = DEFAULT_AS_OF,
                            days: int = 30) -> DataFrame:
    """Last ``days`` days: volume and summed-resolved over summed-total rate per tier."""
    g = (measures.filter(F.col("created_date") >= F.date_sub(_as_of_date(as_of), days))
         .groupBy("company_tier")
         .agg(F.sum("total_threads").alias("threads"),
              F.sum("resolved_threads").alias("_resolved")))
    return (g.select("company_tier", "threads",
                     r1(ratio(F.col("_resolved") * 100, "threads")).alias("resolution_rate"))
             .orderBy(F.col("threads").desc(), F.col("company_tier").asc_nulls_last()))


# Cohorts and revenue
def retention_triangle(cohorts: DataFrame) -> DataFrame:
    """Logo and MRR retention by cohort month, age in months and tier."""
    return (cohorts.select("cohort_month", "months_into_cohort", "company_tier",
                           "logo_retention_pct", "mrr_retention_pct")
            .orderBy(F.col("cohort_month").asc_nulls_last(), F.col("months_into_cohort").asc_nulls_last(),
                     F.col("company_tier").asc_nulls_last()))


def early_dropoff(cohorts: DataFrame) -> DataFrame:
    """Month-1 against month-3 logo retention per cohort and tier; cohorts
    without a month-1 value are left out. Sharpest early drop first."""
    age, rate = F.col("months_into_cohort"), F.col("logo_retention_pct")
    return (cohorts.filter(age.isin(1, 3))
            .groupBy("cohort_month", "company_tier")
            .agg(F.max(F.when(age == 1, rate)).alias("m1_retention"),
                 F.max(F.when(age == 3, rate)).alias("m3_retention"))
            .filter(F.col("m1_retention").isNotNull())
            .orderBy(F.col("m1_retention").asc_nulls_last(), F.col("cohort_month").asc_nulls_last(),
                     F.col("company_tier").asc_nulls_last()))


def cohort_mrr_at_age(cohorts: DataFrame, months: int = 6) -> DataFrame:
    """Retained and churned MRR of each cohort at one age."""
    return (cohorts.filter(F.col("months_into_cohort") == months)
            .select("cohort_month", "company_tier", "retained_mrr_usd", "churned_mrr_usd",
                    "mrr_retention_pct")
            .orderBy(F.col("mrr_retention_pct").asc_nulls_last(), F.col("cohort_month").asc_nulls_last(),
                     F.col("company_tier").asc_nulls_last()))


def worst_cohorts(cohorts: DataFrame, min_age: int = 3) -> DataFrame:
    """Cohort periods at least ``min_age`` months old, worst MRR churn first."""
    return (cohorts.filter(F.col("months_into_cohort") >= min_age)
            .select("cohort_month", "period_month", "company_tier", "mrr_churn_rate_pct",
                    "churned_mrr_usd")
            .orderBy(F.col("mrr_churn_rate_pct").desc_nulls_last(), F.col("cohort_month").asc_nulls_last(),
                     F.col("period_month").asc_nulls_last(), F.col("company_tier").asc_nulls_last()))


def current_arr(mrr: DataFrame) -> DataFrame:
    """ARR and active accounts per tier in the latest month of the table.

    The table has one row per month and tier, so the window over all of it
    is small whatever the number of accounts."""
    latest = F.max("snapshot_month").over(Window.partitionBy())
    return (mrr.withColumn("_latest", latest).filter("snapshot_month = _latest")
            .select("company_tier", (F.col("active_mrr") * 12).cast("decimal(38,3)").alias("arr_usd"),
                    "active_companies")
            .orderBy(F.col("arr_usd").desc(), F.col("company_tier").asc_nulls_last()))


def mrr_trend(mrr: DataFrame) -> DataFrame:
    """MRR movements by month and tier, newest first."""
    return (mrr.select("snapshot_month", "company_tier", "active_mrr", "new_mrr", "churned_mrr",
                       "net_new_mrr")
            .orderBy(F.col("snapshot_month").desc(), F.col("active_mrr").desc(),
                     F.col("company_tier").asc_nulls_last()))


def net_new_mrr_trend(mrr: DataFrame) -> DataFrame:
    """Net new MRR per month over all tiers."""
    return (mrr.groupBy("snapshot_month")
            .agg(F.sum("net_new_mrr").cast("decimal(38,3)").alias("total_net_new_mrr"))
            .orderBy("snapshot_month"))


# SLA
def critical_sla_accounts(sla: DataFrame, month: str = "2026-09-01") -> DataFrame:
    """Accounts flagged critical in one month, most breaches first."""
    start = F.to_timestamp(F.lit(month))
    return (sla.filter((F.col("breach_month") == start) & (F.col("risk_flag") == "critical"))
            .select("company_id", "company_tier", "sla_type", "breach_count",
                    "sla_compliance_pct", "worst_breach_mins")
            .orderBy(F.col("breach_count").desc(), F.col("company_id").asc_nulls_last(),
                     F.col("company_tier").asc_nulls_last(), F.col("sla_type").asc_nulls_last()))


def company_sla_trend(sla: DataFrame, company_ids: Sequence[str] | None = None) -> DataFrame:
    """Monthly compliance, breaches and flag per account, newest month first."""
    df = sla.filter(F.col("company_id").isNotNull())
    if company_ids is not None:
        df = df.filter(F.col("company_id").isin(list(company_ids)))
    return (df.select("company_id", "breach_month", "company_tier", "sla_type",
                      "sla_compliance_pct", "breach_count", "risk_flag")
              .orderBy(F.col("company_id").asc_nulls_last(), F.col("breach_month").desc(),
                       F.col("company_tier").asc_nulls_last(), F.col("sla_type").asc_nulls_last()))


# Agents
def overloaded_agents(workload: DataFrame) -> DataFrame:
    """Busy or overloaded agents, largest open queue first."""
    return (workload.filter(F.col("workload_status").isin("overloaded", "busy"))
            .select("agent_id", "agent_name", "open_threads", "open_high_priority",
                    "workload_status", "sla_breaches", "avg_ttr_mins")
            .orderBy(F.col("open_threads").desc(), F.col("agent_id").asc_nulls_last(),
                     F.col("agent_name").asc_nulls_last()))


def agent_comparison(workload: DataFrame) -> DataFrame:
    """All agents by all-time weighted first response time, fastest first."""
    return (workload.select("agent_id", "agent_name", "total_threads", "resolved_threads",
                            "avg_frt_mins", "avg_ttr_mins", "sla_breaches")
            .orderBy(F.col("avg_frt_mins").asc_nulls_last(), F.col("agent_id").asc_nulls_last(),
                     F.col("agent_name").asc_nulls_last()))


def agent_weekly_frt(agent_daily: DataFrame, as_of: str = DEFAULT_AS_OF,
                     days: int = 56) -> DataFrame:
    """Last ``days`` days: weighted FRT and volume per agent name and week."""
    return (agent_daily.filter(F.col("activity_date") >= F.date_sub(_as_of_date(as_of), days))
            .groupBy("agent_name", "activity_week")
            .agg(r1(ratio(F.sum("sum_frt_mins"), F.sum("frt_response_count"))).alias("avg_frt_mins"),
                 F.sum("threads_assigned").alias("volume")))


def agent_rolling_frt(agent_daily: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The day before ``as_of``: each agent's rolling seven-active-day FRT, worst first."""
    return (agent_daily.filter(F.col("activity_date") == F.date_sub(_as_of_date(as_of), 1))
            .select("agent_id", "agent_name", "activity_date", "rolling_7d_avg_frt_mins")
            .orderBy(F.col("rolling_7d_avg_frt_mins").desc_nulls_last(), F.col("agent_id").asc_nulls_last(),
                     F.col("agent_name").asc_nulls_last()))


def team_weekly_resolution(agent_daily: DataFrame) -> DataFrame:
    """Team resolution percentage per week, newest week first."""
    return (agent_daily.groupBy("activity_week")
            .agg(r1(ratio(F.sum("threads_resolved") * 100, F.sum("threads_assigned")))
                 .alias("resolution_rate"))
            .orderBy(F.col("activity_week").desc()))


# Reference SQL (DuckDB), used by the tests.
CUSTOMERS_AT_RISK_SQL = f"""
SELECT customer_id, company_id, company_name, customer_name, email, health_status,
       escalated_threads, open_threads, last_thread_at
FROM ({DIM_CUSTOMER_SQL}) WHERE health_status IN ('at_risk', 'needs_attention')
ORDER BY escalated_threads DESC, customer_id
"""

SLOWEST_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, company_name, company_tier, avg_first_response_time_mins,
       p90_first_response_time_mins
FROM ({DIM_CUSTOMER_SQL}) WHERE total_threads > 0
ORDER BY p90_first_response_time_mins DESC NULLS LAST, customer_id
"""

ACTIVE_CUSTOMERS_BY_TIER_SQL = f"""
SELECT company_tier, count(*) AS active_customers FROM ({DIM_CUSTOMER_SQL})
WHERE is_active GROUP BY company_tier
"""

INTERVENTION_LIST_SQL = f"""
SELECT company_id, company_name, company_tier, total_customers, at_risk_customers,
       needs_attention_customers, pct_customers_needing_attention, sla_breach_count
FROM ({DIM_COMPANY_SQL}) ORDER BY pct_customers_needing_attention DESC NULLS LAST, company_id
"""

ACCOUNT_OVERVIEW_SQL = f"""
SELECT company_tier, count(*) AS companies, CAST(sum(total_customers) AS BIGINT) AS total_customers,
       CAST(sum(at_risk_customers) AS BIGINT) AS at_risk
FROM ({DIM_COMPANY_SQL}) WHERE is_active GROUP BY company_tier
"""

ACCOUNT_SPEED_SQL = f"""
SELECT company_id, company_name, avg_frt_mins, p90_frt_mins, avg_ttr_mins, sla_breach_count
FROM ({DIM_COMPANY_SQL}) WHERE company_tier = 'enterprise' ORDER BY p90_frt_mins DESC NULLS LAST, company_id
"""

REVENUE_AT_RISK_SQL = f"""
SELECT company_tier, count(*) AS accounts_at_risk, CAST(sum(mrr_usd) AS BIGINT) AS mrr_at_risk
FROM ({DIM_COMPANY_SQL})
WHERE is_active AND company_tier != 'free' AND pct_customers_needing_attention > 30
GROUP BY company_tier ORDER BY mrr_at_risk DESC, company_tier
"""

OPEN_PRIORITY_THREADS_SQL = f"""
SELECT d.thread_id, d.company_name, d.company_tier, t.title, t.assigned_agent_name,
       d.age_hours_open, d.first_response_time_mins
FROM ({DIM_THREAD_SQL}) d JOIN ({STG_THREADS_SQL}) t ON d.thread_id = t.thread_id
WHERE d.is_resolved = false AND d.is_high_priority = true
ORDER BY d.age_hours_open DESC, d.thread_id
"""

RESOLUTION_DISTRIBUTION_SQL = f"""
SELECT resolution_bucket, count(*) AS threads,
       round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM ({DIM_THREAD_SQL}) GROUP BY resolution_bucket
"""


def _tenths_mean_sql(c: str) -> str:
    return (f"round(CAST(sum(CAST(round({c} * 10) AS BIGINT)) AS DOUBLE)"
            f" / nullif(count({c}), 0)) / 10")


def weekly_frt_by_channel_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
SELECT CAST(date_trunc('week', created_date) AS DATE) AS week, channel,
       CAST(sum(total_threads) AS BIGINT) AS threads, {_tenths_mean_sql('median_frt_mins')} AS median_frt
FROM ({FACT_THREAD_MEASURES_SQL})
WHERE created_date >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 84 DAY
GROUP BY 1, 2
"""


def resolution_rate_by_tier_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
SELECT company_tier, CAST(sum(total_threads) AS BIGINT) AS threads,
       round(100.0 * sum(resolved_threads) / nullif(sum(total_threads), 0), 1) AS resolution_rate
FROM ({FACT_THREAD_MEASURES_SQL})
WHERE created_date >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 30 DAY
GROUP BY company_tier ORDER BY threads DESC, company_tier
"""


WEEKLY_FRT_BY_CHANNEL_SQL = weekly_frt_by_channel_sql()
RESOLUTION_RATE_BY_TIER_SQL = resolution_rate_by_tier_sql()

CURRENT_ARR_SQL = f"""
WITH m AS ({FACT_MRR_MONTHLY_SQL})
SELECT company_tier, CAST(active_mrr * 12 AS DECIMAL(38, 3)) AS arr_usd, active_companies
FROM m WHERE snapshot_month = (SELECT max(snapshot_month) FROM m) ORDER BY arr_usd DESC, company_tier
"""

MRR_TREND_SQL = f"""
SELECT snapshot_month, company_tier, active_mrr, new_mrr, churned_mrr, net_new_mrr
FROM ({FACT_MRR_MONTHLY_SQL}) ORDER BY snapshot_month DESC, active_mrr DESC, company_tier
"""

NET_NEW_MRR_TREND_SQL = f"""
SELECT snapshot_month, CAST(sum(net_new_mrr) AS DECIMAL(38, 3)) AS total_net_new_mrr
FROM ({FACT_MRR_MONTHLY_SQL}) GROUP BY 1 ORDER BY 1
"""

CRITICAL_SLA_ACCOUNTS_SQL = f"""
SELECT company_id, company_tier, sla_type, breach_count, sla_compliance_pct, worst_breach_mins
FROM ({FACT_SLA_PERFORMANCE_SQL})
WHERE breach_month = TIMESTAMP '2026-09-01 00:00:00' AND risk_flag = 'critical'
ORDER BY breach_count DESC, company_id, company_tier, sla_type
"""

COMPANY_SLA_TREND_SQL = f"""
SELECT company_id, breach_month, company_tier, sla_type, sla_compliance_pct, breach_count, risk_flag
FROM ({FACT_SLA_PERFORMANCE_SQL}) WHERE company_id IS NOT NULL
ORDER BY company_id, breach_month DESC, company_tier, sla_type
"""

OVERLOADED_AGENTS_SQL = f"""
SELECT agent_id, agent_name, open_threads, open_high_priority, workload_status, sla_breaches,
       avg_ttr_mins
FROM ({DIM_AGENT_WORKLOAD_SQL}) WHERE workload_status IN ('overloaded', 'busy')
ORDER BY open_threads DESC, agent_id, agent_name
"""

AGENT_COMPARISON_SQL = f"""
SELECT agent_id, agent_name, total_threads, resolved_threads, avg_frt_mins, avg_ttr_mins,
       sla_breaches
FROM ({DIM_AGENT_WORKLOAD_SQL}) ORDER BY avg_frt_mins NULLS LAST, agent_id, agent_name
"""


def agent_weekly_frt_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
SELECT agent_name, activity_week,
       round(sum(sum_frt_mins) / nullif(sum(frt_response_count), 0), 1) AS avg_frt_mins,
       CAST(sum(threads_assigned) AS BIGINT) AS volume
FROM ({FACT_AGENT_DAILY_SQL})
WHERE activity_date >= CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 56 DAY
GROUP BY 1, 2
"""


def agent_rolling_frt_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
SELECT agent_id, agent_name, activity_date, rolling_7d_avg_frt_mins
FROM ({FACT_AGENT_DAILY_SQL})
WHERE activity_date = CAST(TIMESTAMP '{as_of}' AS DATE) - INTERVAL 1 DAY
ORDER BY rolling_7d_avg_frt_mins DESC NULLS LAST, agent_id, agent_name
"""


AGENT_WEEKLY_FRT_SQL = agent_weekly_frt_sql()
AGENT_ROLLING_FRT_SQL = agent_rolling_frt_sql()

TEAM_WEEKLY_RESOLUTION_SQL = f"""
SELECT activity_week,
       round(100.0 * sum(threads_resolved) / nullif(sum(threads_assigned), 0), 1) AS resolution_rate
FROM ({FACT_AGENT_DAILY_SQL}) GROUP BY 1 ORDER BY 1 DESC
"""
