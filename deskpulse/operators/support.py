"""Thread facts: the thread fact, the thread dimension, daily measures and the
monthly support mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import DEFAULT_AS_OF
from deskpulse.functions.exprs import (as_of_literal, count_if, exact_quantile, hours_crossed,
                                       month_first_day, pct, r1, ratio, sum_if)
from deskpulse.operators.staging import STG_COMPANIES_SQL, STG_CUSTOMERS_SQL, STG_THREADS_SQL

FACT_THREAD_COLUMNS = (
    "thread_id", "company_id", "customer_id", "assigned_agent_id", "tenant_id", "company_name",
    "company_tier", "region", "channel", "priority", "label", "created_date", "resolved_date",
    "is_resolved", "is_escalated", "is_high_priority", "is_assigned", "first_response_time_mins",
    "resolution_time_mins", "message_count", "created_at", "updated_at", "resolved_at")


def fact_threads(threads: DataFrame, companies: DataFrame,
                 extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per current thread with its account's name and region.

    ``threads`` is staged threads and ``companies`` staged accounts (one row
    per id, so the left join cannot multiply threads). Threads of a NULL or
    unknown account keep NULL name and region; the tier is the thread's own.
    ``extra_columns`` carries further thread columns (such as the title) for
    reports that need them, without joining the threads a second time.
    """
    names = companies.select("company_id", "company_name", "region")
    return (threads.join(names, "company_id", "left")
                   .withColumn("created_date", F.to_date("created_at"))
                   .withColumn("resolved_date", F.to_date("resolved_at"))
                   .select(*FACT_THREAD_COLUMNS, *extra_columns))


def thread_days(threads: DataFrame) -> DataFrame:
    """Staged threads with their UTC creation and resolution dates.

    Every column of the thread fact except the account's name and region.
    Reports that need nothing else read this instead of the fact: the left
    join to accounts (unique per id) neither adds nor drops threads, so
    skipping it changes no result and saves a join of every thread."""
    return (threads.withColumn("created_date", F.to_date("created_at"))
                   .withColumn("resolved_date", F.to_date("resolved_at")))


def resolution_bucket(is_resolved: str = "is_resolved", ttr: str = "resolution_time_mins"):
    """``open`` for unresolved threads, else a resolution-time band. A resolved
    thread without a recorded time falls through to ``over_7d``."""
    t = F.col(ttr)
    return (F.when(~F.col(is_resolved), "open")
             .when(t <= 60, "within_1h")
             .when(t <= 480, "within_8h")
             .when(t <= 1440, "within_24h")
             .when(t <= 10080, "within_7d")
             .otherwise("over_7d"))


def open_age(as_of: str = DEFAULT_AS_OF):
    """Hour boundaries crossed from creation to ``as_of``; NULL once resolved."""
    return F.when(~F.col("is_resolved"), hours_crossed("created_at", as_of_literal(as_of)))


def dim_thread(fact: DataFrame, customers: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Threads with the user's name and email, a resolution bucket and hours open."""
    users = customers.select("customer_id", F.col("full_name").alias("customer_name"),
                             F.col("email").alias("customer_email"))
    return (fact.join(users, "customer_id", "left")
                .select(*fact.columns, "customer_name", "customer_email",
                        resolution_bucket().alias("resolution_bucket"),
                        open_age(as_of).alias("age_hours_open")))


def speed_block() -> list:
    """Additive speed measures plus exact medians and p90s of FRT and TTR.

    Counts and sums can be added up later; the quantiles cannot and are kept
    for display only."""
    frt, ttr = F.col("first_response_time_mins"), F.col("resolution_time_mins")
    resolved_ttr = F.col("is_resolved") & ttr.isNotNull()
    return [
        F.count(frt).alias("frt_response_count"),
        F.sum(frt).alias("sum_frt_mins"),
        count_if(resolved_ttr).alias("ttr_resolved_count"),
        sum_if(resolved_ttr, ttr).alias("sum_ttr_mins"),
    ]


def quantile_block() -> list:
    return [
        r1(exact_quantile("first_response_time_mins", 0.5)).alias("median_frt_mins"),
        r1(exact_quantile("first_response_time_mins", 0.9)).alias("p90_frt_mins"),
        r1(exact_quantile("resolution_time_mins", 0.5)).alias("median_ttr_mins"),
        r1(exact_quantile("resolution_time_mins", 0.9)).alias("p90_ttr_mins"),
    ]


def fact_thread_measures(fact: DataFrame) -> DataFrame:
    """Daily measures per creation day, channel, priority and the thread's tier."""
    resolved = F.col("is_resolved")
    return (fact.groupBy("created_date", "channel", "priority", "company_tier")
                .agg(F.count(F.lit(1)).alias("total_threads"),
                     count_if(resolved).alias("resolved_threads"),
                     count_if(~resolved).alias("open_threads"),
                     count_if(F.col("is_escalated")).alias("escalated_threads"),
                     count_if(F.col("is_high_priority")).alias("high_priority_threads"),
                     *speed_block(),
                     F.sum("message_count").alias("sum_messages"),
                     *quantile_block()))


def mart_support_monthly(thread_days: DataFrame, companies: DataFrame) -> DataFrame:
    """Monthly volume, resolution rate and weighted speed per account.

    Means are sum over count of the underlying threads, never a mean of daily
    means. Threads are summed up per account first, so an account with very
    many threads brings one row per month and tier to the join with its name."""
    resolved = F.col("is_resolved")
    frt, ttr = F.col("first_response_time_mins"), F.col("resolution_time_mins")
    resolved_ttr = resolved & ttr.isNotNull()
    g = (thread_days
             .groupBy(month_first_day("created_date").alias("report_month"), "company_id",
                      "company_tier")
             .agg(F.count(F.lit(1)).alias("thread_volume"),
                  count_if(resolved).alias("threads_resolved"),
                  count_if(~resolved).alias("threads_open_eod"),
                  count_if(F.col("is_escalated")).alias("escalations"),
                  count_if(F.col("is_high_priority")).alias("high_priority_threads"),
                  F.count(frt).alias("frt_threads_with_response"),
                  F.sum(frt).alias("_sum_frt"),
                  count_if(resolved_ttr).alias("ttr_threads_resolved"),
                  sum_if(resolved_ttr, ttr).alias("_sum_ttr"),
                  F.sum("message_count").alias("_sum_messages"))
             .join(companies.select("company_id", "company_name", "region"), "company_id", "left"))
    return g.select(
        "report_month", "company_id", "company_name", "company_tier", "region",
        "thread_volume", "threads_resolved", "threads_open_eod", "escalations",
        "high_priority_threads",
        r1(ratio(F.col("threads_resolved") * 100, "thread_volume")).alias("resolution_rate_pct"),
        "frt_threads_with_response",
        r1(ratio("_sum_frt", "frt_threads_with_response")).alias("avg_frt_mins"),
        "ttr_threads_resolved",
        r1(ratio("_sum_ttr", "ttr_threads_resolved")).alias("avg_ttr_mins"),
        r1(ratio("_sum_messages", "thread_volume")).alias("avg_messages_per_thread"))


def product_friction_monthly(thread_days: DataFrame) -> DataFrame:
    """Threads per month and label, their growth and share, and the problem that most
    accounts report.

    A problem is a title without regard to case and blanks. Threads are first
    counted per problem and account, which leaves little for the busiest label."""
    month = month_first_day("created_date").alias("report_month")
    problem = F.trim(F.regexp_replace(F.lower("title"), "[ \\t\\r\\n]+", " ")).alias("problem")
    by_account = (thread_days.groupBy(month, "label", problem, "company_id")
                  .agg(F.count(F.lit(1)).alias("threads"), count_if(F.col("is_escalated")).alias("escalated")))
    top = (by_account.groupBy("report_month", "label", "problem")
           .agg(F.count("company_id").alias("companies"), F.sum("threads").alias("threads"))
           .groupBy("report_month", "label")
           .agg(F.min(F.struct((-F.col("companies")).alias("fewer"), (-F.col("threads")).alias("rarer"),
                               "problem")).alias("top")))
    volumes = (by_account.groupBy("report_month", "label", "company_id")
               .agg(F.sum("threads").alias("threads"), F.sum("escalated").alias("escalated"))
               .groupBy("report_month", "label")
               .agg(F.sum("threads").alias("thread_volume"), F.sum("escalated").alias("escalated"),
                    F.count("company_id").alias("companies")))
    before = Window.partitionBy("label").orderBy("report_month")
    follows = F.lag("report_month").over(before) == F.add_months("report_month", -1)
    all_labels = F.sum("thread_volume").over(Window.partitionBy("report_month"))
    joined = volumes.join(top.select(F.col("report_month").alias("_month"), F.col("label").alias("_label"),
                                     "top"), F.expr("report_month = _month and label <=> _label"))
    return joined.select(
        "report_month", "label", "thread_volume",
        F.coalesce(F.when(follows, F.lag("thread_volume").over(before)), F.lit(0)).alias("previous_volume"),
        pct("thread_volume", all_labels).alias("share_pct"),
        pct("escalated", "thread_volume").alias("escalation_rate_pct"), "companies",
        F.col("top.problem").alias("top_problem"), (-F.col("top.fewer")).alias("top_problem_companies"))


# Reference SQL (DuckDB), used by the tests.
FACT_THREADS_SQL = f"""
SELECT t.thread_id, t.company_id, t.customer_id, t.assigned_agent_id, t.tenant_id,
       c.company_name, t.company_tier, c.region, t.channel, t.priority, t.label,
       CAST(t.created_at AS DATE) AS created_date, CAST(t.resolved_at AS DATE) AS resolved_date,
       t.is_resolved, t.is_escalated, t.is_high_priority, t.is_assigned,
       t.first_response_time_mins, t.resolution_time_mins, t.message_count,
       t.created_at, t.updated_at, t.resolved_at
FROM ({STG_THREADS_SQL}) t LEFT JOIN ({STG_COMPANIES_SQL}) c ON t.company_id = c.company_id
"""


def dim_thread_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
SELECT f.*, u.full_name AS customer_name, u.email AS customer_email,
       CASE WHEN NOT f.is_resolved THEN 'open'
            WHEN f.resolution_time_mins <= 60 THEN 'within_1h'
            WHEN f.resolution_time_mins <= 480 THEN 'within_8h'
            WHEN f.resolution_time_mins <= 1440 THEN 'within_24h'
            WHEN f.resolution_time_mins <= 10080 THEN 'within_7d'
            ELSE 'over_7d' END AS resolution_bucket,
       CASE WHEN NOT f.is_resolved THEN
            CAST(datediff('hour', f.created_at, TIMESTAMP '{as_of}') AS BIGINT) END AS age_hours_open
FROM ({FACT_THREADS_SQL}) f LEFT JOIN ({STG_CUSTOMERS_SQL}) u ON f.customer_id = u.customer_id
"""


DIM_THREAD_SQL = dim_thread_sql()

FACT_THREAD_MEASURES_SQL = f"""
SELECT created_date, channel, priority, company_tier,
       count(*) AS total_threads,
       count(*) FILTER (WHERE is_resolved) AS resolved_threads,
       count(*) FILTER (WHERE NOT is_resolved) AS open_threads,
       count(*) FILTER (WHERE is_escalated) AS escalated_threads,
       count(*) FILTER (WHERE is_high_priority) AS high_priority_threads,
       count(first_response_time_mins) AS frt_response_count,
       CAST(sum(first_response_time_mins) AS BIGINT) AS sum_frt_mins,
       count(*) FILTER (WHERE is_resolved AND resolution_time_mins IS NOT NULL) AS ttr_resolved_count,
       CAST(sum(resolution_time_mins) FILTER (WHERE is_resolved) AS BIGINT) AS sum_ttr_mins,
       CAST(sum(message_count) AS BIGINT) AS sum_messages,
       round(quantile_cont(first_response_time_mins, 0.5), 1) AS median_frt_mins,
       round(quantile_cont(first_response_time_mins, 0.9), 1) AS p90_frt_mins,
       round(quantile_cont(resolution_time_mins, 0.5), 1) AS median_ttr_mins,
       round(quantile_cont(resolution_time_mins, 0.9), 1) AS p90_ttr_mins
FROM ({FACT_THREADS_SQL})
GROUP BY created_date, channel, priority, company_tier
"""

MART_SUPPORT_MONTHLY_SQL = f"""
SELECT CAST(date_trunc('month', created_date) AS DATE) AS report_month, company_id, company_name,
       company_tier, region,
       count(*) AS thread_volume,
       count(*) FILTER (WHERE is_resolved) AS threads_resolved,
       count(*) FILTER (WHERE NOT is_resolved) AS threads_open_eod,
       count(*) FILTER (WHERE is_escalated) AS escalations,
       count(*) FILTER (WHERE is_high_priority) AS high_priority_threads,
       round(100.0 * count(*) FILTER (WHERE is_resolved) / count(*), 1) AS resolution_rate_pct,
       count(first_response_time_mins) AS frt_threads_with_response,
       round(sum(first_response_time_mins) / nullif(count(first_response_time_mins), 0), 1) AS avg_frt_mins,
       count(*) FILTER (WHERE is_resolved AND resolution_time_mins IS NOT NULL) AS ttr_threads_resolved,
       round(sum(resolution_time_mins) FILTER (WHERE is_resolved)
             / nullif(count(*) FILTER (WHERE is_resolved AND resolution_time_mins IS NOT NULL), 0), 1)
             AS avg_ttr_mins,
       round(sum(message_count) / count(*), 1) AS avg_messages_per_thread
FROM ({FACT_THREADS_SQL})
GROUP BY ALL
"""


PRODUCT_FRICTION_MONTHLY_SQL = f"""
WITH t AS (SELECT CAST(created_month AS DATE) AS report_month, label, company_id, is_escalated,
                  trim(regexp_replace(lower(title), '[ \\t\\r\\n]+', ' ', 'g')) AS problem
           FROM ({STG_THREADS_SQL})),
p AS (SELECT report_month, label, problem, count(DISTINCT company_id) AS companies,
             row_number() OVER (PARTITION BY report_month, label
               ORDER BY count(DISTINCT company_id) DESC, count(*) DESC, problem) AS rn
      FROM t GROUP BY report_month, label, problem),
v AS (SELECT report_month, label, count(*) AS n, count(*) FILTER (WHERE is_escalated) AS e,
             count(DISTINCT company_id) AS companies,
             sum(count(*)) OVER (PARTITION BY report_month) AS total FROM t GROUP BY report_month, label)
SELECT v.report_month, v.label, v.n AS thread_volume, coalesce(b.n, 0) AS previous_volume,
       round(100.0 * v.n / v.total, 1) AS share_pct,
       round(100.0 * v.e / v.n, 1) AS escalation_rate_pct, v.companies, p.problem AS top_problem,
       p.companies AS top_problem_companies
FROM v JOIN p ON p.rn = 1 AND p.report_month = v.report_month AND p.label IS NOT DISTINCT FROM v.label
LEFT JOIN v b ON b.report_month = v.report_month - INTERVAL 1 MONTH AND b.label IS NOT DISTINCT FROM v.label
"""
