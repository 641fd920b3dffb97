"""Reports that look back: accounts as they were when a thread was created, and
support figures as they stood when their month closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import DEFAULT_AS_OF
from deskpulse.functions.exprs import as_of_literal, count_if, month_first_day, pct, r1
from deskpulse.operators.staging import STG_THREADS_SQL


def thread_account_at_creation(threads: DataFrame, versions: DataFrame) -> DataFrame:
    """Tier, region, MRR and status that each thread's account had when the thread
    was created; the account's first version stands for the time before it.

    ``threads`` is staged threads, ``versions`` all shaped account versions. Every
    version is spread over the months in which it was valid, so the join meets on
    account and month: an account with very many threads or versions is spread
    over its months, and no thread is compared with the whole history."""
    span = threads.agg(F.min("created_at").alias("first"), F.max("created_at").alias("last")).first()
    start, end = F.lit(span["first"]).cast("timestamp"), F.lit(span["last"]).cast("timestamp")
    by_time = Window.partitionBy("company_id").orderBy("updated_at")
    states = (versions.dropDuplicates(["company_id", "updated_at"])
              .select(F.col("company_id").alias("_account"), F.col("company_tier").alias("account_tier"),
                      F.col("region").alias("account_region"), F.col("mrr_usd").alias("account_mrr_usd"),
                      F.col("is_active").alias("account_is_active"), F.col("updated_at").alias("_since"),
                      F.when(F.lag("updated_at").over(by_time).isNotNull(), F.col("updated_at"))
                      .alias("_from"),
                      F.lead("updated_at").over(by_time).alias("_until"))
              .withColumns({"_first": month_first_day(F.greatest("_from", start)),
                            "_last": month_first_day(F.least("_until", end))})
              .where("_first <= _last")
              .withColumn("_month", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH")))))
    created = F.col("created_at")
    valid = ((F.col("company_id") == F.col("_account"))
             & (month_first_day(created) == F.col("_month"))
             & (F.col("_from").isNull() | (F.col("_from") <= created))
             & (F.col("_until").isNull() | (created < F.col("_until"))))
    return (threads.select("thread_id", "company_id", "created_at").join(states, valid, "left")
            .select("thread_id", "company_id", "created_at", "account_tier", "account_region",
                    "account_mrr_usd", "account_is_active",
                    F.coalesce(F.col("_since") <= created, F.lit(False)).alias("state_known")))


def support_figures_restated(versions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Support figures per month and tier as they stood when the month closed, beside
    today's.

    ``versions`` holds all shaped thread versions. A version counts in the first
    figures of its creation month if it was the newest one when that month ended,
    so both sides come from one pass and no month is built again."""
    of_thread = Window.partitionBy("thread_id")
    by_time = of_thread.orderBy("updated_at")
    closed = F.add_months(month_first_day("created_at"), 1).cast("timestamp")
    following = F.lead("updated_at").over(by_time)
    rows = (versions.select("thread_id", "updated_at", "created_at", "company_tier", "is_resolved",
                            "is_escalated", "first_response_time_mins")
            .dropDuplicates(["thread_id", "updated_at"])
            .withColumns({"now": following.isNull(), "closed": closed,
                          "first": (F.col("updated_at") < closed) & (following.isNull() | (following >= closed)),
                          "late": F.min("updated_at").over(of_thread) >= closed})
            .where((F.col("closed") <= as_of_literal(as_of)) & (F.col("now") | F.col("first"))))

    def figures(side: str) -> list:
        on = F.col(side)
        return [count_if(on).alias(f"{side}_threads"),
                count_if(on & F.col("is_resolved")).alias(f"{side}_resolved"),
                count_if(on & F.col("is_escalated")).alias(f"{side}_escalated"),
                r1(F.avg(F.when(on, F.col("first_response_time_mins")))).alias(f"{side}_avg_frt_mins")]

    sums = (rows.groupBy(month_first_day("created_at").alias("report_month"), "company_tier")
            .agg(*figures("first"), *figures("now"),
                 count_if(F.col("now") & F.col("late")).alias("late_threads")))
    return sums.select(
        "report_month", "company_tier", "first_threads", "now_threads", "late_threads",
        "first_resolved", "now_resolved", "first_escalated", "now_escalated",
        pct("first_resolved", "first_threads").alias("first_resolution_rate_pct"),
        pct("now_resolved", "now_threads").alias("now_resolution_rate_pct"),
        "first_avg_frt_mins", "now_avg_frt_mins")


# Reference SQL (DuckDB), used by the tests: the account's state looked up per thread.
THREAD_ACCOUNT_AT_CREATION_SQL = f"""
WITH v AS (SELECT DISTINCT id, tier, region, mrr_usd, is_active,
                  updated_at AT TIME ZONE 'UTC' AS updated_at FROM companies),
t AS (SELECT thread_id, company_id, created_at FROM ({STG_THREADS_SQL})),
j AS (SELECT t.*, v.*, coalesce(v.updated_at <= t.created_at, false) AS known,
             row_number() OVER (PARTITION BY thread_id ORDER BY v.updated_at <= t.created_at DESC,
               CASE WHEN v.updated_at <= t.created_at THEN -epoch_us(v.updated_at)
                    ELSE epoch_us(v.updated_at) END) AS rn
      FROM t LEFT JOIN v ON v.id = t.company_id)
SELECT thread_id, company_id, created_at, tier AS account_tier, region AS account_region,
       mrr_usd AS account_mrr_usd, is_active AS account_is_active, known AS state_known
FROM j WHERE rn = 1
"""

# Reference SQL (DuckDB), used by the tests: every month's first build made on its own.
SUPPORT_FIGURES_RESTATED_SQL = f"""
WITH v AS (SELECT DISTINCT id, company_tier, status, is_escalated, first_response_time_mins AS frt,
                  created_at AT TIME ZONE 'UTC' AS created_at,
                  updated_at AT TIME ZONE 'UTC' AS updated_at FROM threads),
m AS (SELECT DISTINCT date_trunc('month', created_at) AS start FROM v
      WHERE date_trunc('month', created_at) + INTERVAL 1 MONTH <= TIMESTAMP '{DEFAULT_AS_OF}'),
b AS (SELECT start, v.*, row_number() OVER (PARTITION BY start, id ORDER BY updated_at DESC) AS rn
      FROM m JOIN v ON updated_at < start + INTERVAL 1 MONTH),
f AS (SELECT start, company_tier, count(*) AS n, count(*) FILTER (WHERE status = 'done') AS r,
             count(*) FILTER (WHERE is_escalated) AS e, round(avg(frt), 1) AS a
      FROM b WHERE rn = 1 AND date_trunc('month', created_at) = start GROUP BY ALL),
c AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn,
             min(updated_at) OVER (PARTITION BY id) AS seen FROM v),
t AS (SELECT start, company_tier, count(*) AS n, count(*) FILTER (WHERE status = 'done') AS r,
             count(*) FILTER (WHERE is_escalated) AS e, round(avg(frt), 1) AS a,
             count(*) FILTER (WHERE seen >= start + INTERVAL 1 MONTH) AS late
      FROM c JOIN m ON date_trunc('month', created_at) = start WHERE rn = 1 GROUP BY ALL)
SELECT CAST(start AS DATE) AS report_month, company_tier, coalesce(f.n, 0) AS first_threads,
       coalesce(t.n, 0) AS now_threads, coalesce(late, 0) AS late_threads,
       coalesce(f.r, 0) AS first_resolved, coalesce(t.r, 0) AS now_resolved,
       coalesce(f.e, 0) AS first_escalated, coalesce(t.e, 0) AS now_escalated,
       round(100.0 * f.r / f.n, 1) AS first_resolution_rate_pct,
       round(100.0 * t.r / t.n, 1) AS now_resolution_rate_pct,
       f.a AS first_avg_frt_mins, t.a AS now_avg_frt_mins
FROM f FULL JOIN t USING (start, company_tier)
"""
