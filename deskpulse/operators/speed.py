"""Response and resolution times over any period: exact percentiles from stored
daily counts, and time to resolve with open threads counted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse import DEFAULT_AS_OF
from deskpulse.functions.exprs import as_of_literal, count_if, r1
from deskpulse.operators.staging import STG_THREADS_SQL

SPEEDS = {"frt": "first_response_time_mins", "ttr": "resolution_time_mins"}
GRAINS = ("week", "month", "quarter")


def daily_speed_counts(fact: DataFrame, dimensions: Sequence[str] = ("channel", "company_tier")
                       ) -> DataFrame:
    """How many threads of each day and group took how many minutes.

    One row per day, group, ``measure`` (``frt``, ``ttr``, or ``threads`` for all
    threads) and number of ``minutes``. Rows of several days can be added up, and
    give the same percentiles as the threads. ``dimensions`` are columns of the
    thread fact."""
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(c).alias("minutes"))
                         for name, c in SPEEDS.items()],
                       F.struct(F.lit("threads").alias("measure"), F.lit(None).cast("int").alias("minutes")))
    return (fact.select("created_date", *dimensions, F.inline(measures))
            .where("minutes is not null or measure = 'threads'")
            .groupBy("created_date", *dimensions, "measure", "minutes")
            .agg(F.count(F.lit(1)).alias("n")))


def speed_percentiles(counts: DataFrame, dimensions: Sequence[str] = ("channel", "company_tier"),
                      grains: Sequence[str] = GRAINS) -> DataFrame:
    """Threads and exact median and p90 times per period, from daily counts.

    Every dimension also has rows for all its values together, where it is NULL.
    Other dimensions of the counts are added up."""
    periods = F.explode(F.array(*[F.struct(
        F.lit(g).alias("grain"), F.trunc("created_date", g).alias("period_start")) for g in grains]))
    rows = (counts.select(periods.alias("_p"), *dimensions, "measure", "minutes", "n")
            .groupBy("_p.grain", "_p.period_start", *dimensions, "measure", "minutes")
            .agg(F.sum("n").alias("n")))
    for d in dimensions:
        rows = rows.withColumn(d, F.explode(F.array(F.col(d), F.lit(None))))

    def of(measure: str, value: str) -> Column:
        return F.when(F.col("measure") == measure, F.col(value))

    def quantile(measure: str, p: float) -> Column:
        return r1(F.percentile(of(measure, "minutes"), F.lit(p), F.coalesce(of(measure, "n"), F.lit(0))))

    speeds = [c for m in SPEEDS for c in (
        F.coalesce(F.sum(of(m, "n")), F.lit(0)).alias(f"{m}_count"),
        quantile(m, 0.5).alias(f"median_{m}_mins"), quantile(m, 0.9).alias(f"p90_{m}_mins"))]
    return (rows.groupBy("grain", "period_start", *dimensions)
            .agg(F.sum(of("threads", "n")).alias("threads"), *speeds))


def time_to_resolve(threads: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Median and p90 time until threads are resolved, open threads included, per
    tier and channel.

    This is the Kaplan-Meier estimate: an open thread counts as waiting up to its
    present age and says nothing about later. Threads are first counted per whole
    minute, so the windows sort durations and not threads."""
    now = as_of_literal(as_of)

    def minutes(end: Column) -> Column:
        return F.floor((F.unix_micros(end) - F.unix_micros("created_at")) / 60_000_000)

    resolved = F.col("is_resolved")
    group = ["company_tier", "channel"]
    counts = (threads.where(F.col("created_at") < now)
              .select(*group, "is_resolved",
                      F.when(resolved, F.coalesce(F.col("resolution_time_mins").cast("long"),
                                                  minutes(F.col("resolved_at"))))
                      .otherwise(minutes(now)).alias("mins"))
              .where("mins is not null").groupBy(*group, "mins")
              .agg(F.count(F.lit(1)).alias("n"), count_if(resolved).alias("r")))
    longest_first = Window.partitionBy(*group).orderBy(F.desc("mins"))
    shortest_first = Window.partitionBy(*group).orderBy("mins")
    step = F.col("r") / F.col("waiting")
    kept = F.exp(F.sum(F.when(step < 1, F.log1p(-step)).otherwise(0.0)).over(shortest_first))
    none_left = F.max(step >= 1).over(shortest_first)
    curve = (counts.withColumn("waiting", F.sum("n").over(longest_first))
             .withColumn("open", F.when(none_left, 0.0).otherwise(F.round(kept, 9))))

    def reached(share: float) -> Column:
        return F.min(F.when((F.col("open") <= share) & (F.col("r") > 0), F.col("mins")))

    def open_after(mins: int) -> Column:
        # The curve only falls, so its lowest point so far is its latest.
        return r1(100 * F.coalesce(F.min(F.when(F.col("mins") <= mins, F.col("open"))), F.lit(1.0)))

    return curve.groupBy(*group).agg(
        F.sum("n").alias("threads"), F.sum("r").alias("resolved_threads"),
        reached(0.5).alias("median_mins"), reached(0.1).alias("p90_mins"),
        open_after(1440).alias("open_after_1d_pct"), open_after(10080).alias("open_after_7d_pct"))


# Reference SQL (DuckDB), used by the tests: percentiles taken from the threads.
SPEED_PERCENTILES_SQL = f"""
WITH t AS (SELECT channel, company_tier, first_response_time_mins AS f, resolution_time_mins AS r,
                  unnest([{{'g': 'week', 's': date_trunc('week', created_at)}},
                          {{'g': 'month', 's': date_trunc('month', created_at)}},
                          {{'g': 'quarter', 's': date_trunc('quarter', created_at)}}]) AS p
           FROM ({STG_THREADS_SQL}))
SELECT p.g AS grain, CAST(p.s AS DATE) AS period_start, channel, company_tier, count(*) AS threads,
       count(f) AS frt_count, round(quantile_cont(f, 0.5), 1) AS median_frt_mins,
       round(quantile_cont(f, 0.9), 1) AS p90_frt_mins, count(r) AS ttr_count,
       round(quantile_cont(r, 0.5), 1) AS median_ttr_mins, round(quantile_cont(r, 0.9), 1) AS p90_ttr_mins
FROM t GROUP BY p.g, p.s, CUBE (channel, company_tier)
"""

# Reference SQL (DuckDB), used by the tests: the product over all earlier durations.
TIME_TO_RESOLVE_SQL = f"""
WITH d AS (SELECT company_tier, channel, is_resolved,
                  CASE WHEN is_resolved THEN coalesce(resolution_time_mins,
                         CAST(floor(epoch(resolved_at - created_at) / 60) AS BIGINT))
                       ELSE CAST(floor(epoch(TIMESTAMP '{DEFAULT_AS_OF}' - created_at) / 60) AS BIGINT)
                  END AS mins
           FROM ({STG_THREADS_SQL}) WHERE created_at < TIMESTAMP '{DEFAULT_AS_OF}'),
g AS (SELECT company_tier, channel, mins, count(*) FILTER (WHERE is_resolved) AS r, count(*) AS n
      FROM d WHERE mins IS NOT NULL GROUP BY ALL),
w AS (SELECT a.company_tier, a.channel, a.mins, any_value(a.r) AS r, any_value(a.n) AS n,
             1.0::DOUBLE - any_value(a.r)::DOUBLE / sum(b.n) AS keep
      FROM g a JOIN g b ON a.company_tier = b.company_tier AND a.channel = b.channel AND b.mins >= a.mins
      GROUP BY a.company_tier, a.channel, a.mins),
s AS (SELECT a.company_tier, a.channel, a.mins, any_value(a.r) AS r, any_value(a.n) AS n,
             round(product(b.keep), 9) AS open
      FROM w a JOIN w b ON a.company_tier = b.company_tier AND a.channel = b.channel AND b.mins <= a.mins
      GROUP BY a.company_tier, a.channel, a.mins)
SELECT company_tier, channel, sum(n) AS threads, sum(r) AS resolved_threads,
       min(mins) FILTER (WHERE open <= 0.5) AS median_mins, min(mins) FILTER (WHERE open <= 0.1) AS p90_mins,
       round(100 * coalesce(min(open) FILTER (WHERE mins <= 1440), 1), 1) AS open_after_1d_pct,
       round(100 * coalesce(min(open) FILTER (WHERE mins <= 10080), 1), 1) AS open_after_7d_pct
FROM s GROUP BY ALL
"""
