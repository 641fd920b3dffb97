"""History: type-2 account history built by periodic snapshot runs, and the
month-end account status derived from version history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, StringType, StructField, StructType,
                               TimestampType)

from deskpulse import DEFAULT_AS_OF
from deskpulse.functions.exprs import as_of_literal

TRACKED = ("company_id", "company_name", "company_tier", "region", "is_active", "is_paying",
           "mrr_usd", "updated_at")

HISTORY_SCHEMA = StructType([
    StructField("company_id", StringType()), StructField("company_name", StringType()),
    StructField("company_tier", StringType()), StructField("region", StringType()),
    StructField("is_active", BooleanType()), StructField("is_paying", BooleanType()),
    StructField("mrr_usd", IntegerType()), StructField("updated_at", TimestampType()),
    StructField("scd_id", StringType()), StructField("snapshot_at", TimestampType()),
    StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType()),
])
HISTORY_COLUMNS = tuple(f.name for f in HISTORY_SCHEMA.fields)


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], HISTORY_SCHEMA)


def newest_rows(rows: DataFrame, key: str = "company_id") -> DataFrame:
    """The newest history row of each key among rows that successive runs wrote.

    A row that a run closed replaces the same row while it was open."""
    newest = F.max_by(F.struct(*[c for c in HISTORY_COLUMNS if c != key]),
                      F.struct("snapshot_at", "valid_to"))
    return rows.groupBy(key).agg(newest.alias("row")).select(key, "row.*")


def snapshot_changes(newest: DataFrame, current: DataFrame, run_ts: str, whole: bool = False,
                     key: str = "company_id") -> DataFrame:
    """What one snapshot run changes in type-2 history (timestamp strategy).

    ``newest`` holds the newest history row of each key, open or closed, and
    ``current`` one row per key: the staged accounts as of the run. A new key
    opens a row valid from its ``updated_at``; a strictly newer ``updated_at``
    closes the open row at that instant and opens another; an equal or older
    one changes nothing; an open key missing from ``current`` is closed at
    ``run_ts`` and a returning key opens a new row, never before its previous
    close, so a key's intervals never overlap.

    Returns history rows with ``part``: ``closed`` for rows that this run
    closed for good, ``newest`` for the newest row of each key that changed, or
    of every key with ``whole``. Merging the same run twice changes nothing.
    """
    run = as_of_literal(run_ts)
    both = (newest.select(key, F.struct(*HISTORY_COLUMNS).alias("old"))
            .join(current.select(key, F.struct(*TRACKED).alias("new")), key, "full_outer"))
    old, new = F.col("old"), F.col("new")
    is_open = old.isNotNull() & old["valid_to"].isNull()
    newer = F.coalesce(new["updated_at"] > old["updated_at"], F.lit(False))
    closes = is_open & (new.isNull() | newer)
    opens = new.isNotNull() & (~is_open | newer)
    start = F.greatest(new["updated_at"], old["valid_from"], old["valid_to"])

    closed = old.withField("valid_to", F.when(new.isNull(), run).otherwise(start))
    opened = (new.withField("scd_id", F.md5(F.concat_ws("|", F.col(key),
                                                        F.unix_micros(start).cast("string"))))
              .withField("snapshot_at", run).withField("valid_from", start)
              .withField("valid_to", F.lit(None).cast("timestamp")))
    after = F.when(opens, opened).when(closes, closed).otherwise(old)
    written = F.array_compact(F.array(
        F.when(closes, F.struct(F.lit("closed").alias("part"), closed.alias("row"))),
        F.when(opens | closes | F.lit(whole), F.struct(F.lit("newest").alias("part"),
                                                       after.alias("row")))))
    return both.select(F.explode(written).alias("w")).select("w.row.*", "w.part")


def monthly_runs(first: str = "2023-02-01", last: str = "2026-10-01") -> list[str]:
    """Run instants at 00:00 UTC on the first of each month, ends included."""
    d = dt.date.fromisoformat(first)
    end = dt.date.fromisoformat(last)
    out = []
    while d <= end:
        out.append(f"{d.isoformat()} 00:00:00")
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def expand_to_months(intervals: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Month-end states from validity intervals.

    ``intervals`` has ``company_id, company_tier, is_active, mrr_usd,
    valid_from, valid_to`` (NULL while open) and ``_first_month``, the
    account's first month. Each interval expands to exactly the months whose
    last instant (or ``as_of`` for the month holding it) falls inside it, so
    the output is linear in the months covered. MRR is 0 while inactive."""
    asof = as_of_literal(as_of)
    asof_month = F.trunc(F.to_date(asof), "month")
    v = intervals.filter(F.col("valid_from") <= asof)
    start = F.greatest(F.trunc(F.to_date("valid_from"), "month"), F.col("_first_month"))
    end = (F.when(F.col("valid_to").isNull() | (F.col("valid_to") > asof), asof_month)
            .otherwise(F.add_months(F.trunc(F.to_date("valid_to"), "month"), -1)))
    v = v.withColumn("_start", start).withColumn("_end", end).filter(F.col("_start") <= F.col("_end"))
    months = v.withColumn("snapshot_month",
                          F.explode(F.sequence("_start", "_end", F.expr("INTERVAL 1 MONTH"))))
    return months.select(
        "company_id", F.col("snapshot_month").cast("date"), "company_tier", "is_active",
        F.when(F.col("is_active"), F.col("mrr_usd")).otherwise(F.lit(0))
         .cast("decimal(18,3)").alias("mrr_usd"))


def monthly_status_from_history(companies: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One status row per account and month, from version history.

    A version is valid from its ``updated_at`` until the next version's.
    Each month takes the version valid at its last instant (at ``as_of`` for
    the month holding ``as_of``), from the month of the account's creation
    through ``as_of``'s month; months before the first version are left out.
    Every version expands to exactly the months it covers, so the output is
    linear in the months and no version is paired with another's months."""
    versions = companies.dropDuplicates(["id", "updated_at"])
    w = Window.partitionBy("id").orderBy("updated_at")
    intervals = versions.select(
        F.col("id").alias("company_id"), F.col("tier").alias("company_tier"), "is_active",
        "mrr_usd", F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        F.trunc(F.to_date(F.min("created_at").over(Window.partitionBy("id"))), "month")
        .alias("_first_month"))
    return expand_to_months(intervals, as_of)


def monthly_status_from_snapshots(history: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One status row per account and month from stored type-2 history.

    The history's validity intervals are expanded to month-end states from
    the month of each account's first row. Because snapshot runs happen at
    the start of each month, the state a run opens is the state at the end of
    the month before, so this agrees with ``monthly_status_from_history`` on
    completed months."""
    first = F.trunc(F.to_date(F.min("valid_from").over(Window.partitionBy("company_id"))),
                    "month")
    return expand_to_months(
        history.select("company_id", "company_tier", "is_active", "mrr_usd", "valid_from",
                       "valid_to", first.alias("_first_month")), as_of)


# Reference SQL (DuckDB), used by the tests: the final history of monthly
# runs written in closed form. A version is first seen by the run on the
# first of the month after its update; of several versions first seen by
# the same run only the newest is opened; each opened row closes when the
# next one opens.
def company_snapshot_sql(first_run: str = "2023-02-01", last_run: str = "2026-10-01") -> str:
    return f"""
WITH c AS (
  SELECT DISTINCT id AS company_id, name AS company_name, tier AS company_tier, region, is_active,
         coalesce(tier IN ('enterprise', 'pro'), false) AS is_paying, mrr_usd,
         updated_at AT TIME ZONE 'UTC' AS updated_at FROM companies),
r AS (SELECT *, greatest(date_trunc('month', updated_at) + INTERVAL 1 MONTH,
                         TIMESTAMP '{first_run} 00:00:00') AS first_run FROM c),
o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id, first_run
                                                  ORDER BY updated_at DESC) AS rn FROM r)
      WHERE rn = 1 AND first_run <= TIMESTAMP '{last_run} 00:00:00')
SELECT company_id, company_name, company_tier, region, is_active, is_paying, mrr_usd, updated_at,
       md5(company_id || '|' || CAST(epoch_us(updated_at) AS VARCHAR)) AS scd_id,
       first_run AS snapshot_at, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY company_id ORDER BY updated_at) AS valid_to
FROM o
"""


COMPANY_SNAPSHOT_SQL = company_snapshot_sql()


# Reference SQL (DuckDB), used by the tests: the state at each month's
# instant found by a brute-force as-of lookup over all versions.
def monthly_status_from_history_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"""
WITH v AS (SELECT DISTINCT id, tier, is_active, mrr_usd,
                  created_at AT TIME ZONE 'UTC' AS created_at,
                  updated_at AT TIME ZONE 'UTC' AS updated_at FROM companies),
c AS (SELECT id, date_trunc('month', min(created_at)) AS first_month FROM v GROUP BY id),
m AS (SELECT c.id, CAST(g.generate_series AS DATE) AS snapshot_month
      FROM c, generate_series(c.first_month, date_trunc('month', TIMESTAMP '{as_of}'),
                              INTERVAL 1 MONTH) g),
t AS (SELECT id, snapshot_month,
             least(CAST(snapshot_month AS TIMESTAMP) + INTERVAL 1 MONTH - INTERVAL 1 MICROSECOND,
                   TIMESTAMP '{as_of}') AS at FROM m),
s AS (SELECT t.id, t.snapshot_month, v.tier, v.is_active, v.mrr_usd,
             row_number() OVER (PARTITION BY t.id, t.snapshot_month ORDER BY v.updated_at DESC) AS rn
      FROM t JOIN v ON v.id = t.id AND v.updated_at <= t.at)
SELECT id AS company_id, snapshot_month, tier AS company_tier, is_active,
       CAST(CASE WHEN is_active THEN mrr_usd ELSE 0 END AS DECIMAL(18, 3)) AS mrr_usd
FROM s WHERE rn = 1
"""


MONTHLY_STATUS_FROM_HISTORY_SQL = monthly_status_from_history_sql()
