"""Data-quality checks. Each check returns its violations, so an empty
result is a pass; the report runs a list of checks and counts failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = ("enterprise", "pro", "starter", "free")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen in more than one row, as text, with their row count."""
    return (df.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Every row whose column is NULL, unchanged."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match) with their row count."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))


# Key column of each staged table that others refer to, and who refers to it by that column.
REFERENCES = {
    "stg_companies": ("company_id", ("stg_tenants", "stg_customers", "stg_threads",
                                     "stg_thread_events", "stg_sla_breaches",
                                     "stg_company_snapshots")),
    "stg_tenants": ("tenant_id", ("stg_customers", "stg_threads")),
    "stg_customers": ("customer_id", ("stg_threads", "stg_thread_events", "stg_sla_breaches")),
    "stg_threads": ("thread_id", ("stg_thread_events", "stg_sla_breaches")),
}


def relationship_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference between staged tables: rows, NULLs and orphans.

    Every table is read once and reduced to its distinct references with their
    row counts. Only those meet the parents' keys, in one join for all
    references, so a key that owns many rows is no heavier than others."""
    columns: dict[str, list] = {}
    for parent, (key, children) in REFERENCES.items():
        for child in children:
            columns.setdefault(child, []).append((key, parent))
    names = ["model", "column_name", "parent_model"]
    spark = tables["stg_companies"].sparkSession
    every = spark.createDataFrame([(m, c, p) for m, refs in columns.items() for c, p in refs],
                                  ", ".join(f"{n} string" for n in names))
    found = reduce(DataFrame.unionByName, [
        tables[model].select(F.inline(F.array(*[
            F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                     F.lit(p).alias("parent_model"), F.col(c).alias("value")) for c, p in refs])))
        .groupBy(*names, "value").agg(F.count(F.lit(1)).alias("n")) for model, refs in columns.items()])
    keys = reduce(DataFrame.unionByName, [
        tables[parent].filter(F.col(key).isNotNull())
        .select(F.lit(parent).alias("parent_model"), F.col(key).alias("value"), F.lit(True).alias("known"))
        for parent, (key, _) in REFERENCES.items()])
    null, orphan = F.col("value").isNull(), F.col("value").isNotNull() & F.col("known").isNull()
    counts = (found.join(keys, ["parent_model", "value"], "left").groupBy(*names)
              .agg(F.sum("n").alias("row_count"), F.sum(F.when(null, F.col("n"))).alias("null_rows"),
                   F.sum(F.when(orphan, F.col("n"))).alias("orphan_rows"),
                   F.count(F.when(orphan, 1)).alias("orphan_keys")))
    return every.join(counts, names, "left").select(*names, *[
        F.coalesce(c, F.lit(0)).alias(c)
        for c in ("row_count", "null_rows", "orphan_rows", "orphan_keys")])


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str
    values: tuple[str, ...] = ()


def _checks() -> tuple[Check, ...]:
    out = []

    def add(model, kinds, *columns, values=()):
        for c in columns:
            for k in kinds:
                out.append(Check(model, c, k, tuple(values)))

    add("time_spine", ("unique", "not_null"), "date_day")
    add("dim_customer", ("unique", "not_null"), "customer_id")
    add("dim_customer", ("not_null",), "company_id", "health_status")
    add("dim_customer", ("accepted_values",), "customer_status", values=("active", "idle", "churned"))
    add("dim_customer", ("accepted_values",), "company_tier", values=TIERS)
    add("dim_company", ("unique", "not_null"), "company_id")
    add("dim_company", ("accepted_values",), "company_tier", values=TIERS)
    add("fact_thread_measures", ("not_null",), "created_date", "total_threads")
    add("fact_sla_performance", ("not_null",), "company_id")
    add("fact_sla_performance", ("accepted_values",), "risk_flag",
        values=("critical", "warning", "ok"))
    add("fact_agent_daily", ("not_null",), "activity_date", "agent_id")
    add("dim_agent_workload", ("unique", "not_null"), "agent_id")
    add("dim_agent_workload", ("accepted_values",), "workload_status",
        values=("light", "normal", "busy", "overloaded"))
    add("fact_mrr_monthly", ("not_null",), "snapshot_month", "company_tier")
    add("fact_company_cohorts", ("not_null",), "cohort_month", "company_tier", "cohort_size")
    add("fact_company_cohorts", ("accepted_values",), "company_tier",
        values=("enterprise", "pro", "starter"))
    for mart in ("mart_support_monthly", "mart_revenue_monthly", "mart_sla_monthly"):
        add(mart, ("not_null",), "report_month", "company_tier")
    add("mart_customer_health", ("unique", "not_null"), "company_tier")
    return tuple(out)


# The warehouse's column checks, one per model, column and kind.
WAREHOUSE_CHECKS = _checks()


def _model_failures(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """All NULL and accepted-value checks of one model in one pass over it;
    each uniqueness check adds one grouped pass over its column."""
    parts = []
    single = [c for c in checks if c.kind != "unique"]
    if single:
        aggs = []
        for i, c in enumerate(single):
            col = F.col(c.column)
            if c.kind == "not_null":
                aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"c{i}"))
            else:
                aggs.append(F.countDistinct(F.when(~col.isin(list(c.values)), col)).alias(f"c{i}"))
        row = df.agg(*aggs)
        stacked = ", ".join(f"'{c.column}', '{c.kind}', c{i}" for i, c in enumerate(single))
        parts.append(row.selectExpr(
            f"stack({len(single)}, {stacked}) AS (column_name, check_name, failures)"))
    for c in checks:
        if c.kind == "unique":
            dup = check_unique(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
            parts.append(dup.select(F.lit(c.column).alias("column_name"),
                                    F.lit("unique").alias("check_name"), "failures"))
    return reduce(DataFrame.unionByName, parts).select(
        F.lit(model).alias("model"), "column_name", "check_name",
        F.col("failures").cast("long").alias("failures"))


def quality_report(tables: Mapping[str, DataFrame],
                   checks: Sequence[Check] = WAREHOUSE_CHECKS) -> DataFrame:
    """One row per check with its failure count (0 is a pass). A failing
    check is reported, never raised. ``unique`` counts values seen more than
    once, ``not_null`` NULL rows and ``accepted_values`` distinct values
    outside the list."""
    by_model: dict[str, list[Check]] = {}
    for c in checks:
        by_model.setdefault(c.model, []).append(c)
    parts = [_model_failures(tables[m], m, cs) for m, cs in by_model.items()]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the default checks, used by the tests.
CHECK_UNIQUE_THREAD_IDS_SQL = """
SELECT CAST(id AS VARCHAR) AS value, count(*) AS n FROM threads
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

CHECK_NOT_NULL_CUSTOMER_COMPANY_SQL = """
SELECT id, full_name, short_name, email, company_id, tenant_id, company_tier, is_spam, status,
       created_at AT TIME ZONE 'UTC' AS created_at, updated_at AT TIME ZONE 'UTC' AS updated_at
FROM customers WHERE company_id IS NULL
"""

CHECK_ACCEPTED_CHANNELS_SQL = """
SELECT channel AS value, count(*) AS n FROM threads
WHERE channel IS NOT NULL AND channel NOT IN ('email', 'slack', 'chat', 'api') GROUP BY channel
"""
