"""The full warehouse build: load, stage, model, publish, check.

Every layer is written before the next one reads it, so each model starts
from stored tables instead of re-running its inputs' lineage, and the
quality checks run over exactly what was published.

A build writes to a folder of its own and becomes the current one when it is
complete. Readers of the output folder never see a build in progress.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse import DEFAULT_AS_OF
from deskpulse.operators.quality import quality_report
from deskpulse.plans.models import Models
from deskpulse.sources import versions
from deskpulse.sources.readers import Sources, read_csv_source, read_sources, time_spine
from deskpulse.sources.schemas import SOURCE_NAMES
from deskpulse.sources.sinks import publish, write_table

# Models grouped so that each group reads only models of earlier groups.
STAGING = ("stg_companies", "stg_tenants", "stg_customers", "stg_threads", "stg_thread_events",
           "stg_sla_breaches", "stg_company_snapshots")
WAREHOUSE_BASE = ("fact_threads", "dim_customer", "fact_sla_performance", "fact_agent_daily",
                  "fact_mrr_monthly", "fact_company_cohorts")
WAREHOUSE_DERIVED = ("dim_thread", "fact_thread_measures", "dim_company", "dim_agent_workload")
WAREHOUSE = WAREHOUSE_BASE + WAREHOUSE_DERIVED
MARTS = ("mart_support_monthly", "mart_customer_health", "mart_sla_monthly",
         "mart_revenue_monthly")
GROUPS = (STAGING, WAREHOUSE_BASE, WAREHOUSE_DERIVED + MARTS)
PUBLISHED = frozenset(name for group in GROUPS for name in group)


def layer_of(name: str) -> str:
    if name in STAGING:
        return "staging"
    return "mart" if name in MARTS else "warehouse"


def publish_group(models: Models, names: tuple[str, ...], out: str, workers: int = 4) -> None:
    """Publish independent models concurrently and swap in the stored copies.

    The plans are built on the calling thread; only the writes run in
    parallel, as separate Spark jobs sharing the executors, so small jobs do
    not leave the cluster idle."""
    plans = {name: getattr(models, name) for name in names}
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(names)))) as pool:
        stored = {name: pool.submit(publish, df, layer_of(name), name, out)
                  for name, df in plans.items()}
    for name, future in stored.items():
        setattr(models, name, future.result())


def _row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _layered_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(layer_of(name) if name != "time_spine" else "warehouse")
                       .alias("layer"), F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def load_sources(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Read the seven sources with their declared schemas (a missing column or
    a changed type fails the job), write each unchanged as a raw table under
    ``out/raw`` and report the rows read per table."""
    raw = store_raw(spark, read_sources(spark, root), out)
    return _row_counts({name: raw[name] for name in SOURCE_NAMES})


def store_raw(spark: SparkSession, sources: dict[str, DataFrame], out: str) -> dict[str, DataFrame]:
    """Write each source unchanged under ``out/raw``, all as one version, and
    return the stored tables, which are also registered as views."""
    build = versions.new_folder()
    with ThreadPoolExecutor(max_workers=4) as pool:
        stored = {name: pool.submit(write_table, df, f"{out}/data/{build}/raw/{name}")
                  for name, df in sources.items()}
    raw = {name: future.result() for name, future in stored.items()}
    versions.commit(spark, out, {"build": build})
    for name, df in raw.items():
        df.createOrReplaceTempView(name)
    return raw


def load_csv_sources(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the seven sources from ``<root>/<name>.csv`` (a file or a folder of
    files) into raw tables; return rows and filled values per column."""
    raw = store_raw(spark, {name: read_csv_source(spark, f"{root}/{name}.csv", name)
                            for name in SOURCE_NAMES}, out)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("row_count"), *[F.count(c).alias(f"_{c}") for c in df.columns])
        .select("row_count", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_{c}").alias("filled_count"))
            for c in df.columns])))
        .select(F.lit(name).alias("table_name"), "column_name", "row_count", "filled_count")
        for name, df in raw.items()])


def stage_sources(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Build the seven staging tables, write each in full under
    ``out/staging`` and report the rows per staged table."""
    models = Models.from_folder(spark, root)
    build = versions.new_folder()
    publish_group(models, STAGING, f"{out}/data/{build}")
    versions.commit(spark, out, {"build": build})
    return _row_counts({name: getattr(models, name) for name in STAGING})


def build_warehouse(spark: SparkSession, root: str, out: str,
                    as_of: str = DEFAULT_AS_OF) -> tuple[Models, DataFrame]:
    """Build and publish every layer; return the stored models and the quality report."""
    build = versions.new_folder()
    folder = f"{out}/data/{build}"
    sources = read_sources(spark, root)
    for name, df in sources.items():
        publish(df, "raw", name)
    models = Models(sources, as_of)
    for group in GROUPS:
        publish_group(models, group, folder)
        if "dim_customer" in group:
            models.customer_health = models.dim_customer
    spine = publish(time_spine(spark), "warehouse", "time_spine", folder)
    models.time_spine = spine
    checked = {name: getattr(models, name) for name in WAREHOUSE + MARTS}
    checked["time_spine"] = spine
    report = write_table(quality_report(checked), f"{folder}/quality/quality_report")
    versions.commit(spark, out, {"build": build, "as_of": as_of})
    return models, report


class StoredModels(Models):
    """Models of a finished build in ``folder``; each table is opened on first use."""

    def __init__(self, sources: Sources, as_of: str, folder: str):
        super().__init__(sources, as_of)
        self.folder = folder

    def __getattribute__(self, name: str):
        if name == "customer_health":
            name = "dim_customer"
        if name in PUBLISHED and name not in self.__dict__:
            path = f"{self.folder}/{layer_of(name)}/{name}"
            self.__dict__[name] = self.sources.spark.read.parquet(path)
        return super().__getattribute__(name)


def published_models(spark: SparkSession, root: str, out: str) -> Models:
    """The current build under ``out``, so that reports read stored tables
    instead of building them again. Models that a build doesn't store come
    from the sources in ``root``."""
    state = versions.current(spark, out)
    if state is None:
        raise FileNotFoundError(f"no finished build at {out}")
    return StoredModels(Sources(spark, root), state["as_of"], f"{out}/data/{state['build']}")


def warehouse_build(spark: SparkSession, root: str, out: str,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Full build; returns one row per published table with its layer, row
    count and number of failing quality checks."""
    models, report = build_warehouse(spark, root, out, as_of)
    tables = {name: getattr(models, name) for group in GROUPS for name in group}
    tables["time_spine"] = models.time_spine
    failed = (report.groupBy(F.col("model").alias("table_name"))
                    .agg(F.count(F.when(F.col("failures") > 0, 1)).alias("failed_checks")))
    return (_layered_counts(tables).join(failed, "table_name", "left")
            .select("layer", "table_name", "row_count",
                    F.coalesce("failed_checks", F.lit(0)).alias("failed_checks")))
