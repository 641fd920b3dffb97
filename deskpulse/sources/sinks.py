"""Writers: warehouse tables and versioned serving tables."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.functions.exprs import ym
from deskpulse.sources import versions
from deskpulse.sources.keys import KeyIndex
from deskpulse.sources.parts import PartStore

# Layers published as views (nothing computed) and as stored tables.
VIEW_LAYERS = ("raw", "staging")
TABLE_LAYERS = ("staging", "warehouse", "mart")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table to a folder that doesn't exist yet and return it read
    back, so later steps start from the stored copy instead of recomputing its
    lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, layer: str, name: str, root: str | None = None) -> DataFrame:
    """Expose a model: raw and staging become temporary views; staging,
    warehouse and mart models are also written under ``root/layer/name``."""
    out = df
    if root is not None and layer in TABLE_LAYERS:
        out = write_table(df, f"{root.rstrip('/')}/{layer}/{name}")
    if layer in VIEW_LAYERS or layer in TABLE_LAYERS:
        out.createOrReplaceTempView(name)
    return out


# Target bytes per write task and rows per file for serving tables. The bytes are those of
# Parquet files; the same rows take several times as many when tasks exchange and sort them.
TARGET_TASK_BYTES = 64 * 1024 * 1024
MAX_RECORDS_PER_FILE = 5_000_000


def planned_partitions(df: DataFrame, target_bytes: int = TARGET_TASK_BYTES) -> int:
    """Tasks needed for ``df`` at about ``target_bytes`` each, from Catalyst's
    size estimate of the plan."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size >= 1 << 62:
        # No estimate (Spark reports an unbounded size): use the shuffle setting.
        return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-size // target_bytes))


def serving_layout(df: DataFrame, time_col: str, key: str, partitions: int | None = None,
                   rank: str | None = None) -> DataFrame:
    """Add the ``ym`` partition key and lay rows out for serving reads.

    Rows are range-partitioned on (ym, company_id, time, key) and sorted
    within each task, so a large month is split across many tasks and every
    file covers a narrow, sorted company range; Parquet min/max statistics
    then let readers skip files by company and time. The task count follows
    the estimated size of the input unless given.

    Of rows equal in all four, ``rank`` keeps the one with the highest value
    in that column. A highest value that is odd marks a place to be left empty."""
    out = df.withColumn("ym", ym(time_col))
    order = ["ym", "company_id", time_col, key]
    n = partitions or planned_partitions(df)
    if rank:
        # Equal rows meet in the task that sorts them, without another exchange.
        first = F.row_number().over(Window.partitionBy(*order).orderBy(F.desc(rank)))
        return (out.repartitionByRange(n, *order).withColumn("_first", first)
                .where((F.col("_first") == 1) & (F.col(rank) % 2 == 0)).drop("_first", rank)
                .sortWithinPartitions(*order))
    # A seeded random spread breaks ties between rows equal in every sort key
    # (exact repeats of a log row), so even a huge group of copies is split
    # over tasks; it only orders rows that are otherwise tied.
    order.append("_spread")
    return (out.withColumn("_spread", F.rand(17)).repartitionByRange(n, *order)
            .sortWithinPartitions(*order).drop("_spread"))


def write_months(df: DataFrame, path: str, time_col: str, key: str, partitions: int | None = None,
                 rank: str | None = None) -> tuple[str, list[str], str]:
    """Write rows to a new folder of a serving table, which no reader sees
    before a commit. Returns the folder, the months in it and the schema."""
    laid = serving_layout(df, time_col, key, partitions, rank)
    folder = versions.new_folder()
    target = f"{path}/data/version={folder}"
    (laid.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy("ym").parquet(target))
    months = [name[len("ym="):] for name in versions.children(df.sparkSession, target)
              if name.startswith("ym=")]
    return folder, months, laid.schema.json()


def read_months(spark: SparkSession, path: str, state: dict,
                months: Iterable[str] | None = None) -> DataFrame:
    """Every stored row of some months (by default all) of one version."""
    schema = StructType.fromJson(json.loads(state["schema"]))
    wanted = state["months"] if months is None else months
    folders = [f"{path}/data/version={folder}/ym={month}"
               for month in sorted(wanted) for folder in state["months"][month]]
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", f"{path}/data")
                 .parquet(*folders).select(*schema.names))


def key_index(spark: SparkSession, path: str, state: dict, key: str) -> KeyIndex:
    """The index of a serving table's ids, which is committed with the table."""
    return KeyIndex(PartStore(spark, path, {"tables": dict(state.get("keys", {}))}), "keys", key)


def write_serving_table(df: DataFrame, path: str, time_col: str, key: str,
                        partitions: int | None = None, removed: DataFrame | None = None) -> DataFrame:
    """Write a serving table partitioned by ``ym`` and sorted by company,
    time and key within partitions, replacing any earlier table at once;
    return the rows as stored.

    ``removed`` has the ``key`` and ``updated_at`` of ids that must not come back
    with an older version. They are noted in the table's key index."""
    path, spark = path.rstrip("/"), df.sparkSession
    folder, months, schema = write_months(df, path, time_col, key, partitions)
    # Batches that a refresh stream already applied stay marked, so that
    # replaying one doesn't add its rows to the new table.
    applied = (versions.current(spark, path) or {}).get("applied", {})
    state = {"schema": schema, "applied": applied, "months": {m: [folder] for m in months}}
    if removed is not None:
        index = key_index(spark, path, {}, key)
        index.start(read_months(spark, path, state)
                    .select(key, "updated_at", ym(time_col).cast("string").alias("home"))
                    .unionByName(removed.select(key, "updated_at", F.lit(None).cast("string").alias("home"))))
        state["keys"] = index.store.state["tables"]
    versions.commit(spark, path, state)
    return read_serving_table(spark, path)


def read_serving_table(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a serving table. Filters on ``ym`` prune whole
    partitions. A reader keeps the version it started with."""
    path = path.rstrip("/")
    state = versions.current(spark, path)
    if state is None:
        raise FileNotFoundError(f"no serving table at {path}")
    return read_months(spark, path, state)
