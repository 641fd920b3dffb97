"""Keep serving tables current from a stream of newly arrived source rows.

Each source folder receives Parquet files as the platform exports them. A
Structured Streaming query reads them with a checkpoint, and every
micro-batch is merged into the serving table with ``foreachBatch``:

* threads and customers are versioned: a key index tells which rows of a batch
  are newer than the stored ones and in which months these lie. Only those months
  are written anew. Customers flagged as spam are not stored. The index keeps
  their id and time, so that a late clean version never revives them.
* breaches are a log: each batch adds a folder to the months of its rows, and
  a month with many folders is written as one again.

The commit that makes a batch's folders current also records the batch. A stop
at any point leaves the table as it was before the batch or after it, and a
replayed batch that was already applied changes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.functions.exprs import ym
from deskpulse.operators.staging import (known_clean, latest_by_key, shape_customers,
                                         shape_threads, stg_sla_breaches)
from deskpulse.sources import versions
from deskpulse.sources.schemas import SOURCE_SCHEMAS
from deskpulse.sources.parts import parts_of
from deskpulse.sources.sinks import (key_index, planned_partitions, read_months, write_months,
                                     write_table)

# Source bytes per micro-batch (a larger single file is a batch of its own).
BATCH_BYTES = 64 * 1024 ** 3
# Folders that a month of a log may have before a batch joins them.
MAX_FOLDERS = 8

# Which row stays in a place of a versioned table: the highest, and none if that is REPLACED.
STORED, REPLACED, NEW = 0, 1, 2

NEW_TABLE = {"schema": None, "months": {}, "applied": {}}
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def _months_of(df: DataFrame) -> set[str]:
    """The months in the ``ym`` column, as partition names. Months are few,
    however many rows there are."""
    return {NO_MONTH if r.ym is None else str(r.ym) for r in df.select("ym").distinct().collect()}


def _commit(spark: SparkSession, path: str, state: dict, months: dict, schema: str,
            stream: str, epoch: int) -> None:
    versions.commit(spark, path, state | {"schema": schema, "months": months,
                                          "applied": state["applied"] | {stream: epoch}})


def merge_latest_versions(batch: DataFrame, epoch: int, stream: str, path: str, key: str,
                          time_col: str, listed: Column | None = None) -> None:
    """Fold shaped rows of one batch into a versioned serving table.

    ``batch`` holds shaped source rows (several versions per id allowed) and
    ``listed`` says which newest versions are stored. Rewritten are the months of
    the new rows and those that hold older versions of their ids. A table that was
    exported without an index gets one first."""
    spark, path = batch.sparkSession, path.rstrip("/")
    state = versions.current(spark, path) or NEW_TABLE
    if state["applied"].get(stream, -1) >= epoch or batch.isEmpty():
        return
    index = key_index(spark, path, state, key)
    month = ym(time_col).cast("string")
    newest = latest_by_key(batch, key, "updated_at")
    if not index.exists:
        index.start(read_months(spark, path, state).select(key, "updated_at", month.alias("home"))
                    if state["months"] else newest.limit(0).select(key, "updated_at", month.alias("home")))
    shown = F.lit(True) if listed is None else listed
    # Stored, as it is read for the months, the rows and the index.
    news = write_table(index.news(newest).withColumn("new_home", F.when(shown, F.coalesce(
        month, F.lit(NO_MONTH)))), f"{path}/data/changes/version={versions.new_folder()}")
    touched = parts_of(news, "home") | parts_of(news, "new_home")
    rows, partitions, rank = news.where("new_home is not null").select(*batch.columns), None, None
    if touched & set(state["months"]):
        stored = read_months(spark, path, state, touched & set(state["months"])).select(*batch.columns)
        partitions, rank = planned_partitions(stored.unionByName(rows)), "_rank"
        # Whole rows are exchanged only once, to sort them. There a replaced row meets a mark
        # in its place, which takes no more than the columns of the sort to find.
        replaced = (stored.select("company_id", time_col, key)
                    .join(news.where("is_known").select(key), key, "left_semi"))
        rows = (stored.withColumn(rank, F.lit(STORED))
                .unionByName(replaced.withColumn(rank, F.lit(REPLACED)), allowMissingColumns=True)
                .unionByName(rows.withColumn(rank, F.lit(NEW))))
    folder, written, schema = write_months(rows, path, time_col, key, partitions, rank)
    index.update(news.select(key, "updated_at", F.col("new_home").alias("home")),
                 news.where("is_known is null").count())
    months = {m: f for m, f in state["months"].items() if m not in touched}
    _commit(spark, path, state | {"keys": index.store.state["tables"]},
            months | {m: [folder] for m in written}, schema, stream, epoch)


def append_log_rows(batch: DataFrame, epoch: int, stream: str, path: str, time_col: str,
                    key: str) -> None:
    """Land one batch of log rows exactly once, in the month of each row."""
    spark, path = batch.sparkSession, path.rstrip("/")
    state = versions.current(spark, path) or NEW_TABLE
    if state["applied"].get(stream, -1) >= epoch or batch.isEmpty():
        return
    months = state["months"]
    full = {m for m in _months_of(batch.select(ym(time_col).alias("ym")))
            if len(months.get(m, [])) >= MAX_FOLDERS}
    rows = batch
    if full:
        rows = read_months(spark, path, state, full).select(*batch.columns).unionByName(batch)
    folder, written, schema = write_months(rows, path, time_col, key)
    added = {m: [folder] if m in full else [*months.get(m, []), folder] for m in written}
    _commit(spark, path, state, months | added, schema, stream, epoch)


def _refresh(spark: SparkSession, source_dir: str, name: str, checkpoint_path: str,
             batch_bytes: int, apply) -> StreamingQuery:
    """Run ``apply(batch, epoch, stream)`` on everything that has arrived. The
    stream's id is the one that its checkpoint keeps, so a new checkpoint
    counts as a new stream."""
    def on_batch(batch: DataFrame, epoch: int) -> None:
        stream = json.loads(versions.read_text(spark, f"{checkpoint_path}/metadata"))["id"]
        apply(batch, epoch, stream)

    arrived = (spark.readStream.schema(SOURCE_SCHEMAS[name])
                    .option("maxBytesPerTrigger", batch_bytes).parquet(source_dir))
    query = (arrived.writeStream.foreachBatch(on_batch)
                    .option("checkpointLocation", checkpoint_path)
                    .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def refresh_serving_threads(spark: SparkSession, source_dir: str, serving_path: str,
                            checkpoint_path: str,
                            batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Fold newly arrived thread versions into the serving threads table; the
    newest ``updated_at`` per thread wins whatever the arrival order."""
    def apply(batch: DataFrame, epoch: int, stream: str) -> None:
        merge_latest_versions(shape_threads(batch), epoch, stream, serving_path, "thread_id",
                              "created_at")
    return _refresh(spark, source_dir, "threads", checkpoint_path, batch_bytes, apply)


def refresh_serving_customers(spark: SparkSession, source_dir: str, serving_path: str,
                              checkpoint_path: str,
                              batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Fold newly arrived user versions into the serving customers table; a
    newest version flagged as spam (or with a NULL flag) removes the user."""
    def apply(batch: DataFrame, epoch: int, stream: str) -> None:
        merge_latest_versions(shape_customers(batch), epoch, stream, serving_path, "customer_id",
                              "created_at", listed=known_clean())
    return _refresh(spark, source_dir, "customers", checkpoint_path, batch_bytes, apply)


def refresh_serving_breaches(spark: SparkSession, source_dir: str, serving_path: str,
                             checkpoint_path: str,
                             batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Append newly arrived breach rows to the serving breaches table, each
    source row exactly once, late rows in the month of their own time."""
    def apply(batch: DataFrame, epoch: int, stream: str) -> None:
        append_log_rows(stg_sla_breaches(batch), epoch, stream, serving_path, "breached_at",
                        "breach_id")
    return _refresh(spark, source_dir, "sla_breaches", checkpoint_path, batch_bytes, apply)
