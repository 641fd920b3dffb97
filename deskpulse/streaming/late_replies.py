"""Alerts for threads whose first reply is overdue, kept current from live streams.

Threads and events are read as one stream. For every thread the store keeps what its
first version said and when agents replied, in buckets by thread id. How far time has
come is the latest event of any thread, so a silent thread becomes late without an
event of its own, and a reply that arrives late takes its alert back.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deskpulse.operators.sla import target_minutes
from deskpulse.operators.staging import STG_THREAD_EVENTS_SQL
from deskpulse.session import storing_tasks
from deskpulse.sources import versions
from deskpulse.sources.parts import PART, PartStore, parts_of
from deskpulse.sources.schemas import SOURCE_SCHEMAS

# Parts of the store. A batch writes only those that its threads are in.
BUCKETS = 16
THREADS, REPLIES = "first_versions", "replies"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("thread_id"), F.lit(BUCKETS)).cast("string")


def first_versions(threads: DataFrame) -> DataFrame:
    """What the earliest version of each thread said."""
    first = F.min(F.struct("updated_at", "created_at", "company_id", "company_tier")).alias("first")
    return threads.groupBy("thread_id").agg(first).select("thread_id", "first.*")


def fold_events(spark: SparkSession, path: str, threads: DataFrame, events: DataFrame,
                batch: tuple[str, int]) -> None:
    """Add one batch of thread versions (with ``thread_id``) and events to the store."""
    store = PartStore(spark, path)
    applied = store.state.setdefault("applied", {})
    if applied.get(batch[0], -1) >= batch[1]:
        return
    replies = (events.where("event_type = 'message_sent' and actor_type = 'user'")
               .select("thread_id", F.col("occurred_at").alias("replied_at")))
    versions_seen = threads.select("thread_id", "updated_at", "created_at", "company_id", "company_tier")
    for name, rows, reduced in ((THREADS, versions_seen, first_versions),
                                (REPLIES, replies, DataFrame.distinct)):
        rows = reduced(rows)
        known = name in store.state["tables"]
        touched = parts_of(rows, _bucket())
        if known and touched:
            rows = reduced(store.read(name, touched).drop(PART).unionByName(rows))
        if touched or not known:
            store.replace(store.write(name, rows.withColumn(PART, _bucket())), touched)
    latest = events.agg(F.unix_micros(F.max("occurred_at"))).first()[0]
    store.state["latest"] = max(filter(None, [latest, store.state.get("latest")]), default=None)
    applied[batch[0]] = batch[1]
    store.commit()


def late_first_replies(spark: SparkSession, path: str) -> DataFrame:
    """Threads whose first reply is or was late, as of the last batch.

    The target depends on the tier; threads of tiers without one are never late."""
    store = PartStore(spark, path)
    due = F.col("created_at") + F.make_dt_interval(mins=F.col("target_minutes"))
    threads = (store.read(THREADS).withColumn("target_minutes", target_minutes())
               .withColumn("due_at", due)
               .where(F.unix_micros("due_at") < F.lit(store.state["latest"]).cast("long")))
    replies = store.read(REPLIES).select(F.col("thread_id").alias("_of"), "replied_at")
    columns = ["thread_id", "company_id", "company_tier", "created_at", "target_minutes", "due_at"]
    return (threads.join(replies, F.expr("thread_id = _of and replied_at >= created_at"), "left")
            .groupBy(*columns).agg(F.min("replied_at").alias("first_reply_at"))
            .where("first_reply_at is null or first_reply_at > due_at"))


def watch_first_replies(spark: SparkSession, threads_dir: str, events_dir: str, path: str,
                        checkpoint_path: str, batch_files: int = 1000) -> StreamingQuery:
    """Take in everything that has arrived in the two source folders."""
    def arrived(name: str, folder: str) -> DataFrame:
        rows = (spark.readStream.schema(SOURCE_SCHEMAS[name])
                .option("maxFilesPerTrigger", batch_files).parquet(folder))
        return rows.select(F.struct("*").alias(name))

    def on_batch(batch: DataFrame, epoch: int) -> None:
        stream = json.loads(versions.read_text(spark, f"{checkpoint_path}/metadata"))["id"]
        rows = {name: batch.where(f"{name} is not null").select(f"{name}.*")
                for name in ("threads", "thread_events")}
        fold_events(spark, path, rows["threads"].withColumnRenamed("id", "thread_id"),
                    rows["thread_events"], (stream, epoch))

    both = arrived("threads", threads_dir).unionByName(arrived("thread_events", events_dir), True)
    with storing_tasks(spark):
        query = (both.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return query


# Reference SQL (DuckDB), used by the tests.
LATE_FIRST_REPLIES_SQL = f"""
WITH e AS ({STG_THREAD_EVENTS_SQL}),
t AS (SELECT id, company_id, company_tier, created_at AT TIME ZONE 'UTC' AS created_at,
             CAST(CASE company_tier WHEN 'enterprise' THEN 60 WHEN 'pro' THEN 240
                                    WHEN 'starter' THEN 1440 END AS INTEGER) AS target,
             row_number() OVER (PARTITION BY id ORDER BY updated_at) AS rn FROM threads),
r AS (SELECT t.id, min(occurred_at) AS replied FROM t JOIN e ON e.thread_id = t.id
        AND event_type = 'message_sent' AND actor_type = 'user' AND occurred_at >= t.created_at
      WHERE rn = 1 GROUP BY t.id)
SELECT t.id AS thread_id, company_id, company_tier, created_at, target AS target_minutes,
       created_at + to_minutes(target) AS due_at, replied AS first_reply_at
FROM t LEFT JOIN r ON r.id = t.id
WHERE rn = 1 AND created_at + to_minutes(target) < (SELECT max(occurred_at) FROM e)
  AND (replied IS NULL OR replied > created_at + to_minutes(target))
"""
