"""Everything on record about one customer, looked up in a stored table.

The records of all customers are stored in buckets by customer id, sorted by
customer, with a Bloom filter on the id. A look-up reads one bucket, and in it only
the blocks that may hold the customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import staging
from deskpulse.sources.sinks import planned_partitions

BUCKET_BYTES = 128 * 1024 * 1024


def customer_records(sources: dict[str, DataFrame]) -> DataFrame:
    """Versions, threads, events and breaches of all customers in one shape. Copies of
    a record appear once."""
    def records(kind: str, rows: DataFrame, key: str, time: str, detail: str,
                thread: Column | None = None) -> DataFrame:
        return (rows.select("customer_id", F.col(time).alias("happened_at"),
                            F.lit(kind).alias("record_type"), F.col(key).alias("record_id"),
                            (F.lit(None).cast("string") if thread is None else thread).alias("thread_id"),
                            F.col(detail).alias("detail"))
                .dropDuplicates(["customer_id", "record_id", "happened_at"]))

    thread = F.col("thread_id")
    return reduce(DataFrame.union, [
        records("customer", staging.shape_customers(sources["customers"]), "customer_id", "updated_at",
                "status"),
        records("thread", staging.stg_threads(sources["threads"]), "thread_id", "created_at", "title", thread),
        records("event", staging.stg_thread_events(sources["thread_events"]), "event_id", "occurred_at",
                "event_type", thread),
        records("breach", staging.stg_sla_breaches(sources["sla_breaches"]), "breach_id", "breached_at",
                "sla_type", thread)])


def bucket_of(customer_id: Column | str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(buckets)).cast("int")


def store_timelines(records: DataFrame, path: str) -> int:
    """Write the records in buckets of bounded size; return the number of buckets.

    Rows are ranged by bucket, customer and time, so a customer with very many
    records is written by several tasks."""
    buckets = planned_partitions(records, BUCKET_BYTES)
    order = ["bucket", "customer_id", "happened_at"]
    (records.withColumn("bucket", bucket_of("customer_id", buckets))
     .repartitionByRange(buckets, *order).sortWithinPartitions(*order)
     .write.partitionBy("bucket")
     .option("parquet.bloom.filter.enabled#customer_id", "true").parquet(path))
    return buckets


def customer_timeline(spark: SparkSession, path: str, buckets: int, customer_id: str) -> DataFrame:
    """One customer's records, oldest first; none for an unknown id."""
    bucket = spark.range(1).select(bucket_of(F.lit(customer_id), buckets)).first()[0]
    return (spark.read.parquet(path)
            .where((F.col("bucket") == bucket) & (F.col("customer_id") == customer_id))
            .select("happened_at", "record_type", "record_id", "thread_id", "detail").orderBy("happened_at"))


def busiest_customer(threads: DataFrame) -> str | None:
    """The customer with the most threads; of equals the smallest id."""
    top = threads.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id").first()
    return top and top.customer_id


# Reference SQL (DuckDB), used by the tests: the busiest customer's records.
CUSTOMER_TIMELINE_SQL = f"""
WITH who AS (SELECT customer_id AS id FROM ({staging.STG_THREADS_SQL}) GROUP BY customer_id
             ORDER BY count(*) DESC, customer_id LIMIT 1)
SELECT * FROM (
  SELECT DISTINCT updated_at AT TIME ZONE 'UTC' AS happened_at, 'customer' AS record_type,
         id AS record_id, NULL AS thread_id, status AS detail FROM customers WHERE id IN (FROM who)
  UNION ALL SELECT created_at, 'thread', thread_id, thread_id, title FROM ({staging.STG_THREADS_SQL})
    WHERE customer_id IN (FROM who)
  UNION ALL SELECT DISTINCT occurred_at, 'event', event_id, thread_id, event_type
    FROM ({staging.STG_THREAD_EVENTS_SQL}) WHERE customer_id IN (FROM who)
  UNION ALL SELECT DISTINCT breached_at, 'breach', breach_id, thread_id, sla_type
    FROM ({staging.STG_SLA_BREACHES_SQL}) WHERE customer_id IN (FROM who))
ORDER BY happened_at
"""
