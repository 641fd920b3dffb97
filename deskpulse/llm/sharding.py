"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone. When a shard
is appended, one row in (n + 1) moves, and only into the new shard. There is
no ring or assignment table to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A key takes about ln(shards) jumps; beyond 128 the chance is under 1e-50 for any count.
MAX_JUMPS = 128
ROWS_PER_RUN = 10_000

# The multiplier of the published algorithm's 64-bit generator, as two 32-bit halves.
MULTIPLIER_HIGH, MULTIPLIER_LOW = divmod(2862933555777941757, 2 ** 32)
_LOW_32, _LOW_16 = 0xFFFFFFFF, 0xFFFF


def _next_state(high: Column, low: Column) -> tuple[Column, Column]:
    """state * multiplier + 1 modulo 2**64, on 32-bit halves so that no product overflows."""
    t0 = low.bitwiseAND(_LOW_16) * MULTIPLIER_LOW + 1
    t1 = F.shiftright(low, 16) * MULTIPLIER_LOW + F.shiftright(t0, 16)
    new_low = F.shiftleft(t1.bitwiseAND(_LOW_16), 16).bitwiseOR(t0.bitwiseAND(_LOW_16))
    cross = (F.shiftleft((F.shiftright(high, 16) * MULTIPLIER_LOW).bitwiseAND(_LOW_16), 16)
             + high.bitwiseAND(_LOW_16) * MULTIPLIER_LOW
             + low * MULTIPLIER_HIGH + F.shiftright(t1, 16))
    return cross.bitwiseAND(_LOW_32), new_low


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a 64-bit integer key."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(state: Column, _: Column) -> Column:
        high, low = _next_state(state["high"], state["low"])
        target = F.floor((state["next"] + 1)
                         * (F.lit(float(2 ** 31)) / (F.shiftright(high, 1) + 1).cast("double")))
        done = state["next"] >= shards
        return F.when(done, state).otherwise(F.struct(
            state["next"].alias("shard"), target.cast("long").alias("next"),
            high.alias("high"), low.alias("low")))

    # The published loop starts with shard -1 and target 0.
    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"),
                     F.shiftrightunsigned(key, 32).alias("high"),
                     key.bitwiseAND(_LOW_32).alias("low"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MAX_JUMPS)))
    return F.aggregate(steps, start, jump, lambda s: F.when(
        s["next"] >= shards, s["shard"].cast("int")).otherwise(
            F.raise_error(F.lit("jump hash did not end")).cast("int")))


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` by ``key``, the shard ``grown_shard`` among one more, and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in an order that
    depends on the keys alone. Numbering runs over many small runs of a shard
    side by side, each of which starts where the counts of the earlier ones
    end. Equal keys share a shard and get neighbouring slots; null is a key
    like any other. Existing columns of these names are replaced.
    """
    hashed = F.xxhash64(F.col(key).cast("string"))
    runs = max(1, df.count() // (shards * ROWS_PER_RUN))
    # The remainder of a second hash: the first one already decides the shard.
    run = F.pmod(F.hash(F.lit(shards), F.col(key).cast("string")), F.lit(runs))
    placed = df.withColumns({"shard": jump_hash(hashed, shards),
                             "grown_shard": jump_hash(hashed, shards + 1), "__run": run})
    before = Window.partitionBy("shard").orderBy("__run").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "__run").agg(F.count("*").alias("__rows"))
               .select("shard", "__run",
                       F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset")))
    within = Window.partitionBy("shard", "__run").orderBy(key)
    return (placed.join(offsets, ["shard", "__run"])
            .withColumn("slot", F.col("__offset") + F.row_number().over(within) - 1)
            .drop("__run", "__offset"))


def shard_index(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Shard, slot, size and checksum of every document, to plan or check a written corpus.

    The size is the text's UTF-8 bytes plus one for the line end; a null text
    has no bytes and the checksum of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(rows, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
