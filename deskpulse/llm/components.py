"""Connected components of a link table, by stars that shrink towards the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.session import run_folder


def _linked_to_smallest(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """Each (a, b) joined with the smallest neighbour of a, or a itself.

    The smallest neighbours are stored first, so that both sides of the join
    are plain shuffles and Spark can split a centre with very many links.
    """
    (links.groupBy("a").agg(F.min(F.least("a", "b")).alias("smallest"))
     .write.parquet(folder))
    return links.join(spark.read.parquet(folder), "a")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``id`` and ``component`` for every id in ``links`` (columns ``a`` and ``b``).

    A component is named by its smallest id. Links may repeat, point either way
    or join an id to itself. Each round moves all links of an id to its
    smallest neighbour, first for larger and then for smaller neighbours, which
    needs few rounds even for long chains. Every round's links are written to
    the shared work folder, so a lost executor costs no more than one round.
    """
    folder = run_folder(spark, "components")
    links.select("a", "b").where("a is not null and b is not null").write.parquet(f"{folder}/0")
    given = spark.read.parquet(f"{folder}/0")
    at, before, turn = given.where("a != b"), None, 0
    while True:
        turn += 1
        both = at.union(at.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_linked_to_smallest(spark, both, f"{folder}/{turn}-large").where("b > a")
                 .select(F.col("b").alias("a"), F.col("smallest").alias("b")))
        large.distinct().write.parquet(f"{folder}/{turn}-links")
        down = spark.read.parquet(f"{folder}/{turn}-links")
        joined = _linked_to_smallest(spark, down, f"{folder}/{turn}-small")
        # Every id links to its smallest neighbour, and so do its other neighbours.
        small = (joined.select("a", F.col("smallest").alias("b"))
                 .union(joined.where("b != smallest").select(F.col("b").alias("a"),
                                                            F.col("smallest").alias("b"))))
        small.distinct().write.parquet(f"{folder}/{turn}")
        at = spark.read.parquet(f"{folder}/{turn}")
        now = at.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    alone = given.select(F.explode(F.array("a", "b")).alias("id"))
    return (at.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .union(alone.select("id", F.col("id").alias("component")))
            .groupBy("id").agg(F.min("component").alias("component")))
