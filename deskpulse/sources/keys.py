"""An index from ids to the part of a table that holds them.

The index lies in buckets by id. It also knows how new each id's row is, and ids
whose newest row isn't stored at all, such as removed users. A batch therefore
reads only the buckets of its own ids to find out which of its rows are news and
which parts of the table they change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.sources.parts import PART, PartStore, parts_of

# Ids per bucket. An index that outgrows its buckets is written again with more.
BUCKET_KEYS = 1_000_000


class KeyIndex:
    """``key``, ``updated_at`` and ``home`` (a part, or NULL if not stored) of every id."""

    def __init__(self, store: PartStore, name: str, key: str):
        self.store, self.name, self.key = store, name, key

    @property
    def exists(self) -> bool:
        return self.name in self.store.state["tables"]

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("string")

    def _size(self) -> tuple[int, int]:
        table = self.store.state["tables"][self.name]
        return table["keys"], table["buckets"]

    def start(self, rows: DataFrame) -> None:
        """Index all ids anew from ``key``, ``updated_at`` and ``home``."""
        keys, buckets = rows.count(), 1
        while buckets * BUCKET_KEYS < keys:
            buckets *= 2
        self._put(rows, None, keys, buckets)

    def _put(self, rows: DataFrame, parts: set[str] | None, keys: int, buckets: int) -> None:
        rows = rows.select(self.key, "updated_at", "home", self._bucket(buckets).alias(PART))
        self.store.replace(self.store.write(self.name, rows), parts)
        self.store.state["tables"][self.name] |= {"keys": keys, "buckets": buckets}

    def news(self, newest: DataFrame) -> DataFrame:
        """The rows that are newer than what is known of their id, with its ``home``.

        ``newest`` has one row per id. ``is_known`` tells ids met before."""
        buckets = parts_of(newest, self._bucket(self._size()[1]))
        known = self.store.read(self.name, buckets).select(
            self.key, F.col("updated_at").alias("_known_at"), "home", F.lit(True).alias("is_known"))
        never = F.timestamp_seconds(F.lit(0))
        return (newest.join(known, self.key, "left")
                .where(F.col("is_known").isNull()
                       | (F.col("updated_at") > F.coalesce("_known_at", never)))
                .drop("_known_at"))

    def update(self, rows: DataFrame, new_keys: int) -> None:
        """Note rows (``key``, ``updated_at``, ``home``) in place of what was known of their ids."""
        keys, buckets = self._size()
        keys += new_keys
        if keys > buckets * BUCKET_KEYS:
            old = self.store.read(self.name).join(rows.select(self.key), self.key, "left_anti")
            self.start(old.drop(PART).unionByName(rows))
            return
        touched = parts_of(rows, self._bucket(buckets))
        old = self.store.read(self.name, touched).join(rows.select(self.key), self.key, "left_anti")
        self._put(old.drop(PART).unionByName(rows), touched, keys, buckets)
