"""Tables stored in parts, such as months, that one commit switches together.

Each part of a table is a list of folders that never change. A writer puts new
rows into new folders, and ``commit`` makes them current in all tables at once
(see ``deskpulse.sources.versions``). Parts that nobody replaced keep their
folders, so they are neither read nor written.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.sources import versions

PART = "part"
WHOLE = "all"


def month_part(time: Column | str) -> Column:
    """The part of a date or timestamp: its year and month, such as ``202609``."""
    return F.coalesce(F.date_format(time, "yyyyMM"), F.lit("none"))


def parts_of(rows: DataFrame, part: Column | str = PART) -> set[str]:
    """The parts that some rows belong to; few, however many rows there are."""
    return {r[0] for r in rows.select(part).distinct().collect() if r[0] is not None}


class PartStore:
    """The current version of the tables under ``path``, and the next one in the making.

    Tables that are committed together with others may be given as ``state``."""

    def __init__(self, spark: SparkSession, path: str, state: dict | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self.state = state or versions.current(spark, self.path) or {"tables": {}}

    def parts(self, name: str) -> set[str]:
        return set(self.state["tables"].get(name, {}).get("parts", {}))

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Rows of some parts (by default all), with their ``part``."""
        table = self.state["tables"][name]
        schema = StructType.fromJson(json.loads(table["schema"]))
        wanted = sorted(self.parts(name) if parts is None else self.parts(name) & set(parts))
        folders = [f"{self.path}/data/{name}/version={folder}/{PART}={part}"
                   for part in wanted for folder in table["parts"][part]]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).option("basePath", f"{self.path}/data/{name}")
                .parquet(*folders).select(*schema.names))

    def write(self, name: str, rows: DataFrame) -> tuple[str, dict]:
        """Store rows in a new folder that no reader sees yet. Large parts are
        spread over several tasks and files."""
        folder = versions.new_folder()
        target = f"{self.path}/data/{name}/version={folder}"
        rows.hint("rebalance", PART).write.partitionBy(PART).parquet(target)
        kept = [f for f in rows.schema if f.name != PART] + [rows.schema[PART]]
        prefix = f"{PART}="
        return name, {"schema": StructType(kept).json(),
                      "parts": {n[len(prefix):]: [folder] for n in versions.children(
                          self.spark, target) if n.startswith(prefix)}}

    def replace(self, written: tuple[str, dict], parts: Iterable[str] | None = None) -> None:
        """Let written rows take the place of some parts (by default of the whole table)."""
        name, table = written
        old = self.state["tables"].get(name, {}).get("parts", {})
        left = {} if parts is None else {p: f for p, f in old.items() if p not in set(parts)}
        self.state["tables"][name] = table | {"parts": left | table["parts"]}

    def append(self, written: tuple[str, dict]) -> None:
        """Add written rows to their parts."""
        name, table = written
        old = self.state["tables"].get(name, {}).get("parts", {})
        self.state["tables"][name] = table | {"parts": old | {
            p: [*old.get(p, []), *folders] for p, folders in table["parts"].items()}}

    def commit(self) -> None:
        versions.commit(self.spark, self.path, self.state)
