"""Readers for the raw exports: Parquet or headed CSV, always with declared types."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskpulse.session import use_utc
from deskpulse.sources.schemas import SOURCE_NAMES, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def source_path(root: str, name: str) -> str:
    """Where a source lives under a data folder: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")


def read_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet source and return exactly its declared columns.

    The stored schema (from the file footers) is compared with the declared
    one first, so a missing column or a changed type fails the job instead of
    silently producing NULLs. No row is changed or dropped.
    """
    use_utc(spark)
    declared = SOURCE_SCHEMAS[name]
    df = spark.read.parquet(path)
    check_schema(df.schema, declared, name)
    return df.select(*[F.col(f.name) for f in declared.fields])


class Sources(dict):
    """The source tables of a data folder by name, each read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__()
        self.spark, self.root = spark, root

    def __missing__(self, name: str) -> DataFrame:
        self[name] = read_source(self.spark, source_path(self.root, name), name)
        return self[name]


def read_csv_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export (CRLF or LF, ISO-8601 times with ``Z``,
    ``True``/``False`` booleans, empty fields as NULL) with the declared schema.
    Texts may hold quotes (doubled), commas, backslashes, line breaks and outer
    blanks. A header that differs from the declared columns or a value of
    another type fails the read. ``path`` may be a folder of files; each file
    is read by one task, as quoted line breaks leave no safe place to split."""
    use_utc(spark)
    return (spark.read.schema(SOURCE_SCHEMAS[name])
            .option("header", True)
            .option("enforceSchema", False)
            .option("multiLine", True)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS][.SSSSSSSS][.SSSSSSS][.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]XXX")
            .option("dateFormat", "yyyy-MM-dd")
            .option("emptyValue", None)
            .option("nullValue", "")
            .csv(path))


def read_sources(spark: SparkSession, root: str,
                 names: tuple[str, ...] = SOURCE_NAMES) -> dict[str, DataFrame]:
    """Read the named sources of a data folder as lazy DataFrames."""
    return {name: read_source(spark, source_path(root, name), name) for name in names}


def time_spine(spark: SparkSession, start: str = "2020-01-01",
               end: str = "2030-12-31") -> DataFrame:
    """One ``date_day`` per calendar day from ``start`` to ``end``, both included."""
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    return spark.range(days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_day"))
