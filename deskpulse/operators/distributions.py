"""How the values of a table's columns are distributed, and how far two such
distributions are apart."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

# Text columns with few values; names and ids differ from build to build anyway.
CATEGORIES = ("company_tier", "region", "channel", "priority", "label", "customer_status",
              "health_status", "resolution_bucket")


def column_distributions(tables: dict[str, DataFrame],
                         categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Rows per value of every BOOLEAN and numeric column and of the named text columns.

    One row per ``model``, ``column_name`` and value, which is in ``number`` or
    ``text``; both are NULL for NULL. Every column also has a row without a
    value and with ``n`` 0, so that columns of empty tables are known."""
    def value(column: str, numeric: bool, given: Column) -> Column:
        return F.struct(F.lit(column).alias("column_name"), F.lit(numeric).alias("numeric"),
                        (given if numeric else F.lit(None)).cast("double").alias("number"),
                        (F.lit(None) if numeric else given).cast("string").alias("text"))

    def values(name: str, df: DataFrame) -> DataFrame:
        kinds = {f.name: isinstance(f.dataType, NumericType) for f in df.schema
                 if isinstance(f.dataType, (NumericType, BooleanType)) or f.name in categories}
        found = df.select(F.inline(F.array(*[value(c, k, F.col(c)) for c, k in kinds.items()])),
                          F.lit(1).alias("one"))
        known = df.sparkSession.range(1).select(
            F.inline(F.array(*[value(c, k, F.lit(None)) for c, k in kinds.items()])), F.lit(0).alias("one"))
        return (found.union(known).groupBy(F.lit(name).alias("model"), "column_name", "numeric", "number", "text")
                .agg(F.sum("one").alias("n")))

    return reduce(DataFrame.unionByName, [values(name, df) for name, df in tables.items()])


def distribution_shifts(old: DataFrame, new: DataFrame, limit: float = 0.1) -> DataFrame:
    """How far each column's distribution moved between two stored builds, from 0 to 1.

    For text and BOOLEAN this is the share of rows that would have to change
    their value. For numbers it is the largest difference between the shares of
    rows up to any value, NULL being the lowest. It is NULL if a build has no rows."""
    column = ["model", "column_name"]
    sides = [df.select(*column, "numeric", "number", "text",
                       *[(F.col("n") if side == i else F.lit(0)).alias(f"{name}_n")
                         for side, name in enumerate(("old", "new"))])
             for i, df in enumerate((old, new))]
    values = (sides[0].union(sides[1]).groupBy(*column, "numeric", "number", "text")
              .agg(F.sum("old_n").alias("old_n"), F.sum("new_n").alias("new_n")))
    totals = values.groupBy(*column).agg(F.sum("old_n").alias("old_rows"), F.sum("new_n").alias("new_rows"))
    up_to = Window.partitionBy(*column).orderBy(F.col("number").asc_nulls_first())

    def apart(old_n: Column, new_n: Column) -> Column:
        return F.abs(F.try_divide(old_n, F.col("old_rows")) - F.try_divide(new_n, F.col("new_rows")))

    numbers = (values.filter("numeric")
               .withColumns({"old_sum": F.sum("old_n").over(up_to), "new_sum": F.sum("new_n").over(up_to)})
               .join(totals, column).groupBy(*column, "old_rows", "new_rows")
               .agg(F.max(apart(F.col("old_sum"), F.col("new_sum"))).alias("shift")))
    others = (values.filter("not numeric").join(totals, column).groupBy(*column, "old_rows", "new_rows")
              .agg((F.sum(apart(F.col("old_n"), F.col("new_n"))) / 2).alias("shift")))
    shift = F.round("shift", 6)
    return numbers.union(others).select(*column, "old_rows", "new_rows", shift.alias("shift"),
                                        F.coalesce(shift > limit, F.lit(False)).alias("is_shifted"))
