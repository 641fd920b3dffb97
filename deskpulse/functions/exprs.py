"""Rounding, ratio, calendar and quantile expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r1(c: Column | str) -> Column:
    """Round a number to one decimal, halves away from zero.

    Rounding ``x * 10`` to a whole number and dividing by ten gives the same
    result for a given double on every engine, where ``round(x, 1)`` can
    differ near ties.
    """
    return F.round(col(c).cast("double") * 10) / 10


def r0(c: Column | str) -> Column:
    """Round a number to a whole number, halves away from zero, as a double."""
    return F.round(col(c).cast("double"))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` in double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``100 * numerator / denominator`` rounded to one decimal; NULL for a 0 divisor."""
    return r1(F.try_divide(col(numerator).cast("double") * 100, col(denominator).cast("double")))


def mean_of_tenths(c: Column | str) -> Column:
    """Mean of values that already carry one decimal, rounded to one decimal.

    The values are summed as whole tenths, so the result does not depend on
    the order in which partial sums are merged.
    """
    tenths = F.round(col(c) * 10).cast("long")
    return F.round(F.try_divide(F.sum(tenths).cast("double"), F.count(tenths).cast("double"))) / 10


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; 0 for a group without such rows."""
    return F.count(F.when(cond, F.lit(1)))


def sum_if(cond: Column, value: Column | str) -> Column:
    """Sum of ``value`` over rows where ``cond`` is true; NULL when there are none."""
    return F.sum(F.when(cond, col(value)))


def month_start(c: Column | str) -> Column:
    """First instant of the UTC month of a timestamp (a timestamp)."""
    return F.date_trunc("month", col(c))


def week_start(c: Column | str) -> Column:
    """00:00 UTC of the Monday that starts the week of a timestamp (a timestamp)."""
    return F.date_trunc("week", col(c))


def month_first_day(c: Column | str) -> Column:
    """First day of the month of a date or timestamp (a date)."""
    return F.trunc(F.to_date(col(c)), "month")


def monday(c: Column | str) -> Column:
    """The Monday of the week of a date or timestamp (a date)."""
    return F.trunc(F.to_date(col(c)), "week")


def hours_crossed(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: whole hours between
    the two instants after truncating both to the hour."""
    s = F.unix_seconds(F.date_trunc("hour", col(start)))
    e = F.unix_seconds(F.date_trunc("hour", col(end)))
    return ((e - s) / 3600).cast("long")


def months_between_starts(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed: ``12 * year difference + month difference``."""
    return (F.year(col(end)) - F.year(col(start))) * 12 + F.month(col(end)) - F.month(col(start))


def exact_quantile(c: Column | str, p: float) -> Column:
    """Interpolated quantile: position ``p * (n - 1)`` among the ascending
    non-NULL values. Spark keeps one count per distinct value, so memory is
    bounded by the distinct values of a group, not by its rows."""
    return F.percentile(col(c), F.lit(p))


def approx_quantile(c: Column | str, p: float, accuracy: int = 10000) -> Column:
    """Quantile from a mergeable sketch; rank error at most ``1 / accuracy`` of the group."""
    return F.percentile_approx(col(c), F.lit(p), F.lit(accuracy))


def ym(c: Column | str) -> Column:
    """Year-month partition key ``year * 100 + month`` of a timestamp."""
    return (F.year(col(c)) * 100 + F.month(col(c))).cast("int")


def as_of_literal(as_of: str) -> Column:
    """An ``as_of`` instant given as ISO text (UTC)."""
    text = as_of.replace("T", " ").replace("Z", "")
    return F.to_timestamp(F.lit(text))
