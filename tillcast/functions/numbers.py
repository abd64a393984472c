"""Numeric expressions. Money is summed as decimal and cast to double only for the final ratio."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    count,
    covar_pop,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def as_column(col: Column | str) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def money_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two amounts in whole cents so that equal fractions produce identical doubles."""
    return safe_divide(as_column(numerator) * 100, as_column(denominator) * 100)


def uplift_pct(col: Column | str, baseline: Column | str) -> Column:
    """Return the percentage change from ``baseline`` to ``col``, or null if the baseline is 0."""
    return 100 * (safe_divide(col, baseline) - 1)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return one count as a percentage of another, rounded half-even to two decimal places."""
    pct = try_divide(
        as_column(numerator).cast("decimal(19,0)") * 100, as_column(denominator)
    )
    return bround(pct, 2).cast("decimal(5,2)")


def round_to_cents(col: Column | str) -> Column:
    """Round a double to two decimal places as NumPy does: scale, round half-even, scale back."""
    return rint(as_column(col) * 100) / 100


def total(col: Column | str) -> Column:
    """Aggregate: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(col), lit(0))


def money_total(col: Column | str) -> Column:
    """Aggregate: return the ``total`` of monetary amounts as a maximum-precision decimal."""
    return total(col).cast(MONEY_TOTAL)


def exact_mean(col: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate or window: return the mean as a double, computed from an order-independent sum.

    Spark's built-in average of decimals keeps only six decimal places.
    """
    if window is None:
        return safe_divide(F.sum(col), count(col))
    return safe_divide(F.sum(col).over(window), count(col).over(window))


def has_multiple_values(col: Column | str) -> Column:
    """Aggregate: return whether the group has at least two distinct values."""
    return F.min(col) < F.max(col)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: return the Pearson correlation of complete pairs; null if x or y is constant."""
    pearson = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), pearson)


def to_fixed_point(col: Column | str) -> Column:
    """Cast a double (magnitude below 10,000) to decimal so that its sum is order-independent."""
    return as_column(col).cast("decimal(14,10)")
