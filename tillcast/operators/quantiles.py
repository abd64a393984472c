"""Exact quartiles, and the summaries and outlier checks that build on them.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
instead counts each distinct value, finds its position with a distributed running total, and
computes the quartiles as a regular aggregate. A group may be as large as the table.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    count,
    count_if,
    floor,
    lit,
    percentile_approx,
    stddev_samp,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from tillcast.functions.columns import all_not_null, named
from tillcast.functions.numbers import total
from tillcast.operators.joins import join_stats
from tillcast.operators.ranking import running_total
from tillcast.operators.reshape import stack_rows
from tillcast.sources.scratch import staged

IQR_MULTIPLIER = 1.5

# Approximate quartiles have a relative rank error of at most 1 / APPROXIMATION_ACCURACY.
APPROXIMATION_ACCURACY = 10_000


def value_distribution(
    df: DataFrame, col: str, keys: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct non-null value, with any extra ``aggregates``.

    ``frequency`` counts rows with that value, ``preceding`` counts rows with smaller values, and
    ``group_total`` counts all non-null values in the group.
    """
    counts = (
        df.filter(all_not_null(col))
        .groupBy(*keys, col)
        .agg(
            count("*").alias("frequency"),
            *[agg.alias(name) for name, agg in aggregates.items()],
        )
    )
    return running_total(counts, "frequency", [col], keys)


def quartile(col: str, n: int) -> Column:
    """Aggregate a ``value_distribution`` into quartile ``n`` (1, 2 or 3) by linear interpolation.

    Positions are scaled by 4 so that they remain integers and decimal results stay exact.
    """
    target_position = (F.col("group_total") - 1) * n
    first_position = F.col("preceding") * 4
    lower = F.max(when(first_position <= target_position, F.col(col)))
    upper = F.max(when(first_position < target_position + 4, F.col(col)))
    fraction = F.max(target_position % 4).cast("decimal(1,0)") * lit(Decimal("0.25"))
    return lower + (upper - lower) * fraction


def _quartiles_from_distribution(
    distribution: DataFrame, col: str, keys: Sequence[str]
) -> DataFrame:
    return distribution.groupBy(*keys).agg(
        total("frequency").alias("value_count"),
        *[quartile(col, n).alias(f"q{n}") for n in (1, 2, 3)],
    )


def quartiles(
    df: DataFrame, col: str, keys: Sequence[str] = (), approx: bool = False
) -> DataFrame:
    """Compute ``value_count``, ``q1``, ``q2`` and ``q3`` over each group's non-null values.

    With ``approx``, a sketch avoids the sort and returns an observed value near each quartile.
    """
    if not approx:
        return _quartiles_from_distribution(
            value_distribution(df, col, keys), col, keys
        )
    percentiles = percentile_approx(col, [0.25, 0.5, 0.75], APPROXIMATION_ACCURACY)
    estimates = [percentiles[n - 1].alias(f"q{n}") for n in (1, 2, 3)]
    return (
        df.filter(all_not_null(col))
        .groupBy(*keys)
        .agg(count("*").alias("value_count"), *estimates)
    )


def _with_fences(stats: DataFrame, k: float) -> DataFrame:
    q1, q3 = F.col("q1"), F.col("q3")
    scaled_iqr = (q3 - q1) * lit(Decimal(str(k)))
    return stats.withColumns(
        {"lower_fence": q1 - scaled_iqr, "upper_fence": q3 + scaled_iqr}
    )


def iqr_bounds(
    df: DataFrame,
    col: str,
    k: float = IQR_MULTIPLIER,
    keys: Sequence[str] = (),
    approx: bool = False,
) -> DataFrame:
    """Return ``quartiles`` with Tukey fences at ``q1 - k * IQR`` and ``q3 + k * IQR``."""
    return _with_fences(quartiles(df, col, keys, approx), k)


def _exceeds_fence(value: Column, fence: Column, data_type: DataType) -> Column:
    """Check ``value > fence`` without decimal rounding errors.

    For high-precision decimals, Spark would round the fence to the value's scale before comparing.
    Flooring it to that scale instead preserves the exact result.
    """
    return value > (
        floor(fence, data_type.scale) if isinstance(data_type, DecimalType) else fence
    )


def is_above_fence(df: DataFrame, col: str) -> Column:
    """Check whether ``col`` is strictly above ``upper_fence``, using an exact comparison."""
    return _exceeds_fence(F.col(col), F.col("upper_fence"), df.schema[col].dataType)


def _is_outside_fences(df: DataFrame, col: str) -> Column:
    is_below = _exceeds_fence(
        -F.col(col), -F.col("lower_fence"), df.schema[col].dataType
    )
    return is_below | is_above_fence(df, col)


def flag_outliers(
    df: DataFrame, col: str, k: float = IQR_MULTIPLIER, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each group's fences and an ``is_outlier`` flag, which is false for null values."""
    fences = iqr_bounds(df, col, k, keys).select(*keys, "lower_fence", "upper_fence")
    joined = join_stats(df, fences, keys)
    return joined.withColumn(
        "is_outlier", coalesce(_is_outside_fences(df, col), lit(False))
    )


def iqr_outliers(
    df: DataFrame, col: str, k: float = IQR_MULTIPLIER, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the rows strictly outside their group's exact fences, with both fence columns."""
    return flag_outliers(df, col, k, keys).filter("is_outlier").drop("is_outlier")


def outlier_counts(
    df: DataFrame,
    col: str,
    k: float = IQR_MULTIPLIER,
    keys: Sequence[str] = (),
    approx: bool = False,
) -> DataFrame:
    """Return ``iqr_bounds`` with an exact count of values strictly outside the reported fences."""
    values = staged(df.filter(all_not_null(col)).select(*keys, col))
    bounds = iqr_bounds(values, col, k, keys, approx)
    outlier_count = count_if(_is_outside_fences(df, col)).alias("outlier_count")
    return join_stats(values, bounds, keys).groupBy(*bounds.columns).agg(outlier_count)


def box_stats(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute box plot quartiles, whiskers (min and max within the fences) and outlier counts."""
    distribution = value_distribution(df, col, keys)
    bounds = _with_fences(
        _quartiles_from_distribution(distribution, col, keys), IQR_MULTIPLIER
    )
    inlier_value = when(~_is_outside_fences(df, col), F.col(col))
    return (
        join_stats(distribution.select(*keys, col, "frequency"), bounds, keys)
        .groupBy(*keys, "value_count", "q1", "q2", "q3")
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            total(when(_is_outside_fences(df, col), F.col("frequency"))).alias(
                "outlier_count"
            ),
        )
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""
    values = {name: named(name).cast("double") for name in cols}
    aggs_by_column = {
        name: {
            "value_count": count(value),
            "mean_value": avg(value),
            "std_dev": stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }
        for name, value in values.items()
    }
    unpivoted = df.select(
        stack_rows("column_name", {name: {"value": v} for name, v in values.items()})
    )
    column_quartiles = quartiles(unpivoted, "value", ["column_name"]).drop(
        "value_count"
    )
    summary = df.agg(stack_rows("column_name", aggs_by_column))
    return summary.join(broadcast(column_quartiles), "column_name", "left").select(
        "column_name",
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        "q1",
        "q2",
        "q3",
        "max_value",
    )
