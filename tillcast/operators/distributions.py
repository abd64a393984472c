"""Statistics for distribution charts: histograms, density curves and regression lines."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    exp,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    regr_intercept,
    regr_slope,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import correlation, money_ratio, has_multiple_values
from tillcast.operators.joins import join_stats
from tillcast.operators.reshape import with_overall_group

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200


def _group_ranges(
    values: DataFrame, col: str, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    ranges = values.groupBy(*keys).agg(
        F.min(col).alias("low"), F.max(col).alias("high"), *aggs
    )
    return ranges.filter(all_not_null("low"))


def _interpolate_range(step: Column, num_steps: int) -> Column:
    """Interpolate linearly from ``low`` to ``high``. The last step returns exactly ``high``."""
    low = F.col("low").cast("double")
    high = F.col("high").cast("double")
    return when(step == num_steps, high).otherwise(
        low + (high - low) * step / num_steps
    )


def histogram(
    df: DataFrame, col: str, bins: int = HISTOGRAM_BINS, keys: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins from each group's min to its max, including empty bins.

    Bins include their lower edge; the last also includes its upper edge. A group with a single
    distinct value has one bin.
    """
    values = df.filter(all_not_null(col)).select(*keys, col)
    offset = money_ratio(
        (F.col(col) - F.col("low")) * bins, F.col("high") - F.col("low")
    )
    bin_expr = least(floor(zeroifnull(offset)) + 1, lit(bins)).cast("int")
    counts = (
        join_stats(values, _group_ranges(values, col, keys), keys)
        .groupBy(*keys, "low", "high", bin_expr.alias("bin_no"))
        .count()
        .groupBy(*keys, "low", "high")
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("by_bin"))
    )
    bin_no = F.col("bin_no")
    last_bin = when(F.col("low") < F.col("high"), bins).otherwise(1)
    return counts.withColumn("bin_no", explode(sequence(lit(1), last_bin))).select(
        *keys,
        bin_no,
        _interpolate_range(bin_no - 1, bins).alias("lower_edge"),
        _interpolate_range(bin_no, bins).alias("upper_edge"),
        zeroifnull(try_element_at("by_bin", bin_no)).alias("value_count"),
    )


def density_curve(
    df: DataFrame,
    col: str,
    points: int = DENSITY_POINTS,
    keys: Sequence[str] = (),
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on a uniform grid, using Scott's bandwidth.

    ``scaled_count`` scales the curve to a histogram with ``bins`` bins. Each distinct value is
    evaluated once, and its kernel terms are summed before the shuffle. Groups with a single
    distinct value are omitted.
    """
    values = df.filter(all_not_null(col)).select(
        *keys, F.col(col).cast("double").alias(col)
    )
    bandwidth = stddev_samp(col) * count("*") ** -0.2
    stats = _group_ranges(
        values, col, keys, count("*").alias("n"), bandwidth.alias("bandwidth")
    )
    terms = (
        join_stats(values.groupBy(*keys, col).count(), stats, keys)
        .filter(F.col("low") < F.col("high"))
        .withColumn("point_no", explode(sequence(lit(1), lit(points))))
    )
    grid_value = _interpolate_range(F.col("point_no") - 1, points - 1)
    distance = (grid_value - F.col(col)) / F.col("bandwidth")
    kernel_sums = terms.groupBy(*keys, "point_no", "low", "high", "n", "bandwidth").agg(
        F.sum(F.col("count") * exp(-distance * distance / 2)).alias("kernel_sum")
    )
    values_per_unit = F.col("kernel_sum") / (
        F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return kernel_sums.select(
        *keys,
        "point_no",
        grid_value.alias("grid_value"),
        "bandwidth",
        (values_per_unit / F.col("n")).alias("density"),
        (values_per_unit * (F.col("high") - F.col("low")) / bins).alias("scaled_count"),
    )


def price_cost_fit(products: DataFrame, by: str = "category") -> DataFrame:
    """Fit a least-squares regression of price on cost per ``by`` group and overall (null ``by``).

    High prices that coincide with high costs indicate premium products, not data entry errors.
    """
    priced_products = with_overall_group(
        products.filter(all_not_null("price", "cogs")), by
    )
    fits = priced_products.groupBy(by).agg(
        count("*").alias("product_count"),
        when(has_multiple_values("cogs"), regr_slope("price", "cogs")).alias("slope"),
        when(has_multiple_values("cogs"), regr_intercept("price", "cogs")).alias(
            "intercept"
        ),
        correlation("price", "cogs").alias("correlation"),
    )
    return fits.withColumn("r_squared", F.col("correlation") ** 2)
