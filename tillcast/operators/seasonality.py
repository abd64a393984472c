"""Time series seasonality: decomposition, seasonal indexes and autocorrelation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    col,
    count,
    inline,
    lead,
    lit,
    reverse,
    row_number,
    struct,
    transform,
    try_divide,
    weekday,
    when,
    zeroifnull,
    zip_with,
)

from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import DAY
from tillcast.functions.numbers import exact_mean, safe_divide
from tillcast.operators.reshape import stack_rows
from tillcast.operators.timeseries import fill_gaps

WEEKS_PER_YEAR = 52


def decompose_additive(
    series: DataFrame,
    date: str,
    value: str,
    period: int = WEEKS_PER_YEAR,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Decompose each gap-free series into ``observed`` = ``trend`` + ``seasonal`` + ``residual``.

    The trend is a centred moving average over one period, with half-weighted endpoints if the
    period is even. It is null for the first and last half period. The seasonal component is the
    mean detrended value at each position in the period, centred on zero. A series shorter than
    two periods keeps its rows, with null components.
    """
    series_window = Window.partitionBy(*keys)
    half_period = period // 2
    date_window = series_window.orderBy(date)
    y = col(value).cast("double")
    weighted_sum = F.sum(y).over(date_window.rowsBetween(-half_period, half_period))
    if period % 2 == 0:
        weighted_sum -= (
            F.lag(y, half_period).over(date_window)
            + lead(y, half_period).over(date_window)
        ) / 2
    position = row_number().over(date_window) - 1
    length = count("*").over(series_window)
    has_trend = (
        (length >= 2 * period)
        & (position >= half_period)
        & (position < length - half_period)
    )
    with_trend = series.select(
        *keys,
        date,
        col(value).alias("observed"),
        position.alias("position"),
        when(has_trend, weighted_sum / period).alias("trend"),
    )
    detrended = col("observed") - col("trend")
    phase_window = Window.partitionBy(*keys, col("position") % period)
    first_period_means = when(col("position") < period, col("phase_mean"))
    return (
        with_trend.withColumn("phase_mean", avg(detrended).over(phase_window))
        .withColumn(
            "seasonal", col("phase_mean") - avg(first_period_means).over(series_window)
        )
        .withColumn("residual", detrended - col("seasonal"))
        .drop("position", "phase_mean")
    )


def seasonality_index(
    series: DataFrame, date: str, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Divide the mean of each month (1-12) and weekday (Monday is 0) by the overall daily mean."""
    slots = {"month": {"slot": F.month(date)}, "weekday": {"slot": weekday(date)}}
    slot_totals = (
        series.filter(all_not_null(value))
        .select(*keys, value, stack_rows("season_kind", slots))
        .groupBy(*keys, "season_kind", "slot")
        .agg(count("*").alias("day_count"), F.sum(value).alias("slot_sum"))
    )
    kind_window = Window.partitionBy(*keys, "season_kind")
    slot_mean = safe_divide("slot_sum", "day_count")
    overall_mean = safe_divide(
        F.sum("slot_sum").over(kind_window), F.sum("day_count").over(kind_window)
    )
    with_index = slot_totals.withColumns(
        {
            f"mean_{value}": slot_mean,
            "season_index": safe_divide(slot_mean, overall_mean),
        }
    )
    return with_index.drop("slot_sum")


def weekday_month_matrix(
    series: DataFrame, date: str, value: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Pivot mean values into weekday rows (Monday is 0) and month columns ``m01`` to ``m12``."""
    means = (
        series.filter(all_not_null(value))
        .groupBy(
            *keys, weekday(date).alias("weekday_no"), F.month(date).alias("month_no")
        )
        .agg(exact_mean(value).alias("mean"))
    )
    return means.groupBy(*keys, "weekday_no").agg(
        *[
            F.max(when(col("month_no") == month, col("mean"))).alias(f"m{month:02d}")
            for month in range(1, 13)
        ]
    )


def _partial_autocorrelations(acf: Column) -> Column:
    """Compute the PACF from an ACF array starting at lag 1, using the Durbin-Levinson recursion."""

    def update_state(state: Column, correlation: Column) -> Column:
        weights = state["weights"]
        reversed_weights = reverse(weights)
        products = transform(reversed_weights, lambda weight, lag: weight * acf[lag])
        explained = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        pacf = try_divide(correlation - explained, state["variance"])
        updated_weights = zip_with(
            weights, reversed_weights, lambda w, w_rev: w - pacf * w_rev
        )
        return struct(
            array_append(updated_weights, pacf).alias("weights"),
            (state["variance"] * (1 - pacf * pacf)).alias("variance"),
            array_append(state["partials"], pacf).alias("partials"),
        )

    empty_array = array().cast("array<double>")
    initial_state = struct(
        empty_array.alias("weights"),
        lit(1.0).alias("variance"),
        empty_array.alias("partials"),
    )
    return aggregate(acf, initial_state, update_state, lambda state: state["partials"])


def autocorrelation(
    series: DataFrame,
    date: str,
    value: str,
    max_lag: int = 30,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``acf`` and ``pacf`` of each daily series for lags of 1 to ``max_lag`` calendar days.

    Missing days are excluded from the pairs without shifting the lag alignment. Both statistics
    are null for a constant series.
    """
    series_window = Window.partitionBy(*keys)
    y = col(value).cast("double")
    is_constant = F.min(y).over(series_window) == F.max(y).over(series_window)
    centred = series.filter(all_not_null(value)).select(
        *keys,
        date,
        when(is_constant, 0.0)
        .otherwise(y - avg(y).over(series_window))
        .alias("deviation"),
        lit(1).alias("present"),
    )
    gap_filled = fill_gaps(centred, date, DAY, keys).select(
        *keys, date, when(col("present") == 1, col("deviation")).alias("deviation")
    )
    deviation = col("deviation")
    lags = range(1, max_lag + 1)
    lag_products = {
        f"lag_{k}": deviation * F.lag(deviation, k).over(series_window.orderBy(date))
        for k in lags
    }
    sum_of_squares = F.sum(deviation * deviation)
    per_series = (
        gap_filled.withColumns(lag_products)
        .groupBy(*keys)
        .agg(
            lit(list(lags)).alias("lag_days"),
            array(*[count(name) for name in lag_products]).alias("pair_count"),
            array(
                *[
                    safe_divide(zeroifnull(F.sum(name)), sum_of_squares)
                    for name in lag_products
                ]
            ).alias("acf"),
        )
        .withColumn("pacf", _partial_autocorrelations(col("acf")))
    )
    return per_series.select(
        *keys, inline(arrays_zip("lag_days", "pair_count", "acf", "pacf"))
    )
