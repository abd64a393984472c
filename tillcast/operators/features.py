"""Forecasting features for daily time series. None uses same-day or future values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    quarter,
    stddev_samp,
    unix_date,
    weekday,
)

from tillcast.functions.dates import Holidays, is_holiday
from tillcast.operators.cleaning import calendar_parts

LAGS = (7, 14)
WINDOWS = (7, 30)


def calendar_day_window(date: str, keys: Sequence[str]) -> WindowSpec:
    """Return a window with range frames in calendar days, so date gaps do not shift offsets."""
    return Window.partitionBy(*keys).orderBy(unix_date(date))


def lag_features(
    series: DataFrame,
    date: str,
    values: Sequence[str],
    lags: Sequence[int] = LAGS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``<value>_lag_<n>``: the value exactly ``n`` days earlier, null if that day is absent."""
    window = calendar_day_window(date, keys)
    return series.withColumns(
        {
            f"{value}_lag_{lag}": F.max(value).over(window.rangeBetween(-lag, -lag))
            for value in values
            for lag in lags
        }
    )


def rolling_features(
    series: DataFrame,
    date: str,
    value: str,
    windows: Sequence[int] = WINDOWS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add rolling ``days_<n>``, ``mean_<n>`` and ``std_<n>`` over the preceding ``n`` days."""
    features = {}
    for window_days in windows:
        trailing_window = calendar_day_window(date, keys).rangeBetween(-window_days, -1)
        features[f"days_{window_days}"] = (
            count("_value").over(trailing_window).cast("int")
        )
        features[f"mean_{window_days}"] = avg("_value").over(trailing_window)
        features[f"std_{window_days}"] = stddev_samp("_value").over(trailing_window)
    cast_df = series.withColumn("_value", col(value).cast("double"))
    return cast_df.withColumns(features).drop("_value")


def calendar_features(
    df: DataFrame, date: str, holidays: Holidays, base_year: int | None = None
) -> DataFrame:
    """Add ``calendar_parts``, the quarter, the weekday (Monday is 0), weekend and holiday flags."""
    return calendar_parts(df, date, base_year).withColumns(
        {
            "quarter_no": quarter(date),
            "weekday_no": weekday(date),
            "is_weekend": weekday(date) >= 5,
            "is_holiday": is_holiday(date, holidays),
        }
    )
