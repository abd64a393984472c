"""Time series operators: resampling, gap filling, date coverage and year-over-year change."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
    year,
    zeroifnull,
)
from pyspark.sql.types import DecimalType

from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import WEEK, Grain
from tillcast.functions.numbers import money_ratio, total
from tillcast.sources.scratch import materialize


def _widen_decimals(df: DataFrame) -> DataFrame:
    """Cast decimal columns to maximum precision, so a total's type doesn't depend on its source."""
    decimal_fields = [
        field for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {
            f.name: col(f.name).cast(DecimalType(38, f.dataType.scale))
            for f in decimal_fields
        }
    )


def totals_by(
    df: DataFrame,
    date: str,
    values: Sequence[str],
    grain: Grain,
    label: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sum values per series and non-empty calendar period, dropping rows with a null date or key."""
    return _widen_decimals(
        df.filter(all_not_null(date, *keys))
        .groupBy(*keys, grain.label(col(date)).alias(label))
        .agg(*[total(value).alias(value) for value in values])
    )


def date_span(df: DataFrame, date: str) -> tuple[Column, Column]:
    """Return the minimum and maximum date as literals; both are null if there are no dates."""
    bounds = df.agg(unix_date(F.min(date)), unix_date(F.max(date))).first()
    first, last = (date_from_unix_date(lit(epoch_day)) for epoch_day in bounds)
    return first, last


def fill_gaps(
    series: DataFrame,
    date: str,
    grain: Grain,
    keys: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a zero-filled row for every period missing from a series.

    Each series spans its own date range, extended back to ``first`` and forward to ``last`` if
    given. Each row is exploded to fill the gap after it, which avoids a join to a calendar table.
    """
    date_window = Window.partitionBy(*keys).orderBy(date)
    row_date = col(date)
    start_offset = (
        lit(0) if first is None else least(grain.between(row_date, first), lit(0))
    )
    end_offset = (
        lit(0) if last is None else greatest(grain.between(row_date, last), lit(0))
    )
    with_offsets = series.withColumns(
        {
            "_from": when(row_number().over(date_window) == 1, start_offset).otherwise(
                0
            ),
            "_to": coalesce(
                grain.between(row_date, lead(date).over(date_window)) - 1, end_offset
            ),
        }
    )
    step = col("_step")
    values = [name for name in series.columns if name not in (*keys, date)]
    return with_offsets.withColumn("_step", explode(sequence("_from", "_to"))).select(
        *keys,
        grain.shift(row_date, step).alias(date),
        *[when(step == 0, col(name)).otherwise(0).alias(name) for name in values],
    )


def fill_panel(
    series: DataFrame, date: str, grain: Grain, keys: Sequence[str]
) -> DataFrame:
    """Apply ``fill_gaps`` over the global date range, so that all series cover the same dates."""
    materialized = materialize(series)
    return fill_gaps(materialized, date, grain, keys, *date_span(materialized, date))


def resample_weekly(
    df: DataFrame, date: str, values: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Sum by ``week_end`` (Monday to Sunday), zero-filling empty weeks and keeping partial ones."""
    return fill_gaps(
        totals_by(df, date, values, WEEK, "week_end", keys), "week_end", WEEK, keys
    )


def date_coverage(df: DataFrame, date: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return the date span, distinct days, missing days and longest gap of each daily series.

    Duplicate dates can make the row count match the span and mask a gap, so ``is_complete``
    uses the distinct day count.
    """
    daily_counts = df.filter(all_not_null(date)).groupBy(*keys, date).count()
    previous_date = lag(date).over(Window.partitionBy(*keys).orderBy(date))
    span_days = (datediff(F.max(date), F.min(date)) + 1).cast("long")
    row_count = total("count")
    distinct_days = count("*")
    return (
        daily_counts.withColumn("gap", datediff(date, previous_date) - 1)
        .groupBy(*keys)
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            span_days.alias("span_days"),
            row_count.alias("row_count"),
            distinct_days.alias("distinct_days"),
            (span_days - distinct_days).alias("missing_days"),
            zeroifnull(F.max("gap")).cast("long").alias("longest_gap"),
            (row_count == span_days).alias("rows_match_span"),
            (distinct_days == span_days).alias("is_complete"),
        )
    )


def annual_totals(
    df: DataFrame, date: str, values: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows and sum values per series and ``sale_year``, including partial years.

    A sum is null if all of its values are null.
    """
    sums = [F.sum(value).alias(value) for value in values]
    by_year = df.groupBy(*keys, year(date).alias("sale_year"))
    return _widen_decimals(by_year.agg(count("*").alias("day_count"), *sums))


def yoy_change(
    annual: DataFrame, values: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``<value>_change``, the relative change from the previous available year."""
    year_window = Window.partitionBy(*keys).orderBy("sale_year")
    return annual.withColumns(
        {
            f"{value}_change": money_ratio(value, lag(value).over(year_window)) - 1
            for value in values
        }
    )
