"""Campaign date coverage, promotion features, and revenue uplift around campaigns and holidays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillcast.business import ALL_CATEGORIES
from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import Holidays, Period, is_holiday
from tillcast.functions.numbers import exact_mean, uplift_pct
from tillcast.operators import cleaning
from tillcast.operators.joins import join_intervals

COMPARISON_DAYS = 14

# Each campaign type has its own maximum discount feature because their units differ.
_DISCOUNT_COLUMNS = {
    "percentage": "max_percent_discount",
    "fixed": "max_fixed_discount",
}


def clean_campaigns(promotions: DataFrame) -> DataFrame:
    """Drop empty rows, fill in the default category, parse dates and add ``period_status``."""
    non_empty = cleaning.drop_empty_rows(promotions)
    filled = cleaning.fill_defaults(non_empty, {"applicable_category": ALL_CATEGORIES})
    parsed = cleaning.parse_dates(filled, ["start_date", "end_date"], strict=False)
    status = (
        when(~all_not_null("start_date", "end_date"), "undated")
        .when(col("end_date") < col("start_date"), "reversed")
        .otherwise("ok")
    )
    return parsed.withColumn("period_status", status)


def promo_overlay(
    series: DataFrame, date: str, campaigns: DataFrame, period: Period
) -> DataFrame:
    """Left-join the rows in ``period`` to the campaigns active on their date, one row per match.

    Only campaigns fully contained in the period are joined.
    """
    contained = cleaning.filter_intervals_within(
        campaigns.filter(all_not_null("promo_id")),
        "start_date",
        "end_date",
        period.first,
        period.last,
    ).select("promo_id", "promo_name", "start_date", "end_date")
    period_rows = cleaning.filter_range(series, date, period.first, period.last)
    joined = join_intervals(
        period_rows, date, contained, "start_date", "end_date", "left"
    )
    return joined.drop("start_date", "end_date")


def list_campaigns(
    series: DataFrame, date: str, campaigns: DataFrame, period: Period
) -> DataFrame:
    """Return each row in ``period`` once, annotated with the campaigns active on its date.

    ``promo_ids`` is a sorted array of those fully contained in the period; ``has_promo`` also
    reflects those that only overlap it. Campaigns with a null ``promo_id`` are ignored.
    """
    first = lit(period.first)
    last = lit(period.last)
    is_within = (col("start_date") >= first) & (col("end_date") <= last)
    by_day = (
        campaigns.filter(all_not_null("promo_id"))
        .withColumn("listed", when(is_within, col("promo_id")))
        .transform(clip_campaigns, first, last)
        .filter(col("start_date") <= col("end_date"))
        .withColumn(date, explode(sequence("start_date", "end_date")))
        .groupBy(date)
        .agg(sort_array(collect_list("listed")).alias("_listed"))
    )
    days = cleaning.filter_range(series, date, period.first, period.last).join(
        by_day, date, "left"
    )
    promo_ids = coalesce("_listed", array()).alias("promo_ids")
    return days.select(
        *series.columns, promo_ids, all_not_null("_listed").alias("has_promo")
    )


def clip_campaigns(campaigns: DataFrame, first: Column, last: Column) -> DataFrame:
    """Clip each campaign's date range to ``first`` and ``last``.

    ``promo_features`` explodes campaigns by day, and an open-ended one may run to the year 9999.
    """
    bounds = {
        "start_date": greatest("start_date", first),
        "end_date": least("end_date", last),
    }
    return campaigns.filter(all_not_null(*bounds)).withColumns(bounds)


def _campaign_days(
    campaigns: DataFrame, date: str, output_col: str, *by: Column
) -> DataFrame:
    """Aggregate campaign metrics per active day and group into the struct ``output_col``."""
    max_cols = [
        F.max(when(col("promo_type") == promo_type, col("discount_value"))).alias(
            feature
        )
        for promo_type, feature in _DISCOUNT_COLUMNS.items()
    ]
    return (
        campaigns.filter(col("start_date") <= col("end_date"))
        .withColumn(date, explode(sequence("start_date", "end_date")))
        .groupBy(date, *by)
        .agg(
            struct(count("*").cast("int").alias("active_count"), *max_cols).alias(
                output_col
            )
        )
    )


def promo_features(
    series: DataFrame, date: str, campaigns: DataFrame, category: str | None = None
) -> DataFrame:
    """Add ``has_promo``, ``active_count`` and each day's maximum percentage and fixed discounts.

    With ``category``, each row matches shop-wide campaigns and those targeting its value in that
    column. Otherwise, all campaigns apply.
    """
    if category is None:
        scopes = ["_shop"]
        # At most one row per day. Broadcasting it preserves the partitioning of the series.
        joined = series.join(
            broadcast(_campaign_days(campaigns, date, "_shop")), date, "left"
        )
    else:
        scopes, target = ["_shop", "_own"], col("applicable_category")
        shop_wide = _campaign_days(
            campaigns.filter(target == ALL_CATEGORIES), date, "_shop"
        )
        targeted = campaigns.filter(target != ALL_CATEGORIES)
        by_category = _campaign_days(targeted, date, "_own", target.alias(category))
        joined = series.join(shop_wide, date, "left").join(
            by_category, [date, category], "left"
        )
    active = sum(zeroifnull(f"{scope}.active_count") for scope in scopes)
    discounts = [
        zeroifnull(array_max(array(*[f"{scope}.{name}" for scope in scopes]))).alias(
            name
        )
        for name in _DISCOUNT_COLUMNS.values()
    ]
    return joined.select(
        *series.columns,
        (active > 0).alias("has_promo"),
        active.alias("active_count"),
        *discounts,
    )


def event_study(
    series: DataFrame,
    date: str,
    value: str,
    events: DataFrame,
    event_key: str,
    window_days: int = COMPARISON_DAYS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean value during each event and in the ``window_days`` before and after it.

    ``events`` must have the ``event_key`` column, ``start_date`` and ``end_date``. Returns one row
    per series and event during which it has a value. Missing days are not treated as zeros.
    """
    start = col("start_date")
    end = col("end_date")
    day = col(date)
    event_windows = events.filter(all_not_null(event_key) & (start <= end)).select(
        event_key,
        start,
        end,
        date_sub(start, window_days).alias("_from"),
        date_add(end, window_days).alias("_to"),
    )
    value_during = when(day.between(start, end), col(value))
    return (
        join_intervals(
            series.filter(all_not_null(value)), date, event_windows, "_from", "_to"
        )
        .groupBy(*keys, event_key)
        .agg(
            count(value_during).alias("days_during"),
            F.sum(value_during).alias("total_during"),
            exact_mean(when(day < start, col(value))).alias("mean_before"),
            exact_mean(value_during).alias("mean_during"),
            exact_mean(when(day > end, col(value))).alias("mean_after"),
        )
        .filter(col("days_during") > 0)
        .withColumn("uplift_pct", uplift_pct("mean_during", "mean_before"))
    )


def holiday_uplift(
    series: DataFrame,
    date: str,
    value: str,
    holidays: Holidays,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Run ``event_study`` for each holiday on which a series has a value."""
    holiday_dates = series.filter(is_holiday(date, holidays)).select(date).distinct()
    event_cols = ("holiday_date", "start_date", "end_date")
    # Safe to broadcast: only a few rows per calendar year, regardless of the number of series.
    events = broadcast(
        holiday_dates.select(*[col(date).alias(name) for name in event_cols])
    )
    return event_study(series, date, value, events, "holiday_date", keys=keys).select(
        *keys,
        "holiday_date",
        col("total_during").cast(series.schema[value].dataType).alias(value),
        "mean_before",
        "mean_after",
        "uplift_pct",
    )
