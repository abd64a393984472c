"""Delivery metrics: parcel volume, shipping fees and lead times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    last_day,
    percentile,
    when,
)

from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import exact_mean, money_total


def delivery_performance(parcels: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate parcel volume, shipping fees and lead times per group and order month.

    Lead times cover only the ``timed_parcels``, whose order, ship and delivery dates are non-null
    and in chronological order. Order-to-delivery quantiles are exact. Their aggregation buffer
    holds one count per distinct number of days, so groups can be of any size.
    """
    has_valid_dates = col("ship_date").between(col("order_date"), col("delivery_date"))

    def days_between(start: str, end: str) -> Column:
        return when(has_valid_dates, datediff(end, start))

    quantiles = percentile(days_between("order_date", "delivery_date"), [0.5, 0.9])
    return (
        parcels.filter(all_not_null("order_date", *keys))
        .groupBy(*keys, last_day("order_date").alias("month_end"))
        .agg(
            count("*").alias("parcels"),
            money_total("shipping_fee").alias("shipping_fees"),
            count_if(has_valid_dates).alias("timed_parcels"),
            exact_mean(days_between("order_date", "ship_date")).alias(
                "mean_handling_days"
            ),
            exact_mean(days_between("ship_date", "delivery_date")).alias(
                "mean_transit_days"
            ),
            quantiles[0].alias("median_days"),
            quantiles[1].alias("p90_days"),
        )
    )
