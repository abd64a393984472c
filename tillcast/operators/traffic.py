"""Compare web traffic with sales and measure whether it is a leading indicator."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    date_add,
    explode,
    lit,
    sequence,
    try_divide,
    var_pop,
    when,
)

from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import (
    correlation,
    exact_mean,
    money_total,
    has_multiple_values,
)
from tillcast.operators.reshape import with_overall_group
from tillcast.operators.sales import line_totals
from tillcast.operators.timeseries import date_span
from tillcast.sources.scratch import materialize


def daily_sessions(visits: DataFrame) -> DataFrame:
    """Sum sessions per ``visit_date`` and ``traffic_source``; a null source marks the daily total.

    ``visits`` holds typed rows with their ``file_name``. Rows are deduplicated within each file.
    """
    valid_visits = visits.filter(
        all_not_null("visit_date", "traffic_source") & (col("sessions") >= 0)
    )
    sessions = F.sum(col("sessions").cast("decimal(20,0)")).alias("sessions")
    by_source = with_overall_group(valid_visits.distinct(), "traffic_source")
    return by_source.groupBy("visit_date", "traffic_source").agg(sessions)


def daily_order_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``orders`` and ``net_sales`` per ``order_date``, zero-filling gaps between dates."""
    daily_totals = materialize(
        orders.filter(all_not_null("order_date"))
        .join(line_totals(items, "order_id"), "order_id", "left")
        .groupBy("order_date")
        .agg(count("*").alias("orders"), money_total("net_sales").alias("net_sales"))
    )
    date_spine = explode(sequence(*date_span(daily_totals, "order_date"))).alias(
        "order_date"
    )
    return (
        daily_totals.sparkSession.range(1)
        .select(date_spine)
        .join(daily_totals, "order_date", "left")
        .fillna(0)
    )


def join_traffic_and_sales(sessions: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Full outer join total sessions and sales on ``day``, with nulls where a side is missing."""
    overall_sessions = sessions.filter(col("traffic_source").isNull())
    daily_traffic = overall_sessions.select(col("visit_date").alias("day"), "sessions")
    return daily_traffic.join(
        daily_sales.withColumnRenamed("order_date", "day"), "day", "full"
    )


def lagged_traffic_correlation(
    sessions: DataFrame, daily_sales: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """Correlate each traffic source's sessions with net sales ``lag_days`` later.

    Days without traffic rows are treated as missing and excluded. ``correlation`` is null if either
    series is constant. The least-squares slope ``sales_per_session`` is null if sessions are
    constant.
    """
    with_lags = sessions.withColumn("lag_days", explode(lit(list(lags))))
    slope = try_divide(covar_pop("sessions", "net_sales"), var_pop("sessions"))
    return (
        with_lags.withColumn("order_date", date_add("visit_date", "lag_days"))
        .join(daily_sales, "order_date")
        .groupBy("traffic_source", "lag_days")
        .agg(
            count("*").alias("day_count"),
            exact_mean("sessions").alias("mean_sessions"),
            exact_mean("net_sales").alias("mean_sales"),
            correlation("sessions", "net_sales").alias("correlation"),
            when(has_multiple_values("sessions"), slope).alias("sales_per_session"),
        )
    )
