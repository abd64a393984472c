"""Customer behaviour: value, frequency, gaps between orders, segments and retention.

A reseller may account for a large share of all orders. To handle this skew, a customer's orders
are either pre-aggregated before the shuffle or sorted with the skew-safe windows in ``ranking``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    dense_rank,
    desc,
    hll_sketch_estimate,
    hll_union_agg,
    last_day,
    trunc,
)

from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import MONTH
from tillcast.functions.numbers import money_ratio, safe_divide
from tillcast.operators.joins import scalar
from tillcast.operators.profiling import distinct_sketch
from tillcast.operators.quantiles import quartile, value_distribution
from tillcast.operators.ranking import add_previous_row, rank_rows
from tillcast.operators.sales import line_totals
from tillcast.operators.timeseries import date_span, fill_gaps
from tillcast.sources.scratch import materialize


def customer_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute order count, spend, average order value and first and last order date per customer.

    Orders without line items are excluded.
    """
    return (
        line_totals(items, "order_id")
        .join(orders.filter(all_not_null("customer_id")), "order_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("net_sales").alias("total_spend"),
            money_ratio(F.sum("net_sales"), count("*")).alias("average_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def customer_value(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``customer_totals`` with each buyer's exact global ``spend_rank``."""
    return rank_rows(
        customer_totals(items, orders), {"spend_rank": "total_spend"}, "customer_id"
    )


def purchase_days(orders: DataFrame) -> DataFrame:
    """Return the distinct non-null (``customer_id``, ``order_date``) pairs."""
    columns = ("customer_id", "order_date")
    return orders.filter(all_not_null(*columns)).select(*columns).distinct()


def order_gaps(orders: DataFrame) -> DataFrame:
    """Number each customer's dated orders and compute the days since the previous order."""
    columns = ("order_id", "customer_id", "order_date")
    valid_orders = orders.filter(all_not_null(*columns)).select(*columns)
    return add_previous_row(
        valid_orders, ["order_date", "order_id"], ["customer_id"]
    ).select(
        *columns,
        col("place").alias("order_no"),
        col("previous.order_id").alias("previous_order_id"),
        datediff("order_date", "previous.order_date").alias("gap_days"),
    )


def segment_performance(
    items: DataFrame, orders: DataFrame, customers: DataFrame, dims: Sequence[str]
) -> DataFrame:
    """Compute buyer count, repeat rate, spend and order value quartiles per dimension and segment.

    A segment may contain any number of buyers. The final ranking sorts one row per segment, so the
    dimensions should be low-cardinality labels rather than free text.
    """
    metric_cols = ["order_count", "total_spend", "average_order_value"]
    buyers = (
        customer_totals(items, orders)
        .join(customers, "customer_id")
        .unpivot(metric_cols, list(dims), "dimension", "segment")
        .filter(all_not_null("segment"))
    )
    aov_distribution = value_distribution(
        buyers,
        "average_order_value",
        ["dimension", "segment"],
        repeaters=count_if(col("order_count") > 1),
        spend=F.sum("total_spend"),
    )
    segments = aov_distribution.groupBy("dimension", "segment").agg(
        F.sum("frequency").alias("buyers"),
        safe_divide(F.sum("repeaters"), F.sum("frequency")).alias("repeat_rate"),
        F.sum("spend").alias("total_spend"),
        *[quartile("average_order_value", q).alias(f"aov_q{q}") for q in (1, 2, 3)],
    )
    by_spend = Window.partitionBy("dimension").orderBy(desc("total_spend"))
    return segments.withColumn("spend_rank", dense_rank().over(by_spend))


def order_frequency(orders: DataFrame) -> DataFrame:
    """Return the number and share of customers for each order count."""
    per_customer = (
        orders.filter(all_not_null("customer_id")).groupBy("customer_id").count()
    )
    counts = per_customer.groupBy(col("count").alias("order_count")).agg(
        count("*").alias("customers")
    )
    return counts.withColumn(
        "share", safe_divide("customers", scalar(counts, F.sum("customers")))
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention by first-order month, through the last month in the data."""
    active_months = (
        orders.filter(all_not_null("customer_id", "order_date"))
        .select("customer_id", last_day("order_date").alias("month_end"))
        .distinct()
    )
    first_month = F.min("month_end").over(Window.partitionBy("customer_id"))
    activity = materialize(
        active_months.withColumn("cohort", first_month)
        .groupBy("cohort", "month_end")
        .agg(count("*").alias("active_customers"))
    )
    _, last_month = date_span(activity, "month_end")
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return fill_gaps(activity, "month_end", MONTH, ["cohort"], last=last_month).select(
        trunc("cohort", "month").alias("cohort_month"),
        MONTH.between(col("cohort"), col("month_end")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
    )


def active_customers(orders_with_region: DataFrame) -> DataFrame:
    """Count orders and approximate distinct buyers per month and region; null keys mark totals.

    HLL sketches are built once per month and region and merged for the totals, so a buyer who is
    active in several months or regions is counted once.
    """
    sketches = (
        orders_with_region.filter(all_not_null("order_date", "customer_id", "region"))
        .groupBy(last_day("order_date").alias("month_end"), "region")
        .agg(
            count("*").alias("orders"),
            distinct_sketch(col("customer_id")).alias("buyers"),
        )
    )
    return sketches.cube("month_end", "region").agg(
        F.sum("orders").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("customer_estimate"),
    )
