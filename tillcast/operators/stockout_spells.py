"""Merge stockout reports into contiguous periods and measure the time until sales resume."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit, nullif

from tillcast.operators.asof import asof_join
from tillcast.skew import HotKeys, join_lookup
from tillcast.sources.scratch import staged


def merge_stockout_periods(periods: DataFrame) -> DataFrame:
    """Merge each product's overlapping or adjacent periods, counting the inputs in ``reports``.

    A merged period has a null ``end_date`` if any of its inputs is open-ended. Rows with a null
    start date, or that end before they start, are ignored.
    """
    open_end = lit(date.max)
    effective_end = coalesce("end_date", open_end)
    # Pre-aggregate to at most one row per product and day, regardless of the number of reports.
    periods_by_start = (
        periods.filter(col("start_date") <= effective_end)
        .groupBy("product_id", "start_date")
        .agg(F.max(effective_end).alias("until"), count("*").alias("reports"))
    )
    date_window = Window.partitionBy("product_id").orderBy("start_date")
    previous_max_end = F.max("until").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods_by_start.withColumn(
            "after_gap", datediff("start_date", previous_max_end) > 1
        )
        .withColumn("spell", count_if("after_gap").over(date_window))
        .groupBy("product_id", "spell")
        .agg(
            F.min("start_date").alias("start_date"),
            nullif(F.max("until"), open_end).alias("end_date"),
            F.sum("reports").alias("reports"),
        )
        .drop("spell")
    )


def add_adjacent_sales(
    stockouts: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the product's ``last_sale`` before each stockout period and its ``next_sale`` after it.

    A sale is an order line with a positive quantity, regardless of order status. ``days_to_resume``
    is 1 if the product sold on the first day back in stock, and null if it hasn't sold since.
    """
    order_dates = orders.select("order_id", "order_date")
    order_lines = join_lookup(
        items.filter(col("quantity") > 0), order_dates, "order_id", hot_keys=hot_keys
    )
    sale_dates = staged(order_lines.select("product_id", "order_date").distinct())
    join_keys = ["product_id"]
    last_sales, next_sales = (
        sale_dates.toDF(*join_keys, name) for name in ("last_sale", "next_sale")
    )
    with_last_sale = asof_join(
        stockouts, "start_date", last_sales, "last_sale", join_keys, strict=True
    )
    with_next_sale = asof_join(
        with_last_sale,
        "end_date",
        next_sales,
        "next_sale",
        join_keys,
        strict=True,
        forward=True,
    )
    return with_next_sale.withColumn(
        "days_to_resume", datediff("next_sale", "end_date")
    )
