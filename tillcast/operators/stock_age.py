"""Inventory aging by first-in, first-out (FIFO) matching of sales to receipts.

Each product's units are numbered in order of receipt, so each month's receipts and sales map to
ranges of cumulative units. Splitting at every range boundary gives segments with a single receipt
month and sale month, so non-overlapping receipts and sales are never paired. All steps are window
functions partitioned by product and share a single shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    lag,
    lead,
    lit,
    when,
    zeroifnull,
)

from tillcast.functions.columns import all_not_null
from tillcast.operators.reshape import stack_rows

_MONTH_COLUMNS = ("received_month", "sold_month")


def _non_negative_units(col_name: str) -> Column:
    return greatest(col(col_name), lit(0)).cast("decimal(20,0)")


def _cumulative_unit_ranges(inventory: DataFrame) -> DataFrame:
    """Return the range size (``units``) and end (``last``) per product, month and ``kind``."""
    month_window = Window.partitionBy("product_id").orderBy("month_end")
    received = _non_negative_units("units_received")
    sold = _non_negative_units("units_sold")
    # Sales without stock are not backordered, so their total is the running maximum shortfall.
    cumulative_lost = greatest(
        F.max(col("all_sold") - col("all_received")).over(month_window), lit(0)
    )
    unmatched = col("lost") - zeroifnull(lag("lost").over(month_window))
    cumulative_matched = col("all_sold") - col("lost")
    ranges_by_kind = {
        "received_month": {"units": received, "last": col("all_received")},
        "sold_month": {"units": sold - col("unmatched"), "last": cumulative_matched},
        # Unmatched sales get distinct negative positions, outside every receipt range.
        "unmatched": {"units": col("unmatched"), "last": -col("lost")},
    }
    window_columns = {
        "all_received": F.sum(received).over(month_window),
        "all_sold": F.sum(sold).over(month_window),
        "final_month": F.max("month_end").over(Window.partitionBy("product_id")),
    }
    return (
        inventory.withColumns(window_columns)
        .withColumn("lost", cumulative_lost)
        .withColumn("unmatched", unmatched)
        .select(
            "product_id", "month_end", "final_month", stack_rows("kind", ranges_by_kind)
        )
        .filter(col("units") > 0)
    )


def match_fifo(inventory: DataFrame) -> DataFrame:
    """Return each product's ``units`` and their age by ``received_month`` and ``sold_month``.

    Opening stock is zero, and a month's receipts are applied before its sales. Null and negative
    quantities are treated as 0. ``status`` is ``sold``, ``unsold`` for stock remaining in the
    product's last month, or ``unmatched`` for sales without available stock, which are never
    matched to later receipts. Sold and unsold units therefore sum to total receipts, and sold and
    unmatched units to total sales.
    """
    kind, range_end = col("kind"), col("last")
    is_receipt = kind == "received_month"
    is_unmatched = kind == "unmatched"
    # Ranges with the same end are peers in the window frame; only the last gets a non-empty segment.
    desc_window = Window.partitionBy("product_id").orderBy(desc("last"))

    def find_covering_month(condition: Column) -> Column:
        return F.min(when(condition, col("month_end"))).over(desc_window)

    segment_units = range_end - greatest(lead("last").over(desc_window), lit(0))
    sold_month = find_covering_month(kind == "sold_month")
    segments = _cumulative_unit_ranges(inventory).select(
        "product_id",
        "final_month",
        when(~is_unmatched, find_covering_month(is_receipt)).alias("received_month"),
        when(is_unmatched, col("month_end")).otherwise(sold_month).alias("sold_month"),
        when(is_unmatched, col("units"))
        .otherwise(segment_units)
        .cast("long")
        .alias("units"),
    )
    status = when(all_not_null(*_MONTH_COLUMNS), "sold").when(
        all_not_null("sold_month"), "unmatched"
    )
    age_days = datediff(coalesce("sold_month", "final_month"), "received_month").alias(
        "age_days"
    )
    return segments.filter(col("units") > 0).select(
        "product_id",
        *_MONTH_COLUMNS,
        status.otherwise("unsold").alias("status"),
        "units",
        age_days
    )
