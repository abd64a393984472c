"""Allocation of each product's stock across regions, in whole units."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, row_number, when

from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import Period
from tillcast.functions.numbers import safe_divide
from tillcast.operators.cleaning import filter_range
from tillcast.operators.inventory import open_days, filter_valid_months, with_category
from tillcast.skew import HotKeys
from tillcast.sources.scratch import staged

COVER_DAYS = 31


def largest_remainder(units: str, weight: str, group: str, tiebreak: str) -> Column:
    """Allocate each group's ``units`` by weight, as integers that sum exactly to the total.

    Quotas are rounded down, then the leftover units go to the largest remainders, one unit each.
    """
    window = Window.partitionBy(group)
    total_weight = F.sum(weight).over(window)
    numerator = col(units).cast("decimal(19,0)") * col(weight).cast("decimal(18,0)")
    base_units = call_function("div", numerator, total_weight)
    rank = row_number().over(
        window.orderBy((numerator % total_weight).desc(), tiebreak)
    )
    return base_units + (rank <= col(units) - F.sum(base_units).over(window)).cast(
        "long"
    )


def allocate_stock(
    inventory: DataFrame, products: DataFrame, master: DataFrame, period: Period
) -> DataFrame:
    """Allocate the closing stock of ``period`` to regions, weighted by units ordered per category.

    ``expected_units`` is the region's share of monthly demand, based on the product's sales rate
    on in-stock days. ``cover`` below 1 means that the allocated units won't meet that demand.
    """
    months = filter_range(
        filter_valid_months(inventory), "month_end", period.first, period.last
    )
    closing_stock = F.max(when(col("month_end") == period.last, col("stock_on_hand")))
    daily_sales_rate = safe_divide(F.sum("units_sold"), F.sum(open_days()))
    product_stock = (
        months.filter(col("stock_on_hand") >= 0)
        .groupBy("product_id")
        .agg(closing_stock.alias("stock"), daily_sales_rate.alias("rate"))
        .filter(all_not_null("stock"))
        .transform(with_category, products)
    )
    weights = staged(
        filter_range(master, "order_date", period.first, period.last)
        .filter(all_not_null("category", "region") & (col("quantity") > 0))
        .groupBy("category", "region")
        .agg(F.sum("quantity").alias("weight"))
    )
    share = safe_divide(
        "weight", F.sum("weight").over(Window.partitionBy("product_id"))
    )
    return (
        HotKeys(products, ["category"])
        .join(product_stock, weights, ["category"])
        .select(
            "product_id",
            "region",
            share.alias("share"),
            largest_remainder("stock", "weight", "product_id", "region").alias(
                "allocated_units"
            ),
            (COVER_DAYS * col("rate") * share).alias("expected_units"),
        )
        .withColumn("cover", safe_divide("allocated_units", "expected_units"))
    )
