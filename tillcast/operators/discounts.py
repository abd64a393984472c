"""Discount effectiveness: volume, margin and returns by campaign and by discount depth."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tillcast.business import NO_PROMO
from tillcast.functions.amounts import gross_amount
from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import safe_divide
from tillcast.operators.cleaning import fill_defaults
from tillcast.operators.products import return_totals, with_profit
from tillcast.operators.sales import line_totals, filter_positive_lines
from tillcast.skew import HotKeys, join_lookup

# Inclusive upper bounds of the discount rate bands; a final band holds all higher rates.
DEPTH_EDGES = ("0", "0.1", "0.2", "0.3", "0.5")


def _totals_with_returns(
    items: DataFrame, returns: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """Aggregate line totals by product and promo code, with prorated returned units.

    A return identifies an order and a product but not a line, so it is prorated by quantity across
    the matching lines. Only lines with returns keep ``order_id`` in the grouping key; all others
    are pre-aggregated to one row per product and promo code before the shuffle.
    """
    join_keys = ["order_id", "product_id"]
    sold = items.filter(col("quantity") > 0)
    returned = return_totals(returns, *join_keys)
    joined = join_lookup(sold, returned, *join_keys, how="left", hot_keys=hot_keys)
    lines = fill_defaults(joined, {"promo_id": NO_PROMO})
    returned_order_id = when(all_not_null("returned_units"), col("order_id")).alias(
        "order_id"
    )
    totals = line_totals(
        lines, "product_id", "promo_id", "returned_units", returned_order_id
    )
    share = safe_divide("units", F.sum("units").over(Window.partitionBy(*join_keys)))
    return totals.withColumn("returned_units", zeroifnull("returned_units") * share)


def promo_comparison(
    items: DataFrame,
    products: DataFrame,
    returns: DataFrame,
    by: Sequence[Column | str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute units, revenue, discount rate, margin and return rate, grouped by ``promo_id``,
    ``category`` or expressions derived from them.
    """
    return (
        with_profit(_totals_with_returns(items, returns, hot_keys), products)
        .groupBy(*by)
        .agg(
            F.sum("units").alias("units"),
            F.sum("net_sales").alias("revenue"),
            F.sum("discounts").alias("discounts"),
            safe_divide(F.sum("discounts"), F.sum("gross_sales")).alias(
                "discount_rate"
            ),
            safe_divide(F.sum("gross_profit"), F.sum("net_sales")).alias(
                "gross_margin"
            ),
            safe_divide(F.sum("returned_units"), F.sum("units")).alias("return_rate"),
        )
    )


def discount_vs_margin(
    items: DataFrame, products: DataFrame, edges: Sequence[str] = DEPTH_EDGES
) -> DataFrame:
    """Compute revenue and margin per ``band``, the number of edges below a line's discount rate."""
    discount = col("discount_amount")
    band = sum(
        (discount > gross_amount() * lit(Decimal(edge))).cast("int") for edge in edges
    )
    return (
        with_profit(
            line_totals(filter_positive_lines(items), "product_id", band.alias("band")),
            products,
        )
        .groupBy("band")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
            F.sum("net_sales").alias("revenue"),
            F.sum("gross_profit").alias("gross_profit"),
        )
        .withColumn("gross_margin", safe_divide("gross_profit", "revenue"))
    )
