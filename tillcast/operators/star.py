"""Sales star schema: order lines joined to their product, order and region.

The product and order tables grow over time, so they are broadcast only while their files are small.
Larger tables use a shuffle join, with hot keys (best-selling products, very large orders) salted
across tasks. Pass the stored table's ``hot_keys`` so that skew detection scans only its key
columns. All joins are inner joins, and the lookup tables have one row per join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tillcast.business import NO_PROMO
from tillcast.functions.amounts import cost_amount, net_amount
from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import MONEY_TOTAL
from tillcast.skew import HotKeys, join_lookup


def product_categories(products: DataFrame) -> DataFrame:
    """Return the id and category of each product with a non-null category."""
    return products.filter(all_not_null("category")).select("product_id", "category")


def orders_with_geography(orders: DataFrame, geography: DataFrame) -> DataFrame:
    """Inner join orders to their location and region on zip code."""
    return join_lookup(orders, geography, "zip")


def items_with_products(
    items: DataFrame, products: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Inner join order lines to the product catalogue."""
    return join_lookup(items, products, "product_id", hot_keys=hot_keys)


def items_with_dates(
    items: DataFrame, orders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add ``order_date`` to order lines, dropping those whose order is missing or has no date."""
    order_dates = orders.filter(all_not_null("order_date")).select(
        "order_id", "order_date"
    )
    return join_lookup(items, order_dates, "order_id", hot_keys=hot_keys)


def shipments_with_orders(
    shipments: DataFrame, orders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Inner join shipments to their orders."""
    return join_lookup(shipments, orders, "order_id", hot_keys=hot_keys)


def sales_master(
    items: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    geography: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per order line with its date, region, category, net sales and cost.

    All order statuses are included, and returns are not deducted.
    """
    orders_with_region = orders_with_geography(
        orders.select("order_id", "order_date", "customer_id", "zip"),
        geography.select("zip", "region"),
    )
    product_costs = products.select("product_id", "category", "cogs")
    hot_keys = hot_keys or HotKeys(items, ["order_id", "product_id"])
    # Join orders first to avoid shuffling lines that are already partitioned by order_id.
    order_lines = hot_keys.join(items, orders_with_region, ["order_id"])
    return hot_keys.join(order_lines, product_costs, ["product_id"]).select(
        "order_id",
        "product_id",
        "order_date",
        "customer_id",
        "region",
        "category",
        "quantity",
        "unit_price",
        "discount_amount",
        coalesce("promo_id", lit(NO_PROMO)).alias("promo_id"),
        net_amount().cast(MONEY_TOTAL).alias("sales_amount"),
        cost_amount().cast(MONEY_TOTAL).alias("cost_amount"),
    )
