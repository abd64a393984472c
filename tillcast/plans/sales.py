"""Sales reports from order lines: totals by month, region and category, and revenue drivers."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.business import REGIONS
from tillcast.operators import delivery, reshape, rules, sales, star
from tillcast.operators.cleaning import parse_dates
from tillcast.sources.catalog import Catalog


def load_sales_master(catalog: Catalog) -> DataFrame:
    """Build the sales master from the deduplicated source tables."""
    dimensions = map(catalog.distinct, ("products", "shop_orders", "zip_areas"))
    hot_keys = catalog.hot_keys("order_items")
    items = hot_keys.partition_if_even(
        catalog.raw("order_items"), "order_id"
    ).distinct()
    return star.sales_master(items, *dimensions, hot_keys)


def monthly_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net sales per region, zero-filling months without sales."""
    return sales.monthly_sales(load_sales_master(Catalog(spark, data_dir)), "region")


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net sales per product category, zero-filling months without sales."""
    return sales.monthly_sales(load_sales_master(Catalog(spark, data_dir)), "category")


def daily_sales_region_pivot(
    spark: SparkSession, data_dir: str, regions: tuple[str, ...] = REGIONS
) -> DataFrame:
    """Pivot daily net sales to one column per region, using lowercase region names."""
    daily = sales.daily_by_dimension(
        load_sales_master(Catalog(spark, data_dir)), "region"
    )
    pivoted = reshape.pivot_dimension(
        daily, "order_date", "region", "net_sales", regions
    )
    return pivoted.toDF("order_date", *[region.lower() for region in regions])


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales and their monthly variability by region, by category, by both and overall."""
    return sales.hierarchy_rollup(
        load_sales_master(Catalog(spark, data_dir)), ["region", "category"]
    )


def region_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly sales between regions; highly correlated regions can share a plan."""
    return sales.region_sales_correlation(load_sales_master(Catalog(spark, data_dir)))


def regional_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipments, fees and delivery times per region and month to identify capacity gaps."""
    catalog = Catalog(spark, data_dir)
    orders = star.orders_with_geography(
        *map(catalog.distinct, ("shop_orders", "zip_areas"))
    )
    shipments = parse_dates(
        catalog.clustered("shipments"), rules.SHIPMENT_DATES, strict=False
    )
    enriched = star.shipments_with_orders(
        shipments, orders, catalog.hot_keys("shipments")
    )
    return delivery.delivery_performance(enriched, ["region"])


def monthly_order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, units, average order value and discount rate per month."""
    catalog = Catalog(spark, data_dir)
    items, orders = catalog.lines_and_orders()
    return sales.order_kpis(items, orders)


def revenue_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose year-over-year revenue change into orders, basket size, mix, price and discount."""
    catalog = Catalog(spark, data_dir)
    items, orders = catalog.lines_and_orders()
    products = catalog.distinct("products")
    return sales.revenue_drivers(
        items, orders, products, catalog.hot_keys("order_items")
    )
