"""Reports on stock levels, stockouts and censored demand. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.business import BASE_YEAR
from tillcast.functions.dates import Period
from tillcast.models.censored_demand import fit_censored_demand
from tillcast.models.stockout_days import impute_stockout_days
from tillcast.operators import inventory
from tillcast.operators.allocation import allocate_stock
from tillcast.operators.asof import stock_at_order
from tillcast.operators.stock_age import match_fifo
from tillcast.plans.sales import load_sales_master
from tillcast.operators.stockout_spells import (
    add_adjacent_sales,
    merge_stockout_periods,
)
from tillcast.sources.catalog import Catalog


def load_inventory_and_products(catalog: Catalog) -> tuple[DataFrame, DataFrame]:
    """Load deduplicated inventory and products, with inventory clustered for joins by product."""
    return catalog.clustered("inventory"), catalog.distinct("products")


def stockout_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockout days and the share of products affected, per month and category."""
    return inventory.stockout_trend(
        *load_inventory_and_products(Catalog(spark, data_dir))
    )


def inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs measuring how well stock matches demand, per month and category."""
    return inventory.inventory_kpis(
        *load_inventory_and_products(Catalog(spark, data_dir))
    )


def inventory_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by sales velocity and stock level; slow-moving overstock ties up capital."""
    return inventory.inventory_matrix(Catalog(spark, data_dir).clustered("inventory"))


def stockout_adjusted_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's monthly demand adjusted for stockouts, and the lost revenue."""
    return inventory.stockout_adjust(
        *load_inventory_and_products(Catalog(spark, data_dir))
    )


def stockout_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's order revenue in months with and without a stockout."""
    catalog = Catalog(spark, data_dir)
    items, orders = catalog.lines_and_orders()
    stock = catalog.distinct("inventory")
    return inventory.stockout_sales_impact(
        stock, items, orders, catalog.hot_keys("order_items")
    )


def censored_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit monthly demand from product levels and category seasonality, including stockout months."""
    return fit_censored_demand(*load_inventory_and_products(Catalog(spark, data_dir)))


def daily_stockout_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily ordered units, with demand imputed for stockout days."""
    catalog = Catalog(spark, data_dir)
    periods = catalog.raw_or_empty("stockout_periods")
    items, orders = catalog.lines_and_orders()
    stock = catalog.clustered("inventory")
    hot_keys = catalog.hot_keys("order_items")
    return impute_stockout_days(stock, periods, items, orders, hot_keys)


def regional_stock_allocation(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Allocate each product's year-end stock to regions and compare it with next month's demand."""
    catalog = Catalog(spark, data_dir)
    return allocate_stock(
        *load_inventory_and_products(catalog),
        load_sales_master(catalog),
        Period.of_year(year)
    )


def order_line_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the latest prior inventory snapshot, to find sales on low stock."""
    catalog = Catalog(spark, data_dir)
    items, orders = catalog.lines_and_orders()
    stock = catalog.distinct("inventory")
    hot_keys = catalog.hot_keys("order_items")
    return stock_at_order(items, orders, stock, hot_keys)


def stockout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged stockout period and the days from its end to the product's next sale."""
    catalog = Catalog(spark, data_dir)
    stockouts = merge_stockout_periods(catalog.distinct("stockout_periods"))
    items = catalog.raw("order_items")
    orders = catalog.distinct("shop_orders")
    return add_adjacent_sales(stockouts, items, orders, catalog.hot_keys("order_items"))


def stock_age_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FIFO inventory age of each product's sold and unsold units."""
    return match_fifo(Catalog(spark, data_dir).clustered("inventory"))
