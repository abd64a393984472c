"""Product profitability and returns reports, computed on deduplicated tables."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import products
from tillcast.sources.catalog import Catalog


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, gross profit, margin and rankings for each category."""
    read_table = Catalog(spark, data_dir).distinct
    return products.category_performance(
        read_table("order_items"), read_table("products")
    )


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, gross profit and margin per product, ranked within its category."""
    read_table = Catalog(spark, data_dir).distinct
    return products.product_performance(
        read_table("order_items"), read_table("products")
    )


def product_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report return rate, refunds and revenue to identify frequently returned top sellers."""
    read_table = Catalog(spark, data_dir).distinct
    return products.return_rate(
        read_table("order_items"), read_table("order_returns"), read_table("products")
    )


def category_return_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return rate, refunds, revenue net of refunds and mean rating per category."""
    table_names = ("order_items", "order_returns", "product_reviews", "products")
    return products.return_cost(
        *map(Catalog(spark, data_dir).distinct, table_names), by="category"
    )


def return_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down return reasons by category and by size."""
    read_table = Catalog(spark, data_dir).distinct
    return products.return_reasons(
        read_table("order_returns"), read_table("products"), ["category", "size"]
    )


def rating_vs_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean rating with return rate for each rated product."""
    read_table = Catalog(spark, data_dir).distinct
    return products.rating_vs_returns(
        read_table("product_reviews"),
        read_table("order_items"),
        read_table("order_returns"),
    )
