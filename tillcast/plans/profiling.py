"""Data profiling reports. Duplicate rows are included unless a report states otherwise."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.concurrency import map_concurrently
from tillcast.operators import cleaning, discovery, joins, profiling, quantiles
from tillcast.operators.reshape import labelled_union, union_all
from tillcast.sources.catalog import Catalog
from tillcast.sources.schemas import BUSINESS_TABLES, TABLES

LARGE_TABLES = (
    "order_items",
    "shop_orders",
    "shipments",
    "product_reviews",
    "inventory",
    "daily_ledger",
)

# (child table, join key, parent table) for each relationship used in the analyses.
FOREIGN_KEYS = (
    ("order_items", "order_id", "shop_orders"),
    ("shipments", "order_id", "shop_orders"),
    ("order_returns", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("inventory", "product_id", "products"),
    ("shop_orders", "zip", "zip_areas"),
    ("shop_orders", "customer_id", "shop_customers"),
)


def table_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's null count, distinct count and role (time, number, category, text)."""
    tables = Catalog(spark, data_dir).raw_tables()
    return profiling.schema_report(profiling.classify_columns(tables))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that contain nulls, with their null rates."""
    return profiling.missing_report(Catalog(spark, data_dir).raw_tables())


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate row counts and the size of the largest duplicate group per table."""
    return profiling.duplicate_report(Catalog(spark, data_dir).raw_tables())


def table_grain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each table has one row per declared key; joins at the wrong grain inflate sums."""
    catalog = Catalog(spark, data_dir)
    tables = map_concurrently(
        spark, partial(catalog.clustered, keep_copies=True), BUSINESS_TABLES
    )
    return profiling.grain_report(tables, {name: TABLES[name].key for name in tables})


def _load_raw_tables(catalog: Catalog) -> dict[str, DataFrame]:
    return catalog.raw_tables() | {
        "stockout_periods": catalog.raw_or_empty("stockout_periods")
    }


def discovered_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each table's candidate keys (minimal unique column sets) from the data."""
    return discovery.discover_keys(_load_raw_tables(Catalog(spark, data_dir)))


def discovered_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign keys and count their orphaned values."""
    return discovery.discover_foreign_keys(_load_raw_tables(Catalog(spark, data_dir)))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts in a single scan of each large table."""
    tables = Catalog(spark, data_dir).raw_tables(LARGE_TABLES)
    return profiling.report_per_table(tables, profiling.approximate_profile)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for prices, costs, quantities and discounts."""
    catalog = Catalog(spark, data_dir)
    columns = {
        "products": ["price", "cogs"],
        "order_items": ["quantity", "unit_price", "discount_amount"],
    }
    summaries = map_concurrently(
        spark,
        lambda table: quantiles.describe_numeric(catalog.raw(table), columns[table]),
        columns,
    )
    return labelled_union(summaries, "table_name")


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each line quantity, promo code and campaign channel."""
    catalog = Catalog(spark, data_dir)
    items = catalog.raw("order_items")
    promotions = catalog.raw("promotions")
    sources = {"quantity": items, "promo_id": items, "promo_channel": promotions}
    return profiling.value_counts(sources)


def distinct_values_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct regions, categories, campaign names and promo codes in first-seen order."""
    catalog = Catalog(spark, data_dir)
    sources = {
        "region": catalog.raw("zip_areas"),
        "category": catalog.raw("products"),
        "promo_name": cleaning.drop_empty_rows(catalog.raw("promotions")),
        "promo_id": catalog.raw("order_items"),
    }
    values = map_concurrently(
        spark, lambda name: profiling.distinct_values(sources[name], name), sources
    )
    return labelled_union(values, "column_name")


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that an inner join on each foreign key would drop or duplicate."""
    catalog = Catalog(spark, data_dir)
    return union_all(
        joins.join_coverage(catalog.raw(child), catalog.raw(parent), key).select(
            lit(child).alias("child_table"),
            lit(key).alias("key_column"),
            lit(parent).alias("parent_table"),
            "*",
        )
        for child, key, parent in FOREIGN_KEYS
    )


def order_geography_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row and column counts that joining all orders to zip areas would produce."""
    catalog = Catalog(spark, data_dir)
    return joins.join_cardinality(
        catalog.raw("shop_orders"), catalog.raw("zip_areas"), "zip"
    )
