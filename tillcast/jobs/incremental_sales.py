"""Monthly sales by region, updated incrementally from each load of orders.

Each order arrives in exactly one load, with all its lines. Every stored aggregate can therefore be
updated from the new load alone, and a late-arriving order updates its month without rescanning it.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, last_day, lit
from pyspark.sql.types import StructType

from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import Period
from tillcast.operators import sales, star
from tillcast.skew import HotKeys, join_lookup
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path, staged
from tillcast.sources.stored import MergedTable, StoredTable

log = logging.getLogger(__name__)

_SCHEMA = """month_end date, region string, order_count bigint, net_sales decimal(38,2),
    load_count int, last_loaded_at timestamp_ntz"""
_MERGE_AGGREGATIONS = {
    "order_count": F.sum,
    "net_sales": F.sum,
    "load_count": F.sum,
    "last_loaded_at": F.max,
}


def monthly_sales_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the merge target table, creating it if missing. Its metadata lists applied loads."""
    table = MergedTable(spark, child(output_dir, "monthly_sales"))
    table.create_if_missing(StructType.fromDDL(_SCHEMA), "month_end")
    return table


def _aggregate_load(
    orders: DataFrame, items: DataFrame, products: DataFrame, geography: DataFrame
) -> DataFrame:
    hot_keys = HotKeys(items, ["order_id", "product_id"])
    distinct_items = hot_keys.partition_if_even(items, "order_id").distinct()
    order_lines = star.items_with_products(
        distinct_items, products.select("product_id"), hot_keys
    )
    region_lookup = geography.select("zip", "region")
    orders_with_region = star.orders_with_geography(
        orders.dropDuplicates(["order_id"]), region_lookup
    )
    return (
        sales.line_totals(order_lines, "order_id")
        .join(
            orders_with_region.filter(all_not_null("order_date", "region")), "order_id"
        )
        .groupBy(last_day("order_date").alias("month_end"), "region")
        .agg(
            count("*").alias("order_count"),
            F.sum("net_sales").alias("net_sales"),
            lit(1).alias("load_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def apply_load(
    table: MergedTable,
    load_id: str,
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    geography: DataFrame,
) -> bool:
    """Merge a load's raw orders and lines into the table. Return False if already applied.

    The totals and the load ID are committed atomically, so a load that is replayed, or retried
    after an interruption, is counted exactly once.
    """
    applied_loads = table.notes().get("loads", [])
    if load_id in applied_loads:
        log.info("Load %s was applied before", load_id)
        return False
    totals = _aggregate_load(orders, items, products, geography)
    table.accumulate(
        totals,
        ["month_end", "region"],
        _MERGE_AGGREGATIONS,
        {"loads": [*applied_loads, load_id]},
    )
    log.info("Applied load %s", load_id)
    return True


def merge_load(
    spark: SparkSession, data_dir: str, load_dir: str, load_id: str, output_dir: str
) -> DataFrame:
    """Merge the orders and lines in ``load_dir``, using products and zip codes from ``data_dir``."""
    load_catalog = Catalog(spark, load_dir)
    catalog = Catalog(spark, data_dir)
    table = monthly_sales_table(spark, output_dir)
    dimensions = catalog.raw("products"), catalog.raw("zip_areas")
    apply_load(
        table,
        load_id,
        load_catalog.raw("shop_orders"),
        load_catalog.raw("order_items"),
        *dimensions
    )
    return table.read()


def backfill_by_year(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Backfill the full history, oldest first, with one load per ``loaded_at`` year.

    Orders and lines are first partitioned by load so that each load reads only its own rows. Lines
    are not deduplicated until their load is applied. Product IDs are staged once for all loads.
    """
    catalog = Catalog(spark, data_dir)
    table = monthly_sales_table(spark, output_dir)
    dimensions = staged(catalog.raw("products").select("product_id")), catalog.raw(
        "zip_areas"
    )
    staging_dir = new_scratch_path(spark, "loads")
    orders_table, lines_table = (
        StoredTable(spark, child(staging_dir, name)) for name in ("orders", "lines")
    )
    order_columns = ("order_id", "order_date", "zip", "loaded_at")
    orders_table.replace(
        catalog.distinct("shop_orders").select(*order_columns), "loaded_at"
    )
    load_times = orders_table.read().select("order_id", "loaded_at")
    items = catalog.raw("order_items")
    hot_keys = catalog.hot_keys("order_items")
    lines_table.replace(
        join_lookup(items, load_times, "order_id", hot_keys=hot_keys), "loaded_at"
    )
    for year in orders_table.years():
        period = Period.of_year(year)
        apply_load(
            table,
            str(year),
            orders_table.read(period),
            lines_table.read(period),
            *dimensions
        )
    return table.read()


def monthly_sales_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history incrementally and return order counts and net sales by month and region."""
    return backfill_by_year(spark, data_dir, new_scratch_path(spark, "monthly-sales"))
