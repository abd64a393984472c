"""Streaming aggregation of order lines into daily net sales by region and category."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.columns import all_not_null
from tillcast.operators import sales
from tillcast.operators.joins import filter_by_keys
from tillcast.skew import HotKeys, join_lookup
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path, materialize
from tillcast.streaming.replay import replay
from tillcast.streaming.runtime import (
    StreamOptions,
    first_arrivals,
    start_sum_stream,
    output_table,
    read_inbox,
)

_KEYS = ("order_date", "region", "category")
_JOIN_KEYS = ("order_id", "product_id")


def _with_lookups(catalog: Catalog, lines: DataFrame, how: str) -> DataFrame:
    """Join materialized lines to orders and products, deduplicating only the referenced orders."""
    products = catalog.distinct("products").select("product_id", "category")
    orders = catalog.raw("shop_orders").select("order_id", "order_date", "zip")
    orders = filter_by_keys(orders, lines, "order_id").distinct()
    hot_keys = HotKeys(lines, _JOIN_KEYS)
    for key, lookup in zip(_JOIN_KEYS, (orders, products), strict=True):
        lines = hot_keys.join(
            lines, lookup.withColumn(f"has_{key}", lit(True)), [key], how
        )
    return lines


def _matched_lines(data_dir: str, lines: DataFrame) -> DataFrame:
    return _with_lookups(Catalog(lines.sparkSession, data_dir), lines, "inner")


def _totals_and_unmatched_lines(
    data_dir: str, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return totals for lines with a matching order and product, plus the unmatched lines."""
    catalog = Catalog(lines.sparkSession, data_dir)
    joined = materialize(_with_lookups(catalog, lines, "left"))
    with_region = join_lookup(
        joined, catalog.raw("zip_areas").select("zip", "region"), "zip"
    )
    totals = sales.line_totals(with_region.filter(all_not_null(*_KEYS)), *_KEYS)
    unmatched = joined.filter(~all_not_null("has_product_id", "has_order_id")).select(
        lines.columns
    )
    return totals.select(*_KEYS, "line_count", "units", "net_sales"), unmatched


def start_daily_sales(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that upserts daily totals, attributing late lines to their order date.

    Each micro-batch reads the current orders, products and zip codes from ``data_dir``. A line that
    arrives before its order or product stays pending until the first batch in which both exist.
    Lines with a null order or product ID can never match and are dropped.
    """
    aggregate = partial(_totals_and_unmatched_lines, data_dir)
    filter_ready = partial(_matched_lines, data_dir)
    incoming = read_inbox(spark, inbox, "order_items", options).filter(
        all_not_null(*_JOIN_KEYS)
    )
    lines = first_arrivals(sales.filter_lines_with_net_amount(incoming))
    return start_sum_stream(
        lines, aggregate, filter_ready, _KEYS, "order_date", output_dir, options
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all lines and return line count, units and net sales by day, region and category."""
    scratch_dir = new_scratch_path(spark, "daily-sales")
    options = replay(Catalog(spark, data_dir), ["order_items"], scratch_dir)
    inbox = child(scratch_dir, "order_items")
    start_daily_sales(spark, inbox, data_dir, scratch_dir, options).awaitTermination()
    return output_table(spark, scratch_dir).read()
