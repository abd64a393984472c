"""Streaming validation of shipment date rules across the order and shipment streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, last_day, lit
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.rules import SHIPMENT_RULES, join_shipment_dates
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path
from tillcast.streaming.replay import replay
from tillcast.streaming.runtime import (
    History,
    StreamOptions,
    first_arrivals,
    start_sum_stream_with_history,
    output_table,
    read_inbox,
)


def _monthly_counts(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Count shipments and violations by order month, for matches where either side is new."""
    is_order = col("is_order")

    def join_orders(shipment_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
        shipments = shipment_rows.filter(~is_order).drop("order_date")
        return join_shipment_dates(shipments, order_rows.filter(is_order))

    matched = join_orders(new, earlier.unionByName(new)).unionByName(
        join_orders(earlier, new)
    )
    return matched.groupBy(last_day("order_date").alias("month_end")).agg(
        count("*").alias("checked"),
        *[count_if(rule.is_broken()).alias(rule.name) for rule in SHIPMENT_RULES],
    )


def start_shipment_rule_monitor(
    spark: SparkSession,
    shipment_inbox: str,
    order_inbox: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
    orders_per_range: int = 1_000_000,
) -> StreamingQuery:
    """Start a stream that counts checked shipments and rule violations per order month.

    Either side may arrive first. New rows are joined to the other side's history as a batch query,
    so the shipments of a skewed order can be spread across tasks. The history is partitioned into
    ranges of ``orders_per_range`` IDs, and each micro-batch reads only the ranges it has rows in.
    """
    shipments = first_arrivals(read_inbox(spark, shipment_inbox, "shipments", options))
    orders = read_inbox(spark, order_inbox, "shop_orders", options).select(
        "order_id", "order_date"
    )
    events = shipments.withColumn("is_order", lit(False)).unionByName(
        first_arrivals(orders, ["order_id"]).withColumn("is_order", lit(True)),
        allowMissingColumns=True,
    )
    history = History(
        child(output_dir, "history"), "order_id", "is_order", orders_per_range
    )
    return start_sum_stream_with_history(
        events,
        _monthly_counts,
        history,
        ["month_end"],
        "month_end",
        output_dir,
        options,
    )


def stream_shipment_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay shipments and orders and return shipment and violation counts per order month."""
    scratch_dir = new_scratch_path(spark, "shipment-rules")
    tables = ("shipments", "shop_orders")
    options = replay(Catalog(spark, data_dir), tables, scratch_dir)
    inboxes = [child(scratch_dir, table) for table in tables]
    start_shipment_rule_monitor(
        spark, *inboxes, scratch_dir, options
    ).awaitTermination()
    return output_table(spark, scratch_dir).read()
