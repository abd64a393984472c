"""Exactly-once ingestion of orders, recording each order's export delay in days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.schemas import TABLES
from tillcast.sources.scratch import new_scratch_path
from tillcast.streaming.replay import replay
from tillcast.streaming.runtime import StreamOptions, first_arrivals, read_inbox, start

_SCHEMA = StructType(
    [*TABLES["shop_orders"].schema, StructField("delay_days", IntegerType())]
)


def start_order_intake(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that appends deduplicated orders to Spark's exactly-once Parquet sink."""
    orders = first_arrivals(
        read_inbox(spark, inbox, "shop_orders", options), ["order_id"]
    )
    delay = datediff(col("loaded_at").cast("date"), "order_date")
    with_delay = orders.withColumn("delay_days", delay)
    writer = with_delay.writeStream.format("parquet").option(
        "path", child(output_dir, "table")
    )
    return start(spark, writer, output_dir, options)


def read_stored_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the orders ingested so far."""
    return spark.read.schema(_SCHEMA).parquet(child(output_dir, "table"))


def stream_order_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all order exports and return the deduplicated orders with their export delay."""
    scratch_dir = new_scratch_path(spark, "order-intake")
    options = replay(Catalog(spark, data_dir), ["shop_orders"], scratch_dir)
    start_order_intake(
        spark, child(scratch_dir, "shop_orders"), scratch_dir, options
    ).awaitTermination()
    return read_stored_orders(spark, scratch_dir)
