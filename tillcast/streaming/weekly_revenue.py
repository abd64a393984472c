"""Streaming aggregation of the daily ledger into weekly revenue and cost per store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from tillcast.business import LEDGER_MEASURES
from tillcast.functions.dates import week_end
from tillcast.functions.numbers import money_total
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path
from tillcast.streaming.replay import replay
from tillcast.streaming.runtime import (
    StreamOptions,
    first_arrivals,
    start_upsert_stream,
    output_table,
    read_inbox,
)


def start_weekly_revenue(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that upserts Monday-to-Sunday totals, accepting arbitrarily late data."""
    weekly_totals = (
        read_inbox(spark, inbox, "daily_ledger", options)
        .transform(first_arrivals, ["store_id", "sale_date"])
        .groupBy("store_id", week_end("sale_date").alias("week_end"))
        .agg(
            count("*").alias("day_count"),
            *[money_total(measure).alias(measure) for measure in LEDGER_MEASURES],
        )
    )
    return start_upsert_stream(
        weekly_totals, ["store_id", "week_end"], "week_end", output_dir, options
    )


def stream_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full ledger and return the day count, revenue and cost per store and week."""
    scratch_dir = new_scratch_path(spark, "weekly-revenue")
    options = replay(Catalog(spark, data_dir), ["daily_ledger"], scratch_dir)
    start_weekly_revenue(
        spark, child(scratch_dir, "daily_ledger"), scratch_dir, options
    ).awaitTermination()
    return output_table(spark, scratch_dir).read()
