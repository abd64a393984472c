"""Backfill helpers that replay a stored table, unchanged, as a series of file deliveries."""

import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    percentile_approx,
    unix_date,
    when,
)

from tillcast.session import shuffle_partitions, temporary_settings
from tillcast.sources import filesystem
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.streaming.runtime import StreamOptions

REPLAY_BATCHES = 3

# Allow a concurrent file writer per delivery so tasks can skip the sort before a partitioned write.
_UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": str(REPLAY_BATCHES + 1)}

# Each state partition adds fixed overhead per micro-batch, so small backfills use fewer of them.
ROWS_PER_STATE_PARTITION = 75_000


def deliver(df: DataFrame, inbox: str, num_deliveries: int = REPLAY_BATCHES) -> None:
    """Write rows round-robin to partitions of ``inbox`` so adjacent duplicates are separated."""
    delivery_id = monotonically_increasing_id() % num_deliveries
    df.withColumn("delivery", delivery_id).write.parquet(
        str(inbox), partitionBy="delivery"
    )


def state_partitions_for(df: DataFrame) -> int:
    """Return the number of state partitions for a backfill of ``df``, based on its row count."""
    num_partitions = math.ceil(df.count() / ROWS_PER_STATE_PARTITION)
    return min(max(num_partitions, 1), shuffle_partitions(df.sparkSession))


def replay(catalog: Catalog, tables: Sequence[str], base_dir: str) -> StreamOptions:
    """Write each table to the inbox ``<base_dir>/<table>`` and return options sized to the data."""
    max_files, num_partitions = 1, 1
    for name in tables:
        source = catalog.raw(name)
        inbox = child(base_dir, name)
        deliver(source, inbox)
        delivered = catalog.spark.read.schema(source.schema).parquet(inbox)
        max_files = max(max_files, len(delivered.inputFiles()))
        num_partitions = max(num_partitions, state_partitions_for(delivered))
    files_per_batch = min(
        math.ceil(max_files / REPLAY_BATCHES), StreamOptions.files_per_batch
    )
    return StreamOptions(
        files_per_batch=files_per_batch, state_partitions=num_partitions
    )


def replay_in_time_order(
    catalog: Catalog, date_cols: Mapping[str, Column], base_dir: str
) -> Iterator[bool]:
    """Deliver the next date range of each table to ``<base_dir>/<table>`` on every iteration.

    ``date_cols`` maps each table to its date expression. The ranges split the first table into
    roughly equal parts, and rows with a null date come first. Yields whether this was the last
    delivery.
    """
    spark, (first_table, date_col) = catalog.spark, next(iter(date_cols.items()))
    quantiles = [i / REPLAY_BATCHES for i in range(1, REPLAY_BATCHES)]
    (bounds,) = (
        catalog.raw(first_table)
        .agg(percentile_approx(unix_date(date_col), quantiles))
        .first()
    )
    for name, date_col in date_cols.items():
        exceeds_bound = [
            when(unix_date(date_col) > bound, 1).otherwise(0) for bound in bounds or []
        ]
        df = catalog.raw(name).withColumn("delivery", sum(exceeds_bound, lit(0)))
        with temporary_settings(spark, _UNSORTED_WRITES):
            df.write.parquet(child(base_dir, "outbox", name), partitionBy="delivery")
    for delivery_id in range(REPLAY_BATCHES):
        for name in date_cols:
            outbox = child(base_dir, "outbox", name)
            partitions = [
                entry.name
                for entry in filesystem.find(spark, outbox, f"delivery={delivery_id}")
            ]
            filesystem.move_entries(spark, outbox, child(base_dir, name), partitions)
        yield delivery_id == REPLAY_BATCHES - 1
