"""Shared streaming utilities: file sources, durable state and exactly-once batch processing."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, collect_set, lit, pmod
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.operators.joins import filter_by_keys
from tillcast.session import temporary_settings
from tillcast.sources import filesystem
from tillcast.sources.filesystem import child
from tillcast.sources.schemas import TABLES, empty_frame
from tillcast.sources.scratch import materialize
from tillcast.sources.stored import MergedTable, CommitMetadata

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Pending rows are compacted into one partition once they span this many.
MAX_PENDING_PARTS = 64
# Key ranges are bucketed modulo this value, so sparse keys can't create unbounded partitions.
HISTORY_BUCKETS = 4096

_stream_start_lock = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    ``files_per_batch`` limits the micro-batch size, and thus the load a hot key puts on one task.
    ``state_partitions`` is fixed at the first start and defaults to the session's shuffle
    partitions. With a trigger ``interval`` such as ``"5 minutes"`` the stream keeps running;
    without one it processes the available data and stops.
    """

    files_per_batch: int = 1000
    state_partitions: int | None = None
    interval: str | None = None


def read_inbox(
    spark: SparkSession, inbox: str, table: str, options: StreamOptions
) -> DataFrame:
    """Stream Parquet files recursively from ``inbox`` using the declared schema of ``table``."""
    return (
        spark.readStream.schema(TABLES[table].schema)
        .options(recursiveFileLookup=True, maxFilesPerTrigger=options.files_per_batch)
        # By default Spark skips files modified more than a week before the newest it has seen.
        .option("maxFileAge", "36500d")
        .parquet(str(inbox))
    )


def deduplicate_within_arrow_batches(rows: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch to limit skew from heavily duplicated rows.

    Unlike batch deduplication, streaming deduplication shuffles every duplicate to the task that
    holds its state.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    # Use a nullable schema, or the state schema would depend on which inputs a batch contains.
    return rows.mapInArrow(deduplicate, rows.schema.toNullable())


def first_arrivals(rows: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Deduplicate a stream by ``key`` (all columns by default), keeping the first occurrence."""
    return deduplicate_within_arrow_batches(rows).dropDuplicates(
        list(key or rows.columns)
    )


def output_table(spark: SparkSession, output_dir: str) -> MergedTable:
    """Return the sink table of the stream that writes to ``output_dir``."""
    return MergedTable(spark, child(output_dir, "table"))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a stream, or resume it from the checkpoint in ``output_dir``."""
    settings = dict(_STATE_SETTINGS)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", child(output_dir, "checkpoint")
    ).trigger(**trigger)
    # A query copies the session's settings on start, so they can be restored immediately.
    with _stream_start_lock, temporary_settings(spark, settings):
        return writer.start()


def _consume_batch(batch: DataFrame) -> None:
    """Write an already committed batch to the noop sink, as state only advances if it is read."""
    batch.write.format("noop").mode("append").save()


def _make_idempotent(
    output_dir: str, merge: Callable[[MergedTable, DataFrame, CommitMetadata], None]
) -> Callable[[DataFrame, int], None]:
    """Wrap ``merge`` so that it applies each micro-batch to the table exactly once.

    On restart, Spark replays the batch that was in flight. The batch ID is committed together with
    the table's rows, so a batch that was already applied can be detected and skipped.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        table = output_table(batch.sparkSession, output_dir)
        last_applied = table.notes().get("batch_id", -1)
        if batch_id == last_applied + 1:
            # Spark disables adaptive execution for stateful streams, but the merge is stateless.
            with temporary_settings(
                batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                merge(table, batch, {"batch_id": batch_id})
        elif batch_id == last_applied:
            _consume_batch(batch)
        else:
            raise RuntimeError(
                f"The table in {output_dir} is at batch {last_applied} and its checkpoint at "
                f"{batch_id}; they don't belong together"
            )

    return apply_batch


def start_upsert_stream(
    totals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    output_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a stream that upserts the changed rows of a streaming aggregate into its table."""
    spark = totals.sparkSession
    output_table(spark, output_dir).create_if_missing(totals.schema, date_col)

    def upsert(
        table: MergedTable, updates: DataFrame, metadata: CommitMetadata
    ) -> None:
        table.upsert(updates, keys, metadata)

    apply_batch = _make_idempotent(output_dir, upsert)
    writer = totals.writeStream.outputMode("update").foreachBatch(apply_batch)
    return start(spark, writer, output_dir, options)


def _accumulate_sums(
    table: MergedTable, sums: DataFrame, keys: Sequence[str], metadata: CommitMetadata
) -> None:
    table.accumulate(
        sums, keys, {name: F.sum for name in sums.columns if name not in keys}, metadata
    )


def _read_partitions(
    template: DataFrame, base_dir: str, column: str, values: Iterable[object]
) -> DataFrame:
    """Read the given ``<column>=<value>`` partitions of ``base_dir`` without listing the rest."""
    spark = template.sparkSession
    schema = template.withColumn(column, lit("")).schema
    paths = [child(base_dir, f"{column}={value}") for value in values]
    if not paths:
        return empty_frame(spark, schema)
    return spark.read.schema(schema).option("basePath", base_dir).parquet(*paths)


def start_sum_stream(
    rows: DataFrame,
    aggregate: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    filter_ready: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    date_col: str,
    output_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a stream that adds each micro-batch's per-key sums to the output table.

    ``aggregate`` runs as a batch query, so it can salt skewed join keys. It returns the sums and
    the rows that can't be aggregated yet, which are stored as a partition under ``waiting``. That
    partition is reprocessed once one of its rows passes ``filter_ready``, or during compaction.
    """
    spark = rows.sparkSession
    pending_dir = child(output_dir, "waiting")
    empty_sums, _ = aggregate(empty_frame(spark, rows.schema))
    output_table(spark, output_dir).create_if_missing(empty_sums.schema, date_col)

    def merge_batch(
        table: MergedTable, batch: DataFrame, metadata: CommitMetadata
    ) -> None:
        pending_parts = retry_parts = set(table.notes().get("waiting", []))
        if 0 < len(pending_parts) < MAX_PENDING_PARTS:
            ready_rows = filter_ready(
                _read_partitions(batch, pending_dir, "part", pending_parts)
            )
            retry_parts = {
                part for (part,) in ready_rows.select("part").distinct().collect()
            }
        retry_rows = _read_partitions(batch, pending_dir, "part", retry_parts).drop(
            "part"
        )
        # Reading a batch advances the stream's state, so it must be read exactly once and in full.
        sums, pending_rows = aggregate(materialize(batch.unionByName(retry_rows)))
        remaining_parts = sorted(pending_parts - retry_parts)
        if not pending_rows.isEmpty():
            remaining_parts.append(uuid4().hex)
            pending_rows.write.parquet(
                child(pending_dir, f"part={remaining_parts[-1]}")
            )
        _accumulate_sums(table, sums, keys, {**metadata, "waiting": remaining_parts})

    writer = rows.writeStream.foreachBatch(_make_idempotent(output_dir, merge_batch))
    return start(spark, writer, output_dir, options)


@dataclass(frozen=True)
class History:
    """Distinct rows from previous batches, partitioned by integer key range and join side."""

    folder: str
    key: str
    side: str
    keys_per_range: int

    def _range(self) -> Column:
        range_id = call_function("div", col(self.key), lit(self.keys_per_range))
        return pmod(range_id, lit(HISTORY_BUCKETS)).alias("key_range")

    def before(self, batch_id: int, new_rows: DataFrame) -> DataFrame:
        """Return earlier rows sharing a key with ``new_rows``, pruning all other key ranges."""
        (batch_buckets,) = new_rows.agg(collect_set(self._range())).first()
        partitions = {
            entry.name for entry in filesystem.find(new_rows.sparkSession, self.folder)
        }
        buckets = [
            bucket for bucket in batch_buckets if f"key_range={bucket}" in partitions
        ]
        rows = _read_partitions(
            new_rows.withColumn("batch", lit(0)), self.folder, "key_range", buckets
        )
        previous_rows = rows.filter(col("batch") < batch_id).select(new_rows.columns)
        # Deduplicate, because an interrupted and replayed batch may have appended its rows twice.
        return filter_by_keys(previous_rows, new_rows, self.key).distinct()

    def append(self, batch_id: int, new_rows: DataFrame) -> None:
        """Append a batch's rows to the history."""
        partition_cols = ["key_range", self.side]
        rows = new_rows.select("*", self._range(), lit(batch_id).alias("batch"))
        sorted_rows = rows.hint("rebalance", *partition_cols).sortWithinPartitions(
            *partition_cols, self.key
        )
        sorted_rows.write.parquet(
            self.folder, mode="append", partitionBy=partition_cols
        )


def start_sum_stream_with_history(
    rows: DataFrame,
    aggregate: Callable[[DataFrame, DataFrame], DataFrame],
    history: History,
    keys: Sequence[str],
    date_col: str,
    output_dir: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a stream that accumulates sums computed from new rows and their keys' history."""
    spark = rows.sparkSession
    empty_df = empty_frame(spark, rows.schema)
    output_table(spark, output_dir).create_if_missing(
        aggregate(empty_df, empty_df).schema, date_col
    )

    def merge_batch(
        table: MergedTable, batch: DataFrame, metadata: CommitMetadata
    ) -> None:
        new_rows = materialize(batch)
        sums = aggregate(
            new_rows, materialize(history.before(metadata["batch_id"], new_rows))
        )
        history.append(metadata["batch_id"], new_rows)
        _accumulate_sums(table, sums, keys, metadata)

    writer = rows.writeStream.foreachBatch(_make_idempotent(output_dir, merge_batch))
    return start(spark, writer, output_dir, options)
