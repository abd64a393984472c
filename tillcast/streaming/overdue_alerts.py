"""Streaming alerts for orders that have not shipped by their due date.

An order is held in state until both streams have passed its due date, and is overdue if no shipment
has matched it by then. A shipment is retained for as long as its order could still be exported on
time. Both are then evicted, so state is bounded to a few weeks of data.

Each micro-batch is joined with the full state, and only unexpired rows are persisted. Spark's
stream-stream join would write, look up and evict every row of a backlog individually.

This requires each inbox to arrive in time order: orders by ``loaded_at``, shipments by
``ship_date``. Either may run ahead of the other, and the watermark follows the slower one. Rows
that arrive behind the watermark are written to a side output rather than dropped.
"""

import json
from dataclasses import asdict, dataclass, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import parse_date
from tillcast.operators.reshape import union_all
from tillcast.skew import partition_if_even
from tillcast.sources import filesystem
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import TemporaryFolder, child
from tillcast.sources.schemas import empty_frame
from tillcast.sources.scratch import new_scratch_path, scratch_scope, staged
from tillcast.streaming.replay import replay_in_time_order, state_partitions_for
from tillcast.streaming.runtime import StreamOptions, read_inbox, start

DUE_DAYS = 7
LATE_DAYS = 30
EXCLUDED_STATUSES = ("cancelled", "unpaid")

_ALERTS = "alerts"
_SET_ASIDE = "set_aside"
_CLOSING = "closing"
_STATE = "state"
_PROGRESS_FILE = "progress.json"
_ORDER_DDL = "order_id bigint, customer_id bigint, order_date date"
_SCHEMAS = {
    _ALERTS: f"{_ORDER_DDL}, due_date date, alert string",
    _SET_ASIDE: f"{_ORDER_DDL}, ship_date date",
    _STATE: f"{_ORDER_DDL}, due_date date, is_late boolean, day int, alerted boolean, ship_date date",
}

# Sentinel later than any real date, in days since the Unix epoch.
_MAX_EPOCH_DAY = 100_000_000

# The latest state snapshot this process wrote per output directory. Only these are ever deleted.
_temp_state_folders: dict[str, TemporaryFolder] = {}


@dataclass(frozen=True)
class _Progress:
    """The last committed batch ID, its state snapshot name, and each inbox's latest epoch day."""

    batch_id: int = -1
    state: str | None = None
    loaded: int = -_MAX_EPOCH_DAY
    shipped: int = -_MAX_EPOCH_DAY


def _read_progress(spark: SparkSession, output_dir: str) -> _Progress:
    if not filesystem.exists(spark, path := child(output_dir, _PROGRESS_FILE)):
        return _Progress()
    return _Progress(**json.loads(filesystem.read_text(spark, path)))


def read_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the state: pending orders, orders retained for deduplication, and recent shipments."""
    if snapshot_name := _read_progress(spark, output_dir).state:
        return spark.read.schema(_SCHEMAS[_STATE]).parquet(
            child(output_dir, _STATE, snapshot_name)
        )
    return empty_frame(spark, StructType.fromDDL(_SCHEMAS[_STATE]))


def _commit_state(state: DataFrame, output_dir: str, progress: _Progress) -> None:
    """Write a new state snapshot and commit it atomically with the batch's progress."""
    snapshot_dir = TemporaryFolder(state.sparkSession, child(output_dir, _STATE))
    state.write.parquet(snapshot_dir.path, mode="append")
    snapshot_dir.keep()
    snapshot_name = snapshot_dir.path.rpartition("/")[2]
    progress_json = json.dumps(asdict(replace(progress, state=snapshot_name)))
    filesystem.write_text(
        state.sparkSession, child(output_dir, _PROGRESS_FILE), progress_json
    )
    if previous_dir := _temp_state_folders.get(str(output_dir)):
        previous_dir.remove()
    _temp_state_folders[str(output_dir)] = snapshot_dir


def _prepare_orders(orders: DataFrame, due_days: int, late_days: int) -> DataFrame:
    """Select orders expected to ship. Future-dated orders use their order date as event time."""
    load_date = col("loaded_at").cast("date")
    is_excluded = coalesce(col("order_status").isin(*EXCLUDED_STATUSES), lit(False))
    return orders.filter(all_not_null("order_date") & ~is_excluded).select(
        *("order_id", "customer_id", "order_date"),
        date_add("order_date", due_days).alias("due_date"),
        coalesce(datediff(load_date, "order_date") > late_days, lit(False)).alias(
            "is_late"
        ),
        unix_date(greatest(load_date, "order_date")).alias("day"),
        lit(False).alias("alerted"),
        unix_date(load_date).alias("loaded"),
    )


def _prepare_shipments(shipments: DataFrame) -> DataFrame:
    parsed = shipments.select(
        "order_id", parse_date(col("ship_date")).alias("ship_date")
    )
    return parsed.withColumns(dict.fromkeys(("day", "shipped"), unix_date("ship_date")))


def _find_unmatched_orders(events: DataFrame) -> DataFrame:
    """Return deduplicated orders with no on-time shipment. Orders exported late never match.

    ``events`` holds materialized orders and shipments. Unless ``order_id`` is skewed, a single
    shuffle into bounded partitions serves both the deduplication and the join.
    """
    by_order = partition_if_even(events, "order_id")
    orders = by_order.filter(all_not_null("order_date")).drop("ship_date").distinct()
    shipments = (
        by_order.filter(all_not_null("ship_date"))
        .select("order_id", "ship_date")
        .distinct()
    )
    renamed_shipments = shipments.withColumnRenamed("order_id", "parcel_of")
    shipped_on_time = [
        col("order_id") == col("parcel_of"),
        ~col("is_late"),
        col("ship_date").between(col("order_date"), col("due_date")),
    ]
    # ``alerted`` is the first struct field, so max prefers a duplicate that was already alerted on.
    details = F.max(
        struct("alerted", "customer_id", "order_date", "due_date", "is_late")
    )
    return (
        orders.join(renamed_shipments, shipped_on_time, "left_anti")
        .groupBy("order_id", "day")
        .agg(details.alias("details"))
        .select("order_id", "day", "details.*")
    )


def _append_batch(df: DataFrame, output_dir: str, table: str, batch_id: int) -> None:
    """Write a non-empty batch as a table partition, unless a previous attempt already did."""
    spark = df.sparkSession
    target_dir = child(output_dir, table, f"batch={batch_id}")
    if not filesystem.exists(spark, target_dir) and not df.isEmpty():
        staging_dir = child(output_dir, "_drafts", uuid4().hex)
        df.select(StructType.fromDDL(_SCHEMAS[table]).names).write.parquet(staging_dir)
        filesystem.publish(spark, staging_dir, target_dir)


def _process_batch(
    output_dir: str, late_days: int, grace_days: int, batch: DataFrame, batch_id: int
) -> None:
    """Join a micro-batch with the state, append alerts and late rows, and commit the new state."""
    spark = batch.sparkSession
    event_day = col("day")
    progress = _read_progress(spark, output_dir)
    if batch_id == progress.batch_id:
        return
    if batch_id != progress.batch_id + 1:
        raise RuntimeError(
            f"The state in {output_dir} is at batch {progress.batch_id} and its checkpoint at "
            f"{batch_id}; they don't belong together"
        )
    with scratch_scope():
        new_rows = staged(batch)
        prev_max_days = {"loaded": progress.loaded, "shipped": progress.shipped}
        max_days = new_rows.agg(
            *[greatest(F.max(name), lit(day)) for name, day in prev_max_days.items()]
        ).first()
        prev_watermark, watermark = (
            min(days) - grace_days for days in (prev_max_days.values(), max_days)
        )

        state = read_state(spark, output_dir)
        events = state.unionByName(
            new_rows.filter(event_day >= prev_watermark).select(state.columns)
        )
        unmatched = staged(_find_unmatched_orders(events))
        should_alert = col("is_late") | (unix_date("due_date") < watermark)
        alert_type = when(col("is_late"), "late_order").otherwise("overdue")
        alerts = unmatched.filter(should_alert & ~col("alerted")).withColumn(
            "alert", alert_type
        )
        _append_batch(alerts, output_dir, _ALERTS, batch_id)
        _append_batch(
            new_rows.filter(event_day < prev_watermark).distinct(),
            output_dir,
            _SET_ASIDE,
            batch_id,
        )

        retained = [
            unmatched.filter(~should_alert | (event_day >= watermark)).withColumn(
                "alerted", should_alert
            ),
            events.filter(
                all_not_null("ship_date") & (event_day >= watermark - late_days)
            ).distinct(),
        ]
        new_progress = _Progress(batch_id, None, *max_days)
        _commit_state(union_all(retained, fill_missing=True), output_dir, new_progress)


def start_overdue_alerts(
    spark: SparkSession,
    order_inbox: str,
    shipment_inbox: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
    due_days: int = DUE_DAYS,
    late_days: int = LATE_DAYS,
    grace_days: int = 1,
    closing: bool = False,
) -> StreamingQuery:
    """Start a stream that alerts on orders that are overdue or were exported too late to check.

    An order is overdue if nothing ships between its order date and ``due_days`` later, and late if
    it is loaded more than ``late_days`` after its order date. Cancelled, unpaid and undated orders
    are excluded, and duplicates count once. A row may arrive up to ``grace_days`` behind the latest
    row in its inbox, which delays alerts by the same amount. Set ``closing`` to signal end of
    input: once the inboxes are drained, all due dates are treated as passed.

    Each micro-batch reads all available files, because files within a delivery are unordered.
    """
    for name in (*_SCHEMAS, _CLOSING):
        filesystem.make_folder(spark, child(output_dir, name))
    options = replace(options, files_per_batch=2**31 - 1)
    if closing:
        options = replace(options, interval=None)
        sentinel = spark.range(0, 1, 1, 1).select(
            lit(_MAX_EPOCH_DAY), lit(_MAX_EPOCH_DAY)
        )
        sentinel.toDF("loaded", "shipped").write.parquet(
            child(output_dir, _CLOSING), mode="append"
        )
    input_streams = [
        _prepare_orders(
            read_inbox(spark, order_inbox, "shop_orders", options), due_days, late_days
        ),
        _prepare_shipments(read_inbox(spark, shipment_inbox, "shipments", options)),
        spark.readStream.schema("loaded int, shipped int").parquet(
            child(output_dir, _CLOSING)
        ),
    ]
    process_batch = partial(_process_batch, output_dir, late_days, grace_days)
    writer = union_all(input_streams, fill_missing=True).writeStream.foreachBatch(
        process_batch
    )
    return start(spark, writer, output_dir, options)


def _read_output_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    return (
        spark.read.schema(_SCHEMAS[table])
        .parquet(child(output_dir, table))
        .drop("batch")
    )


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the alerts emitted so far."""
    return _read_output_table(spark, output_dir, _ALERTS)


def read_late_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the orders and shipments that arrived behind the watermark. May include duplicates."""
    return _read_output_table(spark, output_dir, _SET_ASIDE)


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders and shipments in time order and return all overdue and late-order alerts."""
    catalog = Catalog(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "overdue-alerts")
    date_cols = {
        "shop_orders": col("loaded_at").cast("date"),
        "shipments": parse_date(col("ship_date")),
    }
    options = StreamOptions(
        state_partitions=state_partitions_for(catalog.raw("shop_orders"))
    )
    inboxes = [child(scratch_dir, table) for table in date_cols]
    for is_last in replay_in_time_order(catalog, date_cols, scratch_dir):
        start_overdue_alerts(
            spark, *inboxes, scratch_dir, options, closing=is_last
        ).awaitTermination()
    return read_alerts(spark, scratch_dir)
