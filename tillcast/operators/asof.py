"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillcast.functions.columns import all_not_null
from tillcast.operators.ranking import running_max, running_min
from tillcast.skew import HotKeys, join_lookup


def asof_join(
    events: DataFrame,
    event_time: str,
    states: DataFrame,
    state_time: str,
    keys: Sequence[str] = (),
    strict: bool = False,
    tolerance: Column | None = None,
    forward: bool = False,
) -> DataFrame:
    """Left-join each event to the latest ``states`` row with the same keys, at or before its time.

    State columns are null if the event has a null key or time, if no state matches, or if the
    match is more than ``tolerance`` away. ``strict`` excludes exact time matches. Among states
    with the same keys and time, the one with the greatest remaining columns counts as the latest.
    Apart from the join keys, the two DataFrames must have distinct column names.

    ``forward`` reverses the search and tie-break: it matches the earliest state at or after the
    event time.

    To avoid pairing each event with every earlier state, both inputs are unioned into a sorted
    timeline and the latest state is forward-filled. The timeline is split into evenly sized
    partitions, so the join tolerates skew on a key, or even on a single timestamp of a key.
    """
    value_cols = [name for name in states.columns if name not in (*keys, state_time)]
    if conflicting_cols := sorted(set(events.columns) & {state_time, *value_cols}):
        raise ValueError(f"Both frames have {', '.join(conflicting_cols)}")

    def to_timeline(
        df: DataFrame, time_col: str, sorts_last: bool, payload: Column
    ) -> DataFrame:
        sort_cols = col(time_col).alias("_time"), lit(sorts_last).alias("_last")
        return df.select(*keys, *sort_cols, payload)

    event_df = to_timeline(events, event_time, not strict, struct("*").alias("_event"))
    state = struct(state_time, *value_cols).alias("_state")
    state_df = to_timeline(
        states.filter(all_not_null(*keys, state_time)), state_time, strict, state
    )
    # The row ID only lets events with the same timestamp span partitions. It never affects results.
    timeline = event_df.unionByName(state_df, allowMissingColumns=True).withColumns(
        {"_number": monotonically_increasing_id()}
    )
    time = col("_time")
    tiebreakers = ("_last", "_number")
    if forward:
        filled = running_min(
            timeline, "_state", [time.desc_nulls_first(), *tiebreakers], keys
        )
    else:
        filled = running_max(timeline, "_state", [time, *tiebreakers], keys)
    closest = col("lowest" if forward else "highest")
    if tolerance is not None:
        timestamps = time, closest[state_time]
        closest = when(least(*timestamps) >= greatest(*timestamps) - tolerance, closest)
    joined = filled.filter(col("_event").isNotNull()).withColumn("_state", closest)
    return joined.select("_event.*", "_state.*")


def stock_at_order(
    items: DataFrame,
    orders: DataFrame,
    inventory: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join each line of a known order to its product's latest stock snapshot before the order date.

    Snapshots are taken at the end of the day, so same-day snapshots are excluded. Months with no
    stock count are skipped. ``exceeds_stock`` is evaluated per line: lines don't deplete stock.
    """
    order_dates = orders.select("order_id", "order_date")
    lines = join_lookup(items, order_dates, "order_id", hot_keys=hot_keys)
    lines = lines.select("order_id", "product_id", "quantity", "order_date")
    snapshots = inventory.filter(all_not_null("stock_on_hand")).select(
        "product_id",
        col("month_end").alias("snapshot_date"),
        "stock_on_hand",
        "stockout_flag",
    )
    derived_cols = {
        "snapshot_age_days": datediff("order_date", "snapshot_date"),
        "exceeds_stock": col("quantity") > col("stock_on_hand"),
    }
    return asof_join(
        lines, "order_date", snapshots, "snapshot_date", ["product_id"], strict=True
    ).withColumns(derived_cols)
