"""Scalable join patterns, and checks for row loss and fan-out in joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    sequence,
    struct,
    when,
)

from tillcast.functions.dates import month_index
from tillcast.functions.numbers import total
from tillcast.skew import SALT, HotKeys, join_lookup
from tillcast.sources.scratch import materialize

# With a key and a few statistics per row, this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def scalar(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate as a scalar subquery usable in any other DataFrame."""
    return df.agg(aggregate).scalar()


def attach(df: DataFrame, stats: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Left join ``stats``, which has one row per group, onto ``df``.

    The join is null-safe, and unmatched rows get null statistics. Without keys, the single
    row of ``stats`` is added through a scalar subquery.
    """
    if not keys:
        stats_struct = stats.select(struct(*stats.columns)).scalar()
        return (
            df.withColumn("_stats", stats_struct).select("*", "_stats.*").drop("_stats")
        )
    aliases = {key: f"_their_{key}" for key in keys}
    join_cond = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(stats.withColumnsRenamed(aliases), join_cond, "left").drop(
        *aliases.values()
    )


def attach_in_place(df: DataFrame, stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add statistics like ``attach``, for small groups co-partitioned on a subset of the keys.

    A join would reshuffle both sides on the null-safe form of all join keys. A window over their
    union avoids the shuffle.
    """
    stat_cols = [name for name in stats.columns if name not in keys]
    packed_stats = stats.select(*keys, struct(*stat_cols).alias("_own"))
    union_df = df.unionByName(packed_stats, allowMissingColumns=True)
    group_stats = first("_own", ignorenulls=True).over(Window.partitionBy(*keys))
    enriched_df = union_df.withColumn("_stats", group_stats).filter(
        col("_own").isNull()
    )
    return enriched_df.select(*df.columns, "_stats.*")


def join_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str] = (),
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Apply ``attach`` to a large ``df`` and an aggregate whose size Spark cannot estimate.

    The aggregate is materialized, counted, and broadcast if it has at most ``max_rows`` rows.
    Larger aggregates use a regular lookup join with hot keys salted.
    """
    stats_df = materialize(stats)
    if not keys:
        return attach(df, stats_df)
    if stats_df.count() <= max_rows:
        return attach(df, broadcast(stats_df), keys)
    return attach(*HotKeys(df, keys).balance(df, stats_df, keys)).drop(SALT)


def filter_by_keys(table: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large stored table on ``key`` with a materialized ``keys_df``, such as a batch.

    The key range is pushed down to the scan. Small key sets are broadcast to avoid a shuffle.
    """
    min_key, max_key, key_count = keys_df.agg(
        F.min(key), F.max(key), count(key)
    ).first()
    pruned_df = table.filter(col(key).between(min_key, max_key))
    keys = keys_df.select(key)
    if key_count <= MAX_BROADCAST_ROWS:
        return pruned_df.join(broadcast(keys), key, "left_semi")
    return join_lookup(pruned_df, keys.distinct(), key, how="left_semi")


def join_intervals(
    df: DataFrame,
    date: str,
    intervals: DataFrame,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the intervals that contain its date, with inclusive bounds.

    A range condition alone would compare every row with every interval. Exploding intervals into
    monthly buckets turns it into an equi-join. Intervals with ``start > end`` match nothing.
    """
    months = explode(sequence(month_index(start), month_index(end)))
    by_month = intervals.filter(col(start) <= col(end)).withColumn("_month", months)
    join_cond = (month_index(date) == col("_month")) & col(date).between(
        col(start), col(end)
    )
    return df.join(by_month, join_cond, how).drop("_month")


def join_coverage(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row with an inner join's dropped and matched child row counts and output size.

    Multiplies per-key counts instead of running the join, so duplicate keys cause no fan-out.
    """
    union_df = child.select(key, lit(True).alias("is_child")).unionByName(
        parent.select(key, lit(False).alias("is_child"))
    )
    key_counts = union_df.groupBy(key).agg(
        count_if("is_child").alias("children"),
        count_if(~col("is_child")).alias("parents"),
    )
    has_key = col(key).isNotNull()
    child_count = col("children")
    parent_count = col("parents")
    return key_counts.agg(
        total(child_count).alias("child_rows"),
        total(when(~has_key, child_count)).alias("null_key_rows"),
        total(when(has_key & (parent_count == 0), child_count)).alias("unmatched_rows"),
        total(when(has_key & (parent_count > 0), child_count)).alias("matched_rows"),
        total(when(has_key, child_count * parent_count)).alias("joined_rows"),
    )


def join_cardinality(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Return an inner join's output shape and the number of ``left`` rows it would drop."""
    return join_coverage(left, right, on).select(
        col("child_rows").alias("probed_rows"),
        "joined_rows",
        lit(len(left.columns) + len(right.columns) - 1).alias("joined_columns"),
        (col("child_rows") - col("matched_rows")).alias("lost_rows"),
    )
