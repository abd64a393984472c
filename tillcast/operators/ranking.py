"""Row numbers, ranks and running totals over groups of any size.

A window sorts each group in a single task, which fails when the data is skewed towards one
customer or category, or when the group is the whole table. This module first range-partitions
rows by the sort order into slices of similar size, so a large group spans many slices. Windows
then run within each slice, and a small carryover table passes a group's state from one slice to
the next. Only the first and last group of a slice can cross its boundaries, so there are at most
two carryover rows per slice, regardless of input size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lag,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillcast.functions.numbers import as_column
from tillcast.sources.scratch import materialize

OrderBy = Sequence[Column | str]

_GROUP = "_group"
_TIE = "_tie"
_SLICE = "_slice"
_PIECE = "_piece"


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: OrderBy
) -> DataFrame:
    """Range-partition the rows and tag each with its group and slice ID.

    Range boundaries are sampled, so the result is materialized to keep slices stable on retry.
    """
    keyed = df.withColumn(_GROUP, struct(*keys) if keys else lit(0))
    partitioned = keyed.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn(_SLICE, spark_partition_id()))


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Give each slice its own partition. Hash partitioning would send several to the same task."""
    (max_slice_id,) = sliced.agg(zeroifnull(F.max(_SLICE))).first()
    return sliced.repartitionById(max_slice_id + 1, col(_SLICE))


def _slice_window() -> WindowSpec:
    return Window.partitionBy(_GROUP, _SLICE)


def _preceding_slices_window(group_col: str) -> WindowSpec:
    return (
        Window.partitionBy(group_col)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _compute_slice_carryover(
    sliced: DataFrame, group_col: str, slice_agg: Column, **window_exprs: Column
) -> DataFrame:
    """Evaluate ``window_exprs`` over per-slice aggregates for the few groups that span slices."""
    partials = sliced.groupBy(group_col, _SLICE).agg(slice_agg.alias(_PIECE))
    slice_count = count("*").over(Window.partitionBy(group_col))
    carryover = partials.withColumns({**window_exprs, "_pieces": slice_count}).filter(
        col("_pieces") > 1
    )
    return broadcast(carryover.select(group_col, _SLICE, *window_exprs))


def running_total(
    df: DataFrame, weight: str, order_by: OrderBy, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``weight`` over the group's earlier rows (``preceding``) and ``group_total``."""
    sliced = _range_partition(df, keys, order_by)
    carryover = _compute_slice_carryover(
        sliced,
        _GROUP,
        F.sum(weight),
        _before=F.sum(_PIECE).over(_preceding_slices_window(_GROUP)),
        _total=F.sum(_PIECE).over(Window.partitionBy(_GROUP)),
    )
    window = _slice_window().orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    joined = _repartition_by_slice(sliced).join(carryover, [_GROUP, _SLICE], "left")
    return joined.select(
        *df.columns,
        (
            zeroifnull("_before") + F.sum(weight).over(running_window) - col(weight)
        ).alias("preceding"),
        coalesce("_total", F.sum(weight).over(full_window)).alias("group_total"),
    )


def _running_extreme(
    df: DataFrame,
    value: str,
    order_by: OrderBy,
    keys: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Apply ``agg_func`` per group to earlier slices (``_before``) and this slice so far (``_within``)."""
    sliced = _range_partition(df, keys, order_by)
    preceding_extreme = agg_func(_PIECE).over(_preceding_slices_window(_GROUP))
    carryover = _compute_slice_carryover(
        sliced, _GROUP, agg_func(value), _before=preceding_extreme
    )
    running_window = (
        _slice_window().orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = _repartition_by_slice(sliced).join(carryover, [_GROUP, _SLICE], "left")
    return joined.withColumn("_within", agg_func(value).over(running_window))


def running_max(
    df: DataFrame, value: str, order_by: OrderBy, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``highest``, the group's running maximum through the current row, ignoring nulls."""
    highest = greatest("_before", "_within").alias("highest")
    return _running_extreme(df, value, order_by, keys, F.max).select(
        *df.columns, highest
    )


def running_min(
    df: DataFrame, value: str, order_by: OrderBy, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``lowest``, the group's running minimum through the current row, ignoring nulls."""
    lowest = least("_before", "_within").alias("lowest")
    return _running_extreme(df, value, order_by, keys, F.min).select(
        *df.columns, lowest
    )


def add_row_number(
    df: DataFrame, order_by: OrderBy, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group."""
    counted = running_total(df.withColumn("_one", lit(1)), "_one", order_by, keys)
    return counted.select(*df.columns, (col("preceding") + 1).alias("place"))


def add_previous_row(
    df: DataFrame, order_by: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add the row number (``place``) and a struct of the lagged ``order_by`` columns (``previous``)."""
    sliced = _range_partition(df, keys, order_by)
    sort_key = struct(*order_by)
    preceding_window = _preceding_slices_window(_GROUP)
    carryover = _compute_slice_carryover(
        sliced,
        _GROUP,
        struct(count("*").alias("rows"), F.max(sort_key).alias("last")),
        _before=F.sum(f"{_PIECE}.rows").over(preceding_window),
        _last=F.max(f"{_PIECE}.last").over(preceding_window),
    )
    window = _slice_window().orderBy(*order_by)
    joined = _repartition_by_slice(sliced).join(carryover, [_GROUP, _SLICE], "left")
    return joined.select(
        *df.columns,
        (zeroifnull("_before") + row_number().over(window)).alias("place"),
        coalesce(lag(sort_key).over(window), "_last").alias("previous"),
    )


def _rank_by(
    df: DataFrame, scores: Sequence[str], row_id: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``_rank`` by descending scores. ``row_id`` lets a large set of tied rows span slices."""
    descending = [desc(score) for score in scores]
    sliced = _range_partition(df, keys, [*descending, row_id])
    sliced = sliced.withColumn(_TIE, struct(_GROUP, *scores))
    row_count = count("*")
    group_carryover = _compute_slice_carryover(
        sliced,
        _GROUP,
        row_count,
        _before=F.sum(_PIECE).over(_preceding_slices_window(_GROUP)),
    )
    tie_carryover = _compute_slice_carryover(
        sliced,
        _TIE,
        row_count,
        _tied=F.sum(_PIECE).over(_preceding_slices_window(_TIE)),
    )
    rank_offset = zeroifnull("_before") - zeroifnull("_tied")
    rank = rank_offset + F.rank().over(_slice_window().orderBy(*descending))
    return (
        _repartition_by_slice(sliced)
        .join(group_carryover, [_GROUP, _SLICE], "left")
        .join(tie_carryover, [_TIE, _SLICE], "left")
        .select(*df.columns, rank.alias("_rank"))
    )


def rank_rows(
    df: DataFrame,
    ranks: Mapping[str, Column | str],
    row_id: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add a rank column per entry in ``ranks``: 1 plus the number of higher values in the group.

    Null values get a null rank. ``row_id`` must be unique within each group. All ranks share one
    sort: each row is exploded into one row per rank, with only that rank's score populated.
    """
    scores = {
        f"_score_{name}": when(col("_ranking") == name, as_column(value))
        for name, value in ranks.items()
    }
    exploded = df.withColumn("_ranking", explode(lit(list(ranks)))).withColumns(scores)
    ranked = _rank_by(exploded, list(scores), row_id, [*keys, "_ranking"])
    rank_exprs = {
        name: when(col(f"_score_{name}").isNotNull(), col("_rank")) for name in ranks
    }
    if len(ranks) == 1:
        return ranked.select(
            *df.columns, *[rank.alias(name) for name, rank in rank_exprs.items()]
        )
    return ranked.groupBy(*df.columns).agg(
        *[F.max(rank).alias(n) for n, rank in rank_exprs.items()]
    )
