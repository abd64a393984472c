"""Compute connected components from candidate buckets without materializing a row per pair.

Each node has a ``size`` and a size limit, ``room``: the maximum size of a node it could be similar
to. Two nodes are candidates if they share a bucket and each is within the other's size limit.

1. Each bucket selects a pivot, and buckets with the same pivot form a neighbourhood. Members of a
   cluster, which share dozens of buckets, are thus processed about once instead of once per bucket.
2. Each neighbourhood is split into bounded-size slices. A tile is a pair of slices. It receives
   each of its nodes once, compares them, and emits only a spanning forest of their links.
3. The first pass compares each slice with itself. This fully resolves small neighbourhoods and,
   because slices overlap slightly, merges a cluster of any size into one component.
4. Large neighbourhoods are then sorted by component and size limit and sliced again. A tile is
   created only if its slices' bounds allow a new link, and receives only nodes that could form one.

The components are the same as those from comparing all candidate pairs. Bucket sizes are not capped.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    lit,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.components import connected_components, relabel
from tillcast.llm.documents import skew_join
from tillcast.operators.ranking import running_total
from tillcast.session import shuffle_partitions
from tillcast.sources.scratch import staged

# Approximate maximum features and nodes per slice. A single large node can exceed the feature limit.
SLICE_FEATURES, SLICE_NODES = 1 << 19, 1024
# One in this many nodes is replicated to a second slice, in case the pivot matches no other node.
_BRIDGE_STRIDE = 16


@dataclass(frozen=True)
class Tile:
    """Node data for a pair of slices, with the row indices of the ``left`` and ``right`` nodes."""

    nodes: pa.Table
    left: np.ndarray
    right: np.ndarray

    def across(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split per-node ``values`` into a left column vector and a right row vector."""
        return values[self.left, None], values[self.right]


# Takes a tile and a mask of its candidate pairs, and returns the mask of verified links.
VerifyFn = Callable[[Tile, np.ndarray], np.ndarray]


def _sizes_compatible(one: Column, other: Column) -> Column:
    return (one["size"] <= other["room"]) & (other["size"] <= one["room"])


def _size_bound_aggs() -> list[Column]:
    """Return aggregate expressions for the loosest size bounds over a group of nodes."""
    return [F.min("size").alias("size"), F.max("room").alias("room")]


def candidate_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Return ``pivot``, ``node``, ``size`` and ``room`` for nodes with a candidate in some bucket.

    ``entries`` should be cheap to scan. It has one row per ``bucket`` and ``node``, with the node's
    ``size``, its ``room`` in that bucket, the number of ``members`` it represents, and ``oddness``.
    A bucket's pivot is the node with the lowest ``oddness``, which is most likely the original.
    """
    buckets = entries.groupBy("bucket").agg(
        F.min(struct("oddness", "node"))["node"].alias("pivot"),
        struct(*_size_bound_aggs()).alias("widest"),
        F.sum("members").alias("crowd"),
    )
    return (
        skew_join(entries, buckets.filter(col("crowd") > 1), "bucket")
        .filter(_sizes_compatible(struct("size", "room"), col("widest")))
        .groupBy("pivot", "node")
        .agg(*_size_bound_aggs())
    )


def _roots(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's component, using union-find on edges ``(a, b)``."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[a] != roots[b]
        a, b = roots[a[unmerged]], roots[b[unmerged]]
    return roots


def _links(seats: DataFrame, contents: DataFrame, verify: VerifyFn) -> DataFrame:
    """Return a spanning forest of each tile's verified links, as component edges ``(a, b)``."""

    def build_spanning_forest(nodes: pa.Table) -> pa.Table:
        tile = Tile(
            nodes,
            *(np.flatnonzero(nodes[side].to_numpy()) for side in ("left", "right")),
        )
        labels, components = np.unique(
            nodes["component"].to_numpy(), return_inverse=True
        )
        left_size, right_size = tile.across(nodes["size"].to_numpy())
        left_limit, right_limit = tile.across(nodes["room"].to_numpy())
        candidates = (
            np.not_equal(*tile.across(components))
            & (left_size <= right_limit)
            & (right_size <= left_limit)
        )
        left_idx, right_idx = np.nonzero(
            verify(tile, candidates) if candidates.any() else candidates
        )
        roots = _roots(
            components[tile.left[left_idx]],
            components[tile.right[right_idx]],
            len(labels),
        )
        merged = labels != labels[roots]
        return pa.table({"a": labels[merged], "b": labels[roots[merged]]})

    tile_nodes = skew_join(staged(seats), contents, "node")
    # Comparison is expensive relative to the data size, so small partitions must not be coalesced.
    tiles = tile_nodes.repartition(
        shuffle_partitions(seats.sparkSession), "pivot", "row", "column"
    )
    return tiles.groupBy("pivot", "row", "column").applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def _tile_members(assignments: DataFrame) -> DataFrame:
    """Select the node columns a tile needs, deriving ``left`` and ``right`` from ``slice``."""
    side_flags = [(col("slice") == col(axis)) for axis in ("row", "column")]
    columns = "pivot", "row", "column", "node", "component", "size", "room"
    return assignments.select(*columns, *side_flags).toDF(*columns, "left", "right")


def _assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash each node to a slice, replicating bridge nodes to a second one and the pivot to all."""
    primary, secondary = (
        pmod(xxhash64("node", lit(salt)), "slices") for salt in range(2)
    )
    is_bridge = pmod(xxhash64("node"), lit(_BRIDGE_STRIDE)) == 0
    slices = (
        when(col("node") == col("pivot"), sequence(lit(0), col("slices") - 1))
        .when(is_bridge & (primary != secondary), array(primary, secondary))
        .otherwise(array(primary))
    )
    tile_columns = {
        "row": col("slice"),
        "column": col("slice"),
        "component": col("node"),
    }
    return _tile_members(
        members.withColumn("slice", explode(slices)).withColumns(tile_columns)
    )


def _slice_by_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component`` and ``slice`` columns. Nodes that are still unlinked get separate slices."""
    labelled = skew_join(members, labels, "node", how="left").withColumns(
        {"alone": col("component").isNull().cast("int")}
    )
    sort_keys = ["component", "room", "node"]
    with_offsets = running_total(
        staged(labelled), "load", sort_keys, ["pivot", "alone"]
    )
    slice_id = 2 * floor(col("preceding") / SLICE_FEATURES) + col("alone")
    return with_offsets.withColumns(
        {"slice": slice_id, "component": coalesce("component", "node")}
    )


def _is_link_candidate(one: Column, other: Column) -> Column:
    """Check that two nodes or slices are size-compatible and not known to share a component."""
    return _sizes_compatible(one, other) & coalesce(
        one["component"] != other["component"], lit(True)
    )


def _unresolved_tiles(members: DataFrame) -> DataFrame:
    """Return the slice pairs ``(a, b)`` in each neighbourhood that could yield a new link.

    Pairs of slices that both belong to the neighbourhood's largest component are never generated.
    """
    sole_component = when(
        F.min("component") == F.max("component"), F.min("component")
    ).alias("component")
    slices = staged(
        members.groupBy("pivot", "slice").agg(*_size_bound_aggs(), sole_component)
    )
    largest = slices.groupBy("pivot").agg(mode("component", True).alias("largest"))
    in_largest = coalesce(col("component") == col("largest"), lit(False)).alias(
        "settled"
    )
    metadata = struct("slice", "size", "room", "component", in_largest).alias("a")
    all_slices = staged(skew_join(slices, largest, "pivot").select("pivot", metadata))
    unresolved = all_slices.filter(~col("a.settled")).withColumnRenamed("a", "b")
    is_canonical = col("a.settled") | (col("a.slice") <= col("b.slice"))
    return skew_join(all_slices, unresolved, "pivot").filter(
        is_canonical & _is_link_candidate(col("a"), col("b"))
    )


def _assign_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Assign each node to its slice's unresolved tiles where it could link to the opposite slice."""
    directions = [
        struct(col(f"{side}.slice"), col(other).alias("other"))
        for side, other in ("ab", "ba")
    ]
    tiles = _unresolved_tiles(members).select(
        "pivot",
        col("a.slice").alias("row"),
        col("b.slice").alias("column"),
        inline(array_distinct(array(*directions))),
    )
    assignments = skew_join(members, staged(tiles), "pivot", "slice")
    return _tile_members(
        assignments.filter(
            _is_link_candidate(struct("size", "room", "component"), col("other"))
        )
    )


def verified_connected_components(
    members: DataFrame, contents: DataFrame, verify: VerifyFn
) -> DataFrame:
    """Return each ``node`` linked by ``verify`` with its ``component``, a representative node ID.

    ``members`` has the schema returned by ``candidate_neighbourhoods``. ``contents`` is a
    materialized table with each ``node``, its ``features`` count, and any columns ``verify`` reads.
    """
    load = greatest("features", lit(SLICE_FEATURES // SLICE_NODES)).alias("load")
    with_load = staged(
        skew_join(staged(members), contents.select("node", load), "node")
    )
    counts = with_load.groupBy("pivot").agg(
        ceil(F.sum("load") / SLICE_FEATURES).alias("slices"), count("*").alias("crowd")
    )
    with_counts = staged(skew_join(with_load, counts.filter(col("crowd") > 1), "pivot"))
    labels = connected_components(
        _links(_assign_initial_tiles(with_counts), contents, verify)
    )

    large_neighbourhoods = with_counts.filter(col("slices") > 1)
    if large_neighbourhoods.isEmpty():
        return labels
    assignments = _assign_unresolved_tiles(
        staged(_slice_by_component(large_neighbourhoods, labels))
    )
    merges = connected_components(_links(assignments, contents, verify))
    return staged(relabel(labels, merges, "component").unionByName(merges).distinct())
