"""Count the rows linked to each node without materializing a row per pair.

Links never cross components, so each neighbourhood from ``linking`` is partitioned by component
and unlinked nodes are excluded. Each group is split into bounded-size slices, and each tile (a pair
of slices) emits one partial sum per node. Two nodes may share many neighbourhoods. The pair is
assigned to the one with the smallest pivot, so it is verified and counted exactly once.

Connected components need only a spanning forest, but counting needs every link. The cost is
therefore quadratic in a cluster's distinct texts, and the number of tasks grows at the same rate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)

from tillcast.llm.documents import skew_join
from tillcast.llm.linking import SLICE_FEATURES, SLICE_NODES, Tile, VerifyFn
from tillcast.llm.overlaps import WeightedSets, weighted_overlaps
from tillcast.session import shuffle_partitions
from tillcast.sources.scratch import staged

_COMPONENT_KEYS = ("pivot", "component")
_TILE_KEYS = (*_COMPONENT_KEYS, "row", "column")


def _pieces(
    members: DataFrame, components: DataFrame, contents: DataFrame
) -> DataFrame:
    """Return a row per linked node and pivot, with its ``earlier`` pivots and maximum ``room``."""
    load = greatest("features", lit(SLICE_FEATURES // SLICE_NODES)).alias("load")
    nodes = members.groupBy("node").agg(
        sort_array(collect_list("pivot")).alias("pivots"),
        F.min("size").alias("size"),
        F.max("room").alias("room"),
    )
    return (
        nodes.join(components, "node")
        .join(contents.select("node", load), "node")
        .select("*", posexplode("pivots").alias("place", "pivot"))
        .withColumn("earlier", F.slice("pivots", 1, col("place")))
        .drop("pivots", "place")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each node to every tile of its slice, flagged as ``left``, ``right`` or both."""
    group_sizes = members.groupBy(*_COMPONENT_KEYS).agg(
        ceil(F.sum("load") / SLICE_FEATURES).alias("slices"), count("*").alias("crowd")
    )
    slice_id = pmod(xxhash64("node"), "slices")
    return (
        skew_join(members, group_sizes.filter(col("crowd") > 1), *_COMPONENT_KEYS)
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .withColumns(
            {"row": least(slice_id, "other"), "column": greatest(slice_id, "other")}
        )
        .withColumns(
            {"left": slice_id == col("row"), "right": slice_id == col("column")}
        )
        .select(*_TILE_KEYS, "left", "right", "node", "rows", "size", "room", "earlier")
    )


def _owned_candidate_pairs(tile: Tile) -> np.ndarray:
    """Return a mask of size-compatible pairs, deduplicated within and across tiles."""
    left_size, right_size = tile.across(tile.nodes["size"].to_numpy())
    left_limit, right_limit = tile.across(tile.nodes["room"].to_numpy())
    earlier = WeightedSets.of(tile.nodes["earlier"])
    shares_earlier_pivot = (
        weighted_overlaps(earlier.take(tile.left), earlier.take(tile.right)) > 0
    )
    candidates = (
        (left_size <= right_limit) & (right_size <= left_limit) & ~shares_earlier_pivot
    )
    if tile.nodes["row"][0] == tile.nodes["column"][0]:
        return np.triu(candidates, 1)
    return candidates


def linked_rows(
    members: DataFrame, components: DataFrame, contents: DataFrame, verify: VerifyFn
) -> DataFrame:
    """Return each ``node`` with ``linked_rows``, the sum of ``rows`` over its adjacent nodes.

    ``members``, ``contents`` and ``verify`` are the arguments to ``verified_connected_components``.
    ``components`` is its result, plus the number of ``rows`` that each node represents.
    """

    def count_linked_rows(nodes: pa.Table) -> pa.Table:
        tile = Tile(
            nodes,
            *(np.flatnonzero(nodes[side].to_numpy()) for side in ("left", "right"))
        )
        candidates = _owned_candidate_pairs(tile)
        row_counts = nodes["rows"].to_numpy()
        links = verify(tile, candidates) if candidates.any() else candidates
        sums = np.zeros_like(row_counts)
        sums[tile.left] += links @ row_counts[tile.right]
        sums[tile.right] += row_counts[tile.left] @ links
        return pa.table({"node": nodes["node"], "linked_rows": sums}).filter(sums > 0)

    assignments = staged(_assign_tiles(staged(_pieces(members, components, contents))))
    num_partitions = shuffle_partitions(members.sparkSession)
    tiles = skew_join(assignments, contents, "node").repartition(
        num_partitions, *_TILE_KEYS
    )
    partial_sums = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        count_linked_rows, "node long, linked_rows long"
    )
    return partial_sums.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
