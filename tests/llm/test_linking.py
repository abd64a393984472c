"""Tests for tiled linking against known graphs, and weighted overlaps against direct sums."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import merge_linked_groups
from tillcast.llm import linking, overlaps
from tillcast.llm.linking import verified_connected_components, candidate_neighbourhoods
from tillcast.llm.overlaps import WeightedSets
from tillcast.sources.scratch import staged


@pytest.fixture
def seat_counts(monkeypatch):
    """Return a list that records the number of node-to-tile assignments in each pass."""
    counts, original_links = [], linking._links

    def links_spy(assignments, *args):
        counts.append(assignments.count())
        return original_links(assignments, *args)

    monkeypatch.setattr(linking, "_links", links_spy)
    monkeypatch.setattr(linking, "SLICE_NODES", 128)
    return counts


def find_bucket_components(spark, num_nodes, are_linked, room=None):
    """Return one bucket's connected components under ``are_linked``, with node 0 as the pivot."""
    default_columns = dict.fromkeys(
        ["bucket", "size", "room", "members", "oddness", "features"], lit(1)
    )
    nodes = spark.range(num_nodes).toDF("node").withColumns(default_columns)
    entries = staged(nodes if room is None else nodes.withColumn("room", room))

    def verify(tile, pairs):
        return pairs & are_linked(*tile.across(tile.nodes["node"].to_numpy()))

    components = defaultdict(set)
    labels = verified_connected_components(
        candidate_neighbourhoods(entries), entries.select("node", "features"), verify
    )
    for node, component in labels.collect():
        components[component].add(node)
    return set(map(frozenset, components.values()))


def test_large_cluster_is_shuffled_about_once_despite_unlinked_pivot(
    spark, seat_counts
):
    components = find_bucket_components(spark, 20_000, lambda a, b: (a > 0) & (b > 0))
    assert components == {frozenset(range(1, 20_000))}
    assert max(seat_counts) < 22_000


def test_nodes_that_cannot_match_are_pruned_before_tiling(spark, seat_counts):
    room = (col("node") < 100).cast("int")
    assert find_bucket_components(spark, 5000, np.not_equal, room) == {
        frozenset(range(100))
    }
    assert seat_counts == [100]


def test_finds_all_sparse_edges_across_slices(spark, seat_counts):
    def are_linked(a, b):
        return (a * b + a + b) % 1499 == 7

    edges = [pair for pair in combinations(range(1000), 2) if are_linked(*pair)]
    expected = set(
        map(
            frozenset,
            merge_linked_groups({n for edge in edges for n in edge}, edges).values(),
        )
    )
    assert find_bucket_components(spark, 1000, are_linked) == expected


def test_overlaps_of_rare_and_common_features_with_mixed_weights(monkeypatch):
    monkeypatch.setattr(overlaps, "_STEP", 500)
    rng = np.random.default_rng(0)
    feature_mask = rng.random((90, 400)) < rng.random(400) ** 4
    weights = (
        feature_mask * rng.integers(1, 4, feature_mask.shape) * rng.uniform(1, 9, 400)
    )
    sets = WeightedSets(
        *np.nonzero(feature_mask), weights[feature_mask], len(feature_mask)
    )
    left = np.arange(50)[::-1]
    right = np.arange(30, 90)
    expected = np.minimum(weights[left, None], weights[right]).sum(axis=2)
    assert overlaps.weighted_overlaps(
        sets.take(left), sets.take(right)
    ) == pytest.approx(expected)
