"""Tests for near-duplicate clustering against brute force, and weighted MinHash against theory."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import regex

from tests.comparison import assert_rows_equal, query_duckdb
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    chain,
    documents,
    replace_words,
    family,
    merge_linked_groups,
    generate_text,
    generate_templated_pages,
)
from tillcast.llm import linking
from tillcast.llm.components import connected_components
from tillcast.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from tillcast.llm.queries import near_duplicates
from tillcast.llm.weighted_minhash import WeightedSampler, collision_probability


def count_shingles(text):
    words = regex.findall(r"[a-z0-9À-῿⁀-\U0010ffff]+", text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
    )


def weighted_jaccard(*vectors):
    left, right = (Counter(dict(zip(*vector))) for vector in vectors)
    return (left & right).total() / (left | right).total()


def brute_force_near_dedup(rows):
    """Yield ``(doc_id, class_id, class_size, kept)`` for each row using all-pairs comparison."""
    counts = {text: count_shingles(text) for text in {text or "" for _, text in rows}}
    inverted_index = defaultdict(list)
    for text, shingles in counts.items():
        for shingle in shingles:
            inverted_index[shingle].append(text)
    idf = {
        s: 1 + math.log((1 + len(counts)) / (1 + len(texts)))
        for s, texts in inverted_index.items()
    }
    tf_vectors = {
        t: {s: 1 + math.log(n) for s, n in c.items()} for t, c in counts.items()
    }
    tfidf_vectors = {
        t: {s: tf * idf[s] for s, tf in tfs.items()} for t, tfs in tf_vectors.items()
    }
    weightings = [
        (v, {text: sum(v[text].values()) for text in v})
        for v in (tfidf_vectors, tf_vectors)
    ]

    def similarity(a, b, vectors, totals):
        common = vectors[a].keys() & vectors[b].keys()
        overlap = sum(
            min(vectors[a][shingle], vectors[b][shingle]) for shingle in common
        )
        return overlap / (totals[a] + totals[b] - overlap)

    def is_near_duplicate(a, b):
        return any(
            similarity(a, b, *weighting) >= 0.8 - 1e-9 for weighting in weightings
        )

    pairs = {
        pair
        for texts in set(map(tuple, inverted_index.values()))
        for pair in combinations(texts, 2)
    }
    clusters = merge_linked_groups(
        counts, (pair for pair in pairs if is_near_duplicate(*pair))
    )
    for doc_id, text in rows:
        members = [row for row in rows if (row[1] or "") in clusters[text or ""]]
        representative = min(
            members, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        yield doc_id, representative[0], len(members), (doc_id, text) == representative


TEXTS = [
    *family("large", 120),
    *family("small", 8, words=90),
    *chain(14),
    *[generate_text(80, "copied")] * 300,
    replace_words(generate_text(80, "copied"), 40),
    *("Too short.", "too SHORT", "too short too", "***", "***", "###"),
    *[" ".join([generate_text(9, "line")] * repeats) for repeats in (1, 20, 21)],
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS)]


def test_clusters_match_brute_force(spark, configure, many_partitions, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(linking, "SLICE_NODES", 16)
    assert_rows_equal(
        near_duplicate_clusters(documents(spark, ROWS)), brute_force_near_dedup(ROWS)
    )


def test_poor_pivot_does_not_drop_edges_within_bucket(spark, monkeypatch):
    monkeypatch.setattr(WeightedSampler, "bands", lambda *_: [0])
    assert_rows_equal(
        near_duplicate_clusters(documents(spark, ROWS)), brute_force_near_dedup(ROWS)
    )


def test_clusters_templated_pages_without_materializing_all_pairs(spark, monkeypatch):
    rows = list(enumerate(generate_templated_pages(300, words=160, slots=8)))
    assignment_counts = []
    original_links = linking._links
    monkeypatch.setattr(linking, "SLICE_NODES", 128)
    monkeypatch.setattr(
        linking,
        "_links",
        lambda *args: assignment_counts.append(args[0].count())
        or original_links(*args),
    )
    expected = list(brute_force_near_dedup(rows))
    assert_rows_equal(near_duplicate_clusters(documents(spark, rows)), expected)
    assert len({row[1] for row in expected}) == 1
    assert sum(assignment_counts) < 20 * len(rows)


def test_templated_pages_differing_in_many_slots_form_separate_clusters(
    spark, monkeypatch
):
    rows = list(enumerate(generate_templated_pages(300, words=160, slots=13)))
    monkeypatch.setattr(linking, "SLICE_NODES", 128)
    expected = list(brute_force_near_dedup(rows))
    assert_rows_equal(near_duplicate_clusters(documents(spark, rows)), expected)
    assert 1 < len({row[1] for row in expected}) < len(rows)


def test_detects_near_duplicates_regardless_of_cluster_size(spark):
    def make_near_duplicates(seed, count):
        original = generate_text(100, seed)
        return [
            original,
            *(
                replace_words(original, 10 + n % 30, 60, mark=n)
                for n in range(count - 1)
            ),
        ]

    rows = enumerate(
        [*make_near_duplicates("few", 3), *make_near_duplicates("many", 400)]
    )
    clusters = near_duplicate_clusters(documents(spark, rows))
    assert_rows_equal(clusters.filter("kept").select("class_size"), [(3,), (400,)])


def test_keeps_one_row_per_cluster(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(chain(4) * 2)]
    expected = {
        row for row, (*_, is_kept) in zip(rows, brute_force_near_dedup(rows)) if is_kept
    }
    docs = documents(spark, rows)
    assert_filtered_rows(drop_near_duplicates(docs), docs, expected)


def test_report_matches_brute_force_on_realistic_corpus(spark, corpus_dir):
    rows = query_duckdb(corpus_dir, "SELECT doc_id, text FROM documents")
    assert_rows_equal(near_duplicates(spark, corpus_dir), brute_force_near_dedup(rows))


@pytest.mark.parametrize("features", [3, 400])
def test_sample_collision_rate_matches_weighted_jaccard(features):
    rng = np.random.default_rng(features)
    sampler = WeightedSampler(4000)
    hashes = rng.integers(-(2**63), 2**63, features)
    weights = rng.uniform(0.5, 20, features)
    variants = [
        (hashes[::-1], weights[::-1]),
        (hashes, 2 * weights),
        (hashes[1:], weights[:-1]),
    ]
    for variant in variants:
        collisions = sampler.sample(hashes, weights) == sampler.sample(
            *map(np.copy, variant)
        )
        assert collisions.mean() == pytest.approx(
            weighted_jaccard((hashes, weights), variant), abs=0.03
        )


def test_default_bands_give_high_recall_at_threshold():
    config = SimilarityConfig()
    assert collision_probability(config.threshold, config.bands, config.rows) > 0.9999


def test_connected_components_of_long_path_star_and_self_loops(spark):
    path = [(n, n + 1) for n in range(100)]
    star = [(500, n) for n in range(200, 450)]
    edges = [*path, *star, (7, 7), (999, 999)]
    labels = connected_components(spark.createDataFrame(edges, "a long, b long"))
    actual = defaultdict(set)
    for node, component in labels.collect():
        actual[component].add(node)
    expected = merge_linked_groups({node for edge in edges for node in edge}, edges)
    assert len(actual) == 3 and all(
        expected[label] == nodes for label, nodes in actual.items()
    )


def test_connected_cluster_skips_second_weighting_pass(spark, monkeypatch):
    base_text = generate_text(400, "family")
    assignment_dfs = []
    original_links = linking._links
    rows = list(
        enumerate(
            [base_text, *(replace_words(base_text, 200, mark=n) for n in range(39))]
        )
    )
    monkeypatch.setattr(
        linking,
        "_links",
        lambda *args: assignment_dfs.append(args[0]) or original_links(*args),
    )
    clusters = near_duplicate_clusters(documents(spark, rows))
    assert_rows_equal(clusters.filter("kept").select("class_size"), [(len(rows),)])
    assert [df.select("node").distinct().count() for df in assignment_dfs] == [
        len(rows)
    ]
