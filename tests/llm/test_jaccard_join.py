"""Test the Jaccard similarity join against a brute-force pairwise comparison of shingle sets."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, query_duckdb
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    chain,
    documents,
    family,
    merge_linked_groups,
    generate_text,
    generate_templated_pages,
)
from tillcast.llm import jaccard_join, link_counts, linking
from tillcast.llm.jaccard_join import JaccardConfig, jaccard_components
from tillcast.llm.queries import NEAR_DUPLICATE_JACCARD, shingle_components


def compute_shingles_and_links(rows, config):
    """Return each distinct text's shingle set and all pairs that meet the Jaccard threshold."""
    shingles = {}
    inverted_index = defaultdict(list)
    width = config.shingle_words
    for text in {text for _, text in rows}:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[text] = {tuple(words[start : start + width]) for start in starts}
        for shingle in shingles[text]:
            inverted_index[shingle].append(text)

    def meets_threshold(a, b):
        return (
            Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
            >= config.threshold
        )

    candidates = {
        pair
        for texts in set(map(tuple, inverted_index.values()))
        for pair in combinations(texts, 2)
    }
    return shingles, [pair for pair in candidates if meets_threshold(*pair)]


def brute_force_components(rows, config=NEAR_DUPLICATE_JACCARD):
    """Yield ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row."""
    shingles, links = compute_shingles_and_links(rows, config)
    components = merge_linked_groups(shingles, links)
    for doc_id, text in rows:
        ids = (
            [n for n, other in rows if other in components[text]]
            if shingles[text]
            else [doc_id]
        )
        yield doc_id, len(shingles[text]), min(set(ids) - {None}, default=None), len(
            ids
        )


def brute_force_with_link_counts(rows, config):
    """Return ``brute_force_components`` rows, each with the number of other rows it links to."""
    (shingles, links), text_counts = compute_shingles_and_links(rows, config), Counter(
        text for _, text in rows
    )
    degrees = {
        text: text_counts[text] - 1 if shingles[text] else 0 for text in shingles
    }
    for a, b in links:
        degrees[a] += text_counts[b]
        degrees[b] += text_counts[a]
    return [
        (*result, degrees[text])
        for result, (_, text) in zip(brute_force_components(rows, config), rows)
    ]


def excerpts(count):
    """Generate overlapping excerpts of one text, with varying lengths and no unshared shingles."""
    rng = Random(1)
    words = generate_text(120, "excerpts").split()
    return [
        " ".join(words[rng.randint(0, 40) : rng.randint(80, 120)]) for _ in range(count)
    ]


TEXTS = [
    *family("large", 120),
    *family("small", 8, words=90),
    *chain(14),
    *excerpts(30),
    *generate_templated_pages(60, words=120, slots=8),
    *[generate_text(80, "copied")] * 300,
    *("Too short", "too\tSHORT", "too short too", "too short.", "É", "é", "\x00a", "a"),
    *[" ".join([generate_text(9, "line")] * repeats) for repeats in (1, 20, 21)],
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS)]


@pytest.mark.parametrize(
    "rule", [NEAR_DUPLICATE_JACCARD, JaccardConfig(), JaccardConfig(Fraction(1), 1)]
)
def test_components_match_brute_force(spark, rule):
    assert_rows_equal(
        jaccard_components(documents(spark, ROWS), rule),
        brute_force_components(ROWS, rule),
    )


def test_small_slices_and_hash_collisions_do_not_affect_results(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(linking, "SLICE_NODES", 16)
    monkeypatch.setattr(
        jaccard_join, "scramble", lambda hashes: hashes & np.uint64(0xFFF << 20)
    )
    assert_rows_equal(
        jaccard_components(documents(spark, ROWS), NEAR_DUPLICATE_JACCARD),
        brute_force_components(ROWS),
    )


@pytest.mark.parametrize(
    ("rule", "slice_nodes"), [(NEAR_DUPLICATE_JACCARD, 1024), (JaccardConfig(), 16)]
)
def test_every_link_is_counted_once(spark, monkeypatch, rule, slice_nodes):
    monkeypatch.setattr(link_counts, "SLICE_NODES", slice_nodes)
    expected = brute_force_with_link_counts(ROWS, rule)
    assert any(0 < n_links < size - 1 for *_, size, n_links in expected)
    assert_rows_equal(
        jaccard_components(documents(spark, ROWS), rule, count_links=True), expected
    )


def test_count_links_handles_empty_input(spark):
    assert_rows_equal(jaccard_components(documents(spark, []), count_links=True), [])


def test_similarity_threshold_is_inclusive(spark):
    def build_text(count, prefix):
        return " ".join(f"{prefix}{n}" for n in range(count))

    text_specs = [(23, "a"), (20, "a"), (24, "b"), (20, "b")]
    docs = documents(spark, enumerate(build_text(*spec) for spec in text_specs))
    expected = [(0, 20, 0, 2), (1, 17, 0, 2), (2, 21, 2, 1), (3, 17, 3, 1)]
    assert_rows_equal(jaccard_components(docs, NEAR_DUPLICATE_JACCARD), expected)


def test_components_match_brute_force_on_realistic_corpus(spark, corpus_dir):
    rows = query_duckdb(corpus_dir, "SELECT doc_id, text FROM documents")
    assert_rows_equal(
        shingle_components(spark, corpus_dir), brute_force_components(rows)
    )


def test_rejects_inexact_float_threshold():
    with pytest.raises(ValueError, match="Fraction"):
        JaccardConfig(0.85)
