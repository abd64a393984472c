"""Tests for source mixing: targets, apportionment and blocks against reference definitions."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from tests.comparison import assert_rows_equal, query_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tillcast.llm.apportionment import allocate_sainte_lague
from tillcast.llm.documents import document_key
from tillcast.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tillcast.llm.queries import source_mix

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 12 + ["B", "B", "a", "é", "é", "é", "😀", "😀", "￮", None, None]
ROWS = [
    *[
        (n, generate_text(20 + n % 90, n), SOURCES[n % len(SOURCES)])
        for n in range(600)
    ],
    *[(*row, "odd") for row in EDGE_CASE_ROWS],
    (700, "tiny source", "A"),
    (701, None, "wordless"),
]
MIX = MixConfig(budget=1.5, max_repeats=2, block_words=16, shard_words=5000)


def count_words(text):
    return len((text or "").encode().split())


def expected_targets(rows=ROWS):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_words(text)
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}, {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            n: 2 * sizes[n]
            for n, weight in weights.items()
            if weight * scale > 2 * sizes[n]
        }
        if not capped:
            return sizes, targets | {
                name: weight * scale for name, weight in weights.items()
            }
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def reference_sainte_lague(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[
            max(range(len(votes)), key=lambda p: Fraction(votes[p], 2 * seats[p] + 1))
        ] += 1
    return seats


def test_sainte_lague_allocation_matches_reference(spark, many_partitions):
    rng = Random(3)
    elections = [([53, 24, 23], 7), ([5, 5, 5], 4), ([1], 0), ([1000] + [1] * 40, 30)]
    elections += [
        (rng.sample(range(1, 500), n), rng.randrange(200)) for n in range(1, 25)
    ]
    rows = [
        (election, party, votes[party], total_seats, seats)
        for election, (votes, total_seats) in enumerate(elections)
        for party, seats in enumerate(reference_sainte_lague(votes, total_seats))
    ]
    parties = spark.createDataFrame(
        rows, "election int, party int, votes long, house long, x int"
    )
    assert_rows_equal(
        allocate_sainte_lague(parties.drop("x"), "party", ["election"]), rows
    )


@pytest.fixture(scope="module")
def plan(spark):
    return plan_mix(
        documents(spark, ROWS, SCHEMA), cyclic_weights([5, 2, 1]), MIX
    ).collect()


def test_each_source_is_within_two_blocks_of_target(plan):
    sizes, targets = expected_targets()
    assert Counter((r.doc_id, r.size) for r in plan) == Counter(
        (i, count_words(t)) for i, t, _ in ROWS
    )
    sampled_counts = Counter()
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        positions = [
            (s.copy, w) for s in row.spans for w in range(s.start, s.start + s.words)
        ]
        assert len(set(positions)) == len(positions) == row.taken
        assert all(
            copy in (0, 1) and 0 <= offset < row.size for copy, offset in positions
        )
        sampled_counts[row.source] += row.taken
    assert sampled_counts == pytest.approx(targets, abs=2 * MIX.block_words)
    assert (
        sampled_counts["A"] == 4
        and len({row.shard for row in plan if row.source == "hot"}) > 3
    )


def test_plan_does_not_depend_on_row_order_or_partitions(spark, plan, many_partitions):
    docs = documents(spark, ROWS[::-1], SCHEMA).repartition(7)
    assert_rows_equal(plan_mix(docs, cyclic_weights([5, 2, 1]), MIX), plan)


def test_mixed_corpus_has_one_row_per_contiguous_span(spark, plan):
    docs = documents(spark, ROWS, SCHEMA)
    keyed_rows = docs.select(document_key(), "text").collect()
    text_by_key = {tuple(key): text for key, text in keyed_rows}
    expected = Counter()
    for row in plan:
        words = text_by_key[tuple(row.document)].split() if row.spans else []
        for copy, start, count in row.spans:
            expected[row.doc_id, copy, start, *words[start : start + count]] += 1
    mixed_df = mix_documents(docs, cyclic_weights([5, 2, 1]), MIX)
    assert mixed_df.columns == docs.columns
    actual = Counter(
        (r.doc_id, r["copy"], r.first_word, *r.text.split()) for r in mixed_df.collect()
    )
    assert actual == expected
    partial_doc_counts = Counter(
        (r.source, r.shard) for r in plan if any(s.words < r.size for s in r.spans)
    )
    assert 0 < max(partial_doc_counts.values()) <= 2


def test_span_wrapping_around_one_document_yields_two_rows(spark):
    docs = documents(spark, [(1, " ".join(map(str, range(1600))), "x")], SCHEMA)
    rows = mix_documents(
        docs, named_weights({"x": 1}), MixConfig(budget=0.99)
    ).collect()
    spans = sorted([int(word) for word in row.text.split()] for row in rows)
    assert [len(spans), spans[1][0] - spans[0][-1] - 1] == [2, 16]
    assert all(span == list(range(span[0], span[-1] + 1)) for span in spans)


def test_report_meets_targets_on_realistic_corpus(spark, corpus_dir):
    rows = query_duckdb(corpus_dir, "SELECT doc_id, text, source FROM documents")
    (sizes, targets), report_df = expected_targets(rows), source_mix(spark, corpus_dir)
    expected = [
        (n, count_words(text), sizes[name], float(targets[name]))
        for n, text, name in rows
    ]
    assert_rows_equal(
        report_df.select("doc_id", "size", "source_size", "target"), expected
    )
    assert report_df.filter("taken > 2 * size").isEmpty()
    sampled_counts = dict(report_df.groupBy("source").sum("taken").collect())
    assert sampled_counts == pytest.approx(targets, abs=2 * MixConfig.block_words)


def test_excess_budget_caps_named_sources_at_max_repeats(spark):
    docs = documents(
        spark, [(1, "a b", "x"), (2, "c", None), (3, "d e f", "unnamed")], SCHEMA
    )
    plan_df = plan_mix(
        docs, named_weights({"x": 1, None: 3}), MixConfig(budget=9, max_repeats=3)
    )
    expected = [(1, 6.0, 6), (2, 3.0, 3), (3, 0.0, 0)]
    assert_rows_equal(plan_df.select("doc_id", "target", "taken"), expected)


def test_document_in_multiple_sources_is_sampled_per_source(spark):
    rows = [(1, "a b", source) for source in ("unnamed", "x", "x", None)]
    mixed_df = mix_documents(
        documents(spark, rows, SCHEMA), named_weights({"x": 1, None: 1})
    )
    assert_rows_equal(mixed_df.select("doc_id", "text", "source"), rows[1:])
