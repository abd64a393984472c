"""Test BWT merging against sorted suffixes, and span removal against brute-force window counts."""

from collections import Counter
from hashlib import sha256
from itertools import accumulate, groupby, takewhile

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal, query_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, documents, replace_words, generate_text
from tillcast.llm import bwt
from tillcast.llm.queries import repeated_passages
from tillcast.llm.substring_dedup import remove_duplicate_substrings, repeated_spans

STRINGS = st.lists(st.lists(st.integers(1, 3), max_size=14), min_size=1, max_size=4)
BYTES = st.lists(st.sampled_from(b"\x00a\xff"), min_size=1)


def brute_force_substring_dedup(texts, min_bytes):
    """Yield the size, maximal removed spans and remaining bytes of each text."""
    counts = Counter(
        hash(t[i : i + min_bytes]) for t in texts for i in range(len(t) - min_bytes + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text) + 1, bool)
        for start in range(len(text) - min_bytes + 1):
            if counts[hash(text[start : start + min_bytes])] > 1:
                removed_mask[start : start + min_bytes] = True
        boundaries = np.flatnonzero(np.diff(removed_mask, prepend=False)).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~removed_mask[:-1]].tobytes()
        yield len(text), list(zip(boundaries[::2], boundaries[1::2])), retained_bytes


def assert_matches_brute_force(result_df, rows, min_bytes):
    reference = brute_force_substring_dedup(
        [(text or "").encode() for _, text in rows], min_bytes
    )
    actual_df = result_df.selectExpr(
        "doc_id", "n_bytes", "spans.start", "spans.end", "hex(kept)"
    )
    expected = [
        (
            doc_id,
            size,
            [a for a, _ in spans],
            [b for _, b in spans],
            retained_bytes.hex().upper(),
        )
        for (doc_id, _), (size, spans, retained_bytes) in zip(
            rows, reference, strict=True
        )
    ]
    assert_rows_equal(actual_df, expected)


@given(st.lists(STRINGS, min_size=1, max_size=4), st.integers(1, 16))
@settings(max_examples=300, deadline=None)
def test_merging_shards_matches_full_suffix_sort(shards, depth):
    texts = [
        np.array([s for string in shard for s in (*string, 0)], np.uint8)
        for shard in shards
    ]
    shard_offsets = accumulate(map(len, texts), initial=0)
    merged = bwt.merge(list(map(bwt.transform, texts, shard_offsets)), depth)
    text = np.concatenate(texts).tolist()
    suffixes = [list(takewhile(bool, text[p:]))[:depth] for p in merged.positions]
    assert sorted(merged.positions) == list(range(len(text)))
    assert suffixes == sorted(suffixes)
    assert merged.symbols.tolist() == [
        text[position - 1] for position in merged.positions
    ]
    for previous, suffix, lcp in zip([[], *suffixes], suffixes, merged.lcp):
        assert lcp == len(
            list(takewhile(lambda pair: pair[0] == pair[1], zip(previous, suffix)))
        )


@given(st.lists(st.tuples(BYTES, st.integers(1, 2)), min_size=1), st.integers(1, 6))
@settings(max_examples=200, deadline=None)
def test_repeated_spans_handles_duplicate_counts_and_arbitrary_bytes(
    string_counts, min_bytes
):
    strings = [bytes(string) for string, _ in string_counts]
    counts = [n for _, n in string_counts]
    actual_spans = sorted(
        zip(*repeated_spans(pa.array(strings), np.array(counts), min_bytes))
    )
    covered_offsets = {
        row: {offset for _, start, end in spans for offset in range(start, end)}
        for row, spans in groupby(actual_spans, lambda span: span[0])
    }
    duplicates = [string for string, n in zip(strings, counts) if n > 1]
    for row, (_, spans, _) in zip(
        range(len(strings)),
        brute_force_substring_dedup(strings + duplicates, min_bytes),
    ):
        assert covered_offsets.get(row, set()) == {
            offset for a, b in spans for offset in range(a, b)
        }


def test_handles_boundaries_overlaps_and_edge_case_rows(spark):
    source = generate_text(400, "source", "abcdefghijklmnop")
    at_threshold = source[:200]
    below_threshold = source[200:399]
    first = source[400:600]
    second = source[600:800]
    texts = [
        *[
            f"{delimiter}{at_threshold}{delimiter}{below_threshold}{delimiter}"
            for delimiter in "<>"
        ],
        *(first + second, f"[{first}]{second}["),
        *(source[800:950], source[950:1100], source[800:1100]),
        *("x" * 200, "y" * 201, "z" * 70_000, "ab" * 101, source[1100:1190] * 4),
        *[f"{accent}{source[1200:1450]}" for accent in "éũ"],
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, rows)), rows, 200
    )


def test_splitting_skewed_anchors_preserves_results(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passage = generate_text(30, "passage")
    line = generate_text(4, "line")
    texts = [passage] * 300 + [
        replace_words(passage, n % 30, mark=n) for n in range(90)
    ]
    texts += [
        f"{generate_text(6, n)} {line} {generate_text(6, -n)}" for n in range(300)
    ]
    rows = list(enumerate(texts))
    result_df = remove_duplicate_substrings(
        documents(spark, rows), min_bytes=40, max_variants=3
    )
    assert_matches_brute_force(result_df, rows, 40)


def test_heavily_duplicated_row_does_not_cause_join_explosion(spark):
    rows = [
        *[(None, generate_text(80, "flood"))] * 20_000,
        (1, generate_text(80, "apart")),
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(documents(spark, rows)), rows, 200
    )


def test_detects_duplicate_rows_with_skewed_anchors(spark):
    line = generate_text(4, "line")
    rows = [
        (n, f"{generate_text(2, n)} {line} {generate_text(2, -n)}") for n in range(40)
    ]
    rows += [rows[3], *[rows[7]] * 5]
    result_df = remove_duplicate_substrings(
        documents(spark, rows), min_bytes=40, max_variants=1
    )
    assert_matches_brute_force(result_df, rows, 40)


def test_report_matches_brute_force_on_realistic_corpus(spark, corpus_dir):
    rows = query_duckdb(
        corpus_dir, "SELECT doc_id, encode(coalesce(text, '')) FROM documents"
    )
    reference = brute_force_substring_dedup([text for _, text in rows], 200)
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, _), (size, spans, retained_bytes) in zip(
            rows, reference, strict=True
        )
    ]
    assert_rows_equal(repeated_passages(spark, corpus_dir), expected)


def test_rejects_zero_min_bytes(spark):
    with pytest.raises(ValueError):
        remove_duplicate_substrings(documents(spark, []), min_bytes=0)
