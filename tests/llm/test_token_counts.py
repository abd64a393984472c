"""Test token counts against another tokenizer library's offsets and per-character attribution."""

import os
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal, query_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tillcast.llm.queries import paragraph_token_counts
from tillcast.llm.token_counts import (
    allocate_tokens,
    count_field_tokens,
    count_paragraph_tokens,
)

ATTRIBUTION_RULES = {
    "first": min,
    "last": max,
    "largest": lambda overlap: max(overlap, key=overlap.get),
}


@pytest.fixture(scope="module")
def tokenizer():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    reference_tokenizer.encode_special_tokens = True
    reference_tokenizer.post_processor = None
    return reference_tokenizer


def brute_force_token_counts(tokenizer, sections, separator, rule):
    section_ids = [
        i
        for n, section in enumerate(sections)
        for i in [n] * len(section) + [None] * len(separator)
    ]
    offsets = tokenizer.encode(
        separator.join(sections), add_special_tokens=False
    ).offsets
    overlaps = [
        Counter(i for i in section_ids[a:b] if i is not None) for a, b in offsets
    ]
    counts = Counter(
        ATTRIBUTION_RULES[rule](overlap) for overlap in overlaps if overlap
    )
    n_crossing = sum(len(o) > 1 for o in overlaps)
    n_outside = sum(not o for o in overlaps)
    return (
        len(offsets),
        n_crossing,
        n_outside,
        [counts[n] for n in range(len(sections))],
    )


def figures(counts_df):
    return counts_df.select(
        "doc_id", "n_tokens", "n_crossing", "n_outside", "sections.n_tokens"
    )


def test_counts_paragraph_tokens_for_edge_case_rows(spark, tokenizer):
    rows = [*EDGE_CASE_ROWS, (1, "\n\nOne 😀.\n\n\ntwo <|endoftext|>  \n  三\n")]
    paragraphs = [
        (doc_id, re.findall(r"[^\n]+\n*|\n+", text or "")) for doc_id, text in rows
    ]
    expected = [
        (doc_id, *brute_force_token_counts(tokenizer, p, "", "largest"))
        for doc_id, p in paragraphs
    ]
    counts_df = count_paragraph_tokens(documents(spark, rows))
    assert_rows_equal(figures(counts_df), expected)
    (sections,) = counts_df.filter("doc_id = 1").select("sections").first()
    assert [section.name for section in sections] == ["0", "1", "2", "3"]
    assert [(s.start, s.end) for s in sections] == [(0, 2), (2, 11), (11, 31), (31, 35)]


@pytest.mark.parametrize(
    ("rule", "separator"),
    [*[(rule, "") for rule in ATTRIBUTION_RULES], ("first", " | ")],
)
def test_tokens_spanning_fields_follow_attribution_rule(
    spark, tokenizer, rule, separator
):
    rows = [
        (1, "an i", "nformat", "ion age"),
        (2, "wo", None, "rd"),
        (3, None, "", None),
    ]
    records_df = documents(
        spark, rows, "doc_id long, title string, `x.y` string, text string"
    )
    counts_df = count_field_tokens(
        records_df, ["title", "x.y", "text"], separator, rule=rule
    )
    expected = [
        (
            doc_id,
            *brute_force_token_counts(
                tokenizer, [field or "" for field in fields], separator, rule
            ),
        )
        for doc_id, *fields in rows
    ]
    assert_rows_equal(figures(counts_df), expected)
    assert expected[0][2:4] == ((0, 2) if separator else (1, 0))


@pytest.mark.parametrize(("rule", "owner"), [("first", 0), ("largest", 1), ("last", 2)])
def test_attribution_rules_assign_expected_section(rule, owner):
    tokens = np.array([[0, 1, 7], [1, 7, 9]])
    sections = np.array([[0, 2, 5], [2, 5, 7]])
    section_ids, overlap_counts = allocate_tokens(tokens, sections, rule)
    assert (section_ids.tolist(), overlap_counts.tolist()) == (
        [0, owner, -1],
        [1, 3, 0],
    )


def test_counts_tokens_in_very_long_whitespace_run(spark):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "repeat(' ', 1200000) || 'x' AS text"
    )
    assert count_paragraph_tokens(docs_df).first().n_tokens == 1_200_000


def test_rejects_unknown_attribution_rule(spark):
    with pytest.raises(ValueError, match="rule must be"):
        count_paragraph_tokens(documents(spark, []), rule="halves")


def test_report_matches_brute_force_on_realistic_corpus(spark, tokenizer, corpus_dir):
    expected = []
    for doc_id, text in query_duckdb(
        corpus_dir, "SELECT doc_id, coalesce(text, '') FROM documents"
    ):
        paragraphs = re.findall(r"[^\n]+\n*|\n+", text)
        n_tokens, n_crossing, _, section_counts = brute_force_token_counts(
            tokenizer, paragraphs, "", "largest"
        )
        expected.append(
            (
                doc_id,
                n_tokens,
                n_crossing,
                list(accumulate(map(len, paragraphs))),
                section_counts,
            )
        )
    assert_rows_equal(paragraph_token_counts(spark, corpus_dir), expected)


def test_unset_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        count_paragraph_tokens(documents(spark, [(1, "text")]))
