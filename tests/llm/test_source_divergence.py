"""Tests for the source divergence audit against a pure-Python reference and a worked example."""

import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, generate_text
from tillcast.llm import source_divergence
from tillcast.llm.source_divergence import (
    AuditConfig,
    audit_sources,
    scaled_proportions,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force_audit(rows, config):
    """Yield the expected audit rows, using Python's arbitrary-precision integers."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def smoothed_proportions(term_counts, vocab):
        total = sum(term_counts[term] + config.smoothing for term in vocab)
        return {
            term: 1 + 10**9 * (term_counts[term] + config.smoothing) // total
            for term in vocab
        }

    def term_divergence(p, q, term):
        return (p[term] - q[term]) ** 2 // (p[term] + q[term])

    for lang, sources in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= config.min_documents
        ]
        source_dists = {
            source: smoothed_proportions(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        lang_dist = smoothed_proportions(sum(sources.values(), Counter()), vocab)
        for source, p in source_dists.items():
            other_sources = source_dists.keys() - {source}
            pairs = {
                o.encode(): sum(
                    term_divergence(p, source_dists[o], term) for term in vocab
                )
                for o in other_sources
            }
            overrepresented = [
                term
                for term in vocab
                if sources[source][term] and p[term] > lang_dist[term]
            ]
            terms = {
                term: term_divergence(p, lang_dist, term) for term in overrepresented
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, config.top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0])
                )[:limit]
                for rank, (item, value) in enumerate(ranked, 1):
                    yield lang, source, part, item.decode(), value, rank


def generate_corpus():
    """Generate skewed sources, identical sources that tie, and languages with no terms or one source."""
    rng = Random(0)
    rows = [(*row, "en", "odd") for row in EDGE_CASE_ROWS]
    for n in range(400):
        source = rng.choice(
            ["big", "big", "big", "Zed", "émile", "\U0001f600", "", None]
        )
        text = generate_text(rng.randint(0, 60), n, SYLLABLES[len(source or "") :][:3])
        rows.append(
            (n, f"{text}, THE the_2Été-été", rng.choice(["en", "de", "", None]), source)
        )
    tied_text = " ".join([*"abcdefghijkl", "～", "\U0001f600"])
    rows += [(1, tied_text, "de", tied_source) for tied_source in ("twin", "～")] * 10
    rows += [(2, "12 34", "xx", source) for source in "abc"] + [(3, None, "en", "mute")]
    return rows + [(4, "only one source", "yy", "a")] * 10


@pytest.mark.parametrize("audit", [AuditConfig(), AuditConfig(2, 1, 3, max_cells=200)])
def test_audit_matches_brute_force(spark, configure, monkeypatch, audit):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(source_divergence, "_SLICE_BYTES", 3000)
    docs = documents(spark, generate_corpus(), SCHEMA)
    assert_rows_equal(
        audit_sources(docs, audit), brute_force_audit(generate_corpus(), audit)
    )


def test_two_source_audit_matches_worked_example(spark):
    docs = documents(
        spark, [(1, "x x x y", "en", "a"), (2, "x y y y", "en", "b")], SCHEMA
    )
    # The smoothed proportions are 5/8 and 3/8 within each source, and 1/2 across the language.
    pair_divergence = 2 * (250_000_000**2 // 1_000_000_002)
    term_divergence = 125_000_000**2 // 1_125_000_002
    expected = [
        ("en", "a", "pair", "b", pair_divergence, 1),
        ("en", "b", "pair", "a", pair_divergence, 1),
        ("en", "a", "term", "x", term_divergence, 1),
        ("en", "b", "term", "y", term_divergence, 1),
    ]
    assert_rows_equal(audit_sources(docs, AuditConfig(min_documents=2)), expected)


def test_empty_or_all_null_tables_return_no_rows(spark):
    for rows in ([], [(None, None, None, None)] * 2):
        assert audit_sources(documents(spark, rows, SCHEMA)).collect() == []


def test_scaled_proportions_are_exact_for_large_counts():
    counts = [2, 10**10 + 1, 7 * 10**14 + 3]
    total = 9 * 10**15
    assert scaled_proportions(np.array(counts), total).tolist() == [
        1 + 10**9 * n // total for n in counts
    ]
