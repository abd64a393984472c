"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    documents,
    generate_text,
)
from tillcast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)

QUESTION = " ".join(f"q{n}" for n in range(14))
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION.upper() + " more"),
    (3, "Two-Words"),
    (4, "É"),
    (None, "item without id"),
    (5, None),
    (6, "?!"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    (1, f"{generate_text(30, 1)} {QUESTION} {generate_text(5, 2)}"),
    (2, ",\n".join(QUESTION.upper().split()[2:12])),
    (3, " ".join(QUESTION.split()[:9])),
    (4, "(two words) and two_words, not twowords"),
    (4, "(two words) and two_words, not twowords"),
    (5, "é is not lower-cased like A, but É matches"),
    (None, "an item without ID"),
    (6, f"{generate_text(30_000, 3)} {QUESTION}"),
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK_ITEMS
    ):
        size = min(len(item_words), 10)
        ngrams = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for start in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            hit_positions |= set(range(start, start + size))
            item_ids.add("" if item_id is None else str(item_id))
    return len(words), sorted(hit_positions), sorted(item_ids)


@pytest.fixture(scope="module")
def benchmark(spark):
    return documents(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("max_broadcast_hashes", [1000, 4])
def test_hits_match_brute_force_with_single_or_multiple_broadcasts(
    spark, benchmark, max_broadcast_hashes
):
    result = find_contamination(
        documents(spark, ROWS), benchmark, 10, max_broadcast_hashes
    )
    assert_rows_equal(
        result, [(doc_id, *brute_force_contamination(text)) for doc_id, text in ROWS]
    )


def test_handles_many_hits_on_passage_shared_by_many_items(spark):
    items = [(n, f"{QUESTION} answer{n}") for n in range(5000)] + [(5000, "two words")]
    rows = [
        (1, f"{QUESTION} and " * 4000),
        (2, f"{QUESTION} answer7 two words"),
        (3, "clean"),
    ]
    docs = documents(spark, rows)
    items_df = documents(spark, items, "item_id long, text string")
    hits_by_id = {
        row.doc_id: row for row in find_contamination(docs, items_df).collect()
    }
    assert [len(hits_by_id[doc_id].hit_words) for doc_id in (1, 2, 3)] == [
        14 * 4000,
        17,
        0,
    ]
    for doc_id, count in {1: 5000, 2: 5001, 3: 0}.items():
        assert hits_by_id[doc_id]["items"] == sorted(map(str, range(count)))


def test_drops_only_contaminated_rows(spark, benchmark):
    docs = documents(spark, ROWS)
    clean_rows = [row for row in ROWS if not brute_force_contamination(row[1])[1]]
    assert len(clean_rows) == len(EDGE_CASE_ROWS) + 1
    assert_filtered_rows(drop_contaminated(docs, benchmark), docs, clean_rows)
    assert_filtered_rows(drop_contaminated(docs, benchmark.limit(0)), docs, ROWS)


def test_removes_contaminated_spans_and_preserves_remaining_text(spark, benchmark):
    texts = {
        f" - Before: {QUESTION}! After, TWO words.": " - Before: After, ",
        QUESTION: "",
    }
    docs = documents(spark, [*EDGE_CASE_ROWS, *enumerate(texts)])
    cleaned = remove_contaminated_spans(docs, benchmark)
    assert_filtered_rows(cleaned, docs, [*EDGE_CASE_ROWS, *enumerate(texts.values())])
