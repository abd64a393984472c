"""Tests for periodic run detection against brute force, and the NTT against direct sums."""

from fractions import Fraction
from hashlib import sha256
from random import Random

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, query_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.plans import plan_of
from tillcast.llm.ntt import PRIMES, NumberTheoreticTransform, block_occurrences
from tillcast.llm.periodic_runs import RunThresholds, find_runs
from tillcast.llm.queries import read_table, run_summary


def brute_force_runs(text, rule=RunThresholds()):
    """Return the word count, periodic runs and collapsed text by checking every period."""
    words = [word.decode() for word in (text or "").encode().split()]
    word_to_id = {word: word_id for word_id, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    period_by_span = {}
    for period in range(1, len(words) // rule.min_periods + 1):
        matches = word_ids[:-period] == word_ids[period:]
        bounds = np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(
            -1, 2
        )
        min_length = max(rule.min_words, rule.min_periods * period)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + period >= min_length
        ].tolist():
            period_by_span.setdefault((start, end - start + period), period)
    runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(word for n, word in enumerate(words) if n not in dropped),
    )


def expected_summary_row(doc_id, text):
    """Return the expected ``run_summary`` row for a document."""
    _, runs, collapsed = brute_force_runs(text)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    digests = [
        sha256(value.encode()).hexdigest() for value in (serialized_runs, collapsed)
    ]
    return doc_id, len(runs), *top_run_stats, *digests


def nested_repeats(seed):
    """Generate nested repeats of two or three distinct words, with random truncation and noise."""
    rng, words = Random(seed), []
    while len(words) < 300:
        words += rng.choices("abc"[: 2 + seed % 2], k=rng.randint(1, 9))
        suffix = words[-rng.randint(1, len(words)) :]
        words += (suffix * 5)[: rng.randint(len(suffix), 4 * len(suffix))]
    return " ".join(words)


def generate_fibonacci_text(steps):
    """Generate a Fibonacci word, dense in tandem repeats and runs of just over three periods."""
    previous, current = "b", "a"
    for _ in range(steps):
        previous, current = current, current + previous
    return " ".join(current)


def generate_borderline_runs():
    """Yield runs at and one word below the minimum length, across period scales and offsets."""
    for period in [*range(1, 70), 127, 128, 129, 256, 257]:
        for shortfall in (0, 1):
            run = [f"w{n % period}" for n in range(max(24, 3 * period) - shortfall)]
            yield "\t".join([*(f"lead{n}" for n in range(period * 5 % 17)), *run])


TEXTS = [
    *map(nested_repeats, range(150)),
    *generate_borderline_runs(),
    generate_fibonacci_text(16),
    *["ha " * 20] * 3,
    "Ha ha " * 12 + "é é " * 24,
]
ROWS = [*EDGE_CASE_ROWS, *enumerate(TEXTS)]


@pytest.mark.parametrize(
    "rule",
    [RunThresholds(), RunThresholds(1, 3), RunThresholds(13, 4), RunThresholds(100, 3)],
)
def test_runs_match_brute_force(spark, rule):
    expected = [(doc_id, *brute_force_runs(text, rule)) for doc_id, text in ROWS]
    rows = find_runs(documents(spark, ROWS), rule).collect()
    actual = [(*row[:2], list(map(tuple, row.runs)), row.collapsed) for row in rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_detects_and_collapses_nested_runs(spark):
    repeat_unit = "la " * 25 + "oh "
    (row,) = find_runs(
        documents(spark, [(1, f"intro\n{repeat_unit * 3}end")])
    ).collect()
    assert list(map(tuple, row.runs)) == [
        (1, 25, 1),
        (1, 78, 26),
        (27, 25, 1),
        (53, 25, 1),
    ]
    assert row.collapsed == "intro la oh end"


def test_long_single_word_runs_avoid_quadratic_time(spark):
    (row,) = find_runs(documents(spark, [(1, ("a " * 100_000 + "b ") * 3)])).collect()
    assert [run.period for run in row.runs] == [1, 100_001, 1, 1]
    assert row.collapsed == "a b"


def test_summary_on_edge_cases_and_realistic_corpus(spark, corpus_dir):
    assert_rows_equal(
        run_summary(documents(spark, ROWS)),
        [expected_summary_row(*row) for row in ROWS],
    )
    rows = query_duckdb(corpus_dir, "SELECT doc_id, text FROM documents")
    result = run_summary(read_table(spark, corpus_dir, "documents"))
    assert_rows_equal(result, [expected_summary_row(*row) for row in rows])
    assert "Exchange" not in plan_of(result)


def test_empty_table_has_no_runs(spark):
    assert run_summary(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [1, 8, 64])
@pytest.mark.parametrize(("prime", "generator"), PRIMES)
def test_squared_differences_are_exact_modulo_each_prime(prime, generator, size):
    values = np.random.default_rng(size).integers(0, 1 << 28, (3 * size, 5))
    blocks, windows = values[:size], values[size:]
    differences = [(blocks - windows[n : n + size]).astype(object) for n in range(size)]
    expected = [
        ((difference**2).sum(axis=0) % prime).tolist() for difference in differences
    ]
    actual = NumberTheoreticTransform(2 * size, prime, generator).squared_differences(
        blocks, windows
    )
    assert actual.tolist() == expected


def test_sum_divisible_by_one_prime_is_not_a_match():
    prime = PRIMES[0][0]
    first = next(
        n for n in range(45_000) if round((prime - n * n) ** 0.5) ** 2 == prime - n * n
    )
    second = round((prime - first**2) ** 0.5)
    values = np.array([0, 0, first, second, 0, 0, 0, 0])
    actual = block_occurrences(values, np.array([0, 4]), size=2, gap=2)
    assert actual.tolist() == [[False, True], [False, True]]
