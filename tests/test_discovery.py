"""Tests for candidate key and foreign key discovery against brute-force search."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal, connect_duckdb
from tests.plans import record_reads, record_repartitions
from tillcast import skew
from tillcast.operators import discovery
from tillcast.operators.discovery import discover_foreign_keys, find_minimal_keys
from tillcast.plans.profiling import discovered_keys, discovered_references
from tillcast.sources.schemas import BUSINESS_TABLES, TABLES, empty_frame


def load_distinct_tables(data_dir):
    """Return each table's column names and distinct rows, keyed by table name."""
    connection = connect_duckdb(data_dir)
    tables = {
        name: connection.view(name) for name in (*BUSINESS_TABLES, "stockout_periods")
    }
    return {
        name: (table.columns, set(table.fetchall())) for name, table in tables.items()
    }


def is_unique(rows, column_indices):
    seen = set()
    for count, row in enumerate(rows, 1):
        seen.add(tuple(row[i] for i in column_indices))
        if len(seen) < count:
            return False
    return bool(rows)


def brute_force_candidate_keys(columns, rows):
    keys = []
    for size in range(1, len(columns) + 1):
        for indices in combinations(range(len(columns)), size):
            if not any(key <= set(indices) for key in keys) and is_unique(
                rows, indices
            ):
                keys.append(set(indices))
                null_key_count = sum(
                    any(row[i] is None for i in indices) for row in rows
                )
                yield ",".join(columns[i] for i in indices), size, len(
                    rows
                ), null_key_count


def brute_force_foreign_keys(tables):
    value_counts = {
        (table, column): Counter(row[i] for row in rows if type(row[i]) in (int, str))
        for table, (columns, rows) in tables.items()
        for i, column in enumerate(columns)
    }
    for child, parent in permutations(filter(value_counts.get, value_counts), 2):
        fk_counts, pk_counts = value_counts[child], value_counts[parent]
        if child[0] != parent[0] and len(pk_counts) == pk_counts.total():
            matched = sum(fk_counts[v] for v in pk_counts)
            orphans = len(fk_counts.keys() - pk_counts.keys())
            if 100 * matched >= 95 * fk_counts.total():
                yield *child, *parent, fk_counts.total(), matched, orphans, matched / fk_counts.total()


def test_candidate_and_foreign_keys_match_brute_force_for_all_tables(spark, data_dir):
    tables = load_distinct_tables(data_dir)
    keys = [
        (name, *key)
        for name, table in tables.items()
        for key in brute_force_candidate_keys(*table)
    ]
    assert_rows_equal(discovered_keys(spark, data_dir), keys)
    assert_rows_equal(
        discovered_references(spark, data_dir), brute_force_foreign_keys(tables)
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_finds_composite_keys_despite_biased_sample_and_hash_collisions(
    spark, monkeypatch, colliding
):
    rng = Random(0)
    texts = [None, "", "a", "A", "a ", "x" * 99, "x" * 100]
    rows = [
        (*rng.choices(texts, k=2), *rng.choices([None, *range(40)], k=3), n % 149)
        for n in range(150)
    ]
    if colliding:
        original_hashed = discovery._hashed
        weak_hash = col("hash") % 50
        monkeypatch.setattr(
            discovery,
            "_hashed",
            lambda *a: original_hashed(*a).withColumn("hash", weak_hash),
        )
        monkeypatch.setattr(discovery, "_EXAMPLES", 2)
    df = spark.createDataFrame(
        rows * 2, "row string, `a.b` string, x int, y int, z int, n int"
    )
    assert_rows_equal(
        find_minimal_keys(df, trial_rows=20),
        brute_force_candidate_keys(df.columns, set(rows)),
    )


def test_every_column_is_a_key_for_single_distinct_row(spark):
    df = spark.createDataFrame([(1, None)] * 3, "a int, b string")
    assert_rows_equal(find_minimal_keys(df), [("a", 1, 1, 0), ("b", 1, 1, 1)])


def test_foreign_keys_require_minimum_coverage_and_compatible_types(spark):
    child_rows = [
        (n / 2, n if n < 19 else 77, n if n < 18 else 77, "1") for n in range(20)
    ]
    tables = {
        "parent": spark.range(19).union(spark.range(19)),
        "child": spark.createDataFrame(
            child_rows, "n double, just byte, under long, text string"
        ),
        "other": spark.range(19).select(col("id").cast("double")),
    }
    expected = [
        ("child", "just", "parent", "id", 20, 19, 1, 0.95),
        ("parent", "id", "child", "just", 19, 19, 0, 1.0),
    ]
    assert_rows_equal(discover_foreign_keys(tables), expected)


def test_non_unique_candidates_are_pruned_before_full_shuffle(spark, monkeypatch):
    input_df = spark.range(100_000).selectExpr("id", "id % 99000 AS nearly")
    calls = []
    original_refutations = discovery._refutations

    def spy_refutations(df, candidates, step=1):
        calls.append((df.count(), step, list(candidates)))
        return original_refutations(df, candidates, step)

    monkeypatch.setattr(discovery, "_refutations", spy_refutations)
    assert [
        key.key_columns for key in discovery.find_minimal_keys(input_df, 200).collect()
    ] == ["id"]
    full_pass_candidates = [
        keys for count, step, keys in calls if (count, step) == (100_000, 1)
    ]
    assert full_pass_candidates == [[frozenset([0])]]


def test_rows_and_hashes_are_grouped_in_bounded_partitions(spark, monkeypatch):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50_000)
    df = spark.range(50_000 * num_partitions).selectExpr("id")
    calls = record_repartitions(monkeypatch)
    keys = find_minimal_keys(df.selectExpr("id", "id % 7 AS weekday"))
    assert_rows_equal(keys, [("id", 1, 50_000 * num_partitions, 0)])
    assert {(num_partitions, "c0"), (num_partitions, "candidate", "hash")} <= set(calls)


def test_row_count_does_not_rescan_materialized_rows(spark, monkeypatch):
    df = spark.range(5_000).selectExpr("id", "nullif(id % 7, 0) AS weekday")
    reads = record_reads(monkeypatch)
    assert find_minimal_keys(df, trial_rows=200).collect() == [("id", 1, 5_000, 0)]
    # One read each for the initial sample, candidate pruning and full validation.
    assert reads.count(reads[0]) == 3


def test_empty_placeholder_for_missing_table_has_no_keys(spark):
    assert (
        find_minimal_keys(
            empty_frame(spark, TABLES["stockout_periods"].schema)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None, None)],
        [(n or None, n % 2 or None, n % 3 or None) for n in range(30)],
        [(n // 5 or None, n % 5 or None, n % 2 or None) for n in range(30)],
        [(n % 2 or None, n % 3 or None, n % 5) for n in range(30)],
    ],
    ids=[
        "empty",
        "only nulls",
        "in one column",
        "in some columns",
        "in all that have nulls",
    ],
)
def test_null_key_rows_count_once_despite_duplicates_and_multiple_nulls(spark, rows):
    df = spark.createDataFrame(rows * 2, "rows int, c0 int, other int")
    assert_rows_equal(
        find_minimal_keys(df, trial_rows=5),
        brute_force_candidate_keys(df.columns, set(rows)),
    )
