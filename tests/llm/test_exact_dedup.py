"""Test the digest index: survivor selection, incremental deduplication and join plans."""

import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import create_map

from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, assert_filtered_rows, documents
from tests.plans import plan_of
from tillcast.llm.exact_dedup import DigestIndex, drop_exact_duplicates


def add_and_get_decisions(index, docs):
    return index.add(docs).select("doc_id", "keep_id", "group_size", "kept")


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, tmp_path):
    rows = [
        (1, "a😀"),
        (5, "a\t😀"),
        (4, " a😀"),
        (None, "a😀\n"),
        (6, "A😀"),
        (7, "a 😀"),
    ]
    result = DigestIndex(spark, tmp_path).add(documents(spark, rows)).drop("document")
    shared_digest, upper_digest, nbsp_digest = (
        sha256(t.encode()).hexdigest() for t in ("a😀", "A😀", "a 😀")
    )
    group = [(doc_id, 4, 4, doc_id == 4, shared_digest) for doc_id in (1, 5, 4, None)]
    assert_rows_equal(
        result, [*group, (6, 6, 1, True, upper_digest), (7, 7, 1, True, nbsp_digest)]
    )


def test_deduplicates_edge_case_rows_to_one_row_per_text(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    expected = {(doc_id, text) for doc_id, text in EDGE_CASE_ROWS if text}
    assert_filtered_rows(
        drop_exact_duplicates(docs, DigestIndex(spark, tmp_path)), docs, expected
    )


def test_reopened_index_deduplicates_batches_idempotently(spark, tmp_path):
    index_dir = tmp_path / "it's an index"
    DigestIndex(spark, index_dir, buckets=3).add(
        documents(spark, [(10, "old"), (11, "other")])
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, index_dir, buckets=50)
    batch = documents(spark, [(1, "o l d"), (2, "new"), (3, "new")])
    for _ in range(2):
        assert_rows_equal(
            add_and_get_decisions(index, batch),
            [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)],
        )
    assert index.buckets == 3
    assert_rows_equal(index.entries().select("keep_id"), [(10,), (11,), (2,)])


def test_drops_text_indexed_by_another_batch_regardless_of_id(spark, tmp_path):
    index = DigestIndex(spark, tmp_path)
    first_batch = [(1, "alpha"), (None, "beta")]
    batches = [
        ("monday", first_batch, first_batch),
        (None, [(1, "alpha"), (None, "be ta"), (7, "gamma")], [(7, "gamma")]),
        ("monday", first_batch, first_batch),
        ("friday", first_batch, []),
    ]
    for batch_name, rows, expected in batches:
        docs = documents(spark, rows)
        assert_filtered_rows(
            drop_exact_duplicates(docs, index, batch_name), docs, expected
        )


def test_batches_match_python_reference_before_and_after_compaction(
    spark, tmp_path, configure
):
    rng, seen, index = Random(0), {}, DigestIndex(spark, tmp_path / "first", buckets=2)
    for batch_number in range(3):
        texts = ["".join(rng.choices("ab \t", k=rng.randint(0, 7))) for _ in range(80)]
        rows, groups = list(zip(rng.sample(range(100), 80), texts)), defaultdict(list)
        for row in sorted(rows, key=lambda row: (-len(row[1]), row[0])):
            groups["".join(row[1].split())].append(row[0])
        expected = [
            (
                doc_id,
                seen.get(text, ids[0]),
                len(ids),
                text not in seen and doc_id == ids[0],
            )
            for text, ids in groups.items()
            for doc_id in ids
        ]
        seen = {text: ids[0] for text, ids in groups.items()} | seen
        assert_rows_equal(
            add_and_get_decisions(index, documents(spark, rows)), expected
        )
        if batch_number == 1:
            index = index.compacted(tmp_path / "second")
            assert len(list(tmp_path.glob("second/*.parquet"))) == 2
            configure({"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"})
            joined = index.lookup(
                spark.range(9).selectExpr("binary(string(id)) AS digest")
            )
            assert plan_of(joined).count("Sort [") == 1


def test_breaks_id_and_text_ties_by_remaining_columns(spark, tmp_path):
    rows = [
        (1, "a", "web", 9),
        (1, "a", "books", 10),
        (1, "a", "books", 9),
        (2, "b", None, 1),
    ]
    docs = spark.createDataFrame(
        rows * 3, "doc_id long, text string, source string, year int"
    )
    tagged = docs.withColumn("tags", create_map("year", "source"))
    deduplicated = drop_exact_duplicates(tagged, DigestIndex(spark, tmp_path))
    assert_rows_equal(deduplicated.drop("tags"), rows[2:])


def test_index_is_bucketed_sorted_and_never_shuffled(
    spark, tmp_path, configure, monkeypatch
):
    insert_plans = []
    original_insert = DataFrameWriter.insertInto

    def insert_spy(writer, table):
        insert_plans.append(plan_of(writer._df))
        original_insert(writer, table)

    monkeypatch.setattr(DataFrameWriter, "insertInto", insert_spy)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    index = DigestIndex(spark, tmp_path, buckets=4)
    result = index.add(docs)
    assert "_salt" in plan_of(result)
    assert_rows_equal(
        result.groupBy("group_size", "kept").count(),
        [(1, True, 2000), (1000, True, 1), (1000, False, 999)],
    )
    digests_by_file = [
        pq.read_table(path)["digest"].to_pylist() for path in tmp_path.glob("*.parquet")
    ]
    assert len(digests_by_file) == 4 and all(
        digests == sorted(digests) for digests in digests_by_file
    )

    plan = plan_of(index.lookup(docs.selectExpr("binary(text) AS digest")))
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1
    assert re.search("SortMergeJoin.*LeftAnti", insert_plans[0])
