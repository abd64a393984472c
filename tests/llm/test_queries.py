"""Tests for corpus reports: SQL parity, empty or all-null tables, and executor loss."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.plans import plan_of, find_unscalable_operators
from tests.stops import losing_shuffles
from tillcast.concurrency import map_concurrently
from tillcast.llm import queries
from tillcast.reports import equivalent_sql

JVM_ONLY_REPORTS = [
    queries.exact_duplicates,
    queries.license_notices,
    queries.source_mix,
    queries.benchmark_overlap,
]
REPORTS = [
    *JVM_ONLY_REPORTS,
    queries.toxicity_grades,
    queries.repeated_passages,
    queries.warc_round_trip,
    queries.near_duplicates,
    queries.paragraph_token_counts,
    queries.document_languages,
    queries.shingle_components,
]
REPORTS_WITH_SQL = [
    queries.exact_duplicates,
    queries.benchmark_overlap,
    queries.source_divergences,
]


@pytest.fixture
def written_plans(monkeypatch):
    """Return a list that records the query plan of every DataFrame written to Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        plans.append(plan_of(writer._df))
        return original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_report_matches_equivalent_sql(spark, corpus_dir, report):
    assert_matches_sql(report(spark, corpus_dir), corpus_dir, equivalent_sql(report))


def test_reports_preserve_row_count_on_empty_or_all_null_tables(spark, hollow_dir):
    counts = map_concurrently(
        spark, lambda report: len(report(spark, hollow_dir).collect()), REPORTS
    )
    assert counts == dict.fromkeys(
        REPORTS, len(pq.read_table(hollow_dir / "documents.parquet"))
    )


@pytest.mark.parametrize("report", JVM_ONLY_REPORTS)
def test_plans_use_only_scalable_jvm_operators(
    spark, corpus_dir, written_plans, report
):
    plans = plan_of(report(spark, corpus_dir)) + "".join(written_plans)
    assert find_unscalable_operators(plans) == []
    assert not any(operator in plans for operator in ("Python", "Pandas", "Arrow"))


@pytest.mark.parametrize("report", [queries.near_duplicates, queries.warc_round_trip])
def test_results_are_unchanged_after_executor_loss(
    spark, corpus_dir, configure, report
):
    expected = report(spark, corpus_dir).collect()
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "24"})
    with losing_shuffles(spark):
        assert_rows_equal(report(spark, corpus_dir), expected)
