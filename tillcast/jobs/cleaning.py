"""Write cleaned versions of the raw tables, with an audit that accounts for every removed row."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillcast.business import ALL_CATEGORIES, NO_PROMO
from tillcast.concurrency import map_concurrently
from tillcast.functions.columns import all_null, count_null_fields
from tillcast.functions.numbers import total
from tillcast.operators import cleaning, profiling
from tillcast.operators.reshape import labelled_union
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.schemas import BUSINESS_TABLES
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.stored import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningConfig:
    """Per-table null defaults and columns to drop after removing duplicate and empty rows."""

    defaults: Mapping[str, str] = field(default_factory=dict)
    dropped: Sequence[str] = ()


CLEANING_CONFIGS = {
    "order_items": CleaningConfig({"promo_id": NO_PROMO}, dropped=["promo_id_2"]),
    "promotions": CleaningConfig({"applicable_category": ALL_CATEGORIES}),
}

_STEP_COUNTS = ("rows_in", "duplicates_removed", "empty_rows_removed", "cells_filled")
_WRITTEN_COUNTS = ("rows_out", "nulls_left")


def get_cleaned_table(
    spark: SparkSession, output_dir: str, table_name: str
) -> StoredTable:
    """Return an output table of ``clean_tables``.

    The table is already deduplicated, so any identical rows are separate records.
    """
    return StoredTable(spark, child(output_dir, "cleaned", table_name))


def _write_cleaned(
    raw_df: DataFrame, config: CleaningConfig, target: StoredTable
) -> dict[str, int]:
    """Clean and write a table, collecting per-step and output metrics in the same pass."""
    step_metrics = Observation()
    output_metrics = Observation()
    is_empty = all_null(raw_df.columns)
    deduplicated_df = profiling.count_copies(raw_df).observe(
        step_metrics,
        F.sum("_copies").alias("rows_in"),
        F.sum(col("_copies") - 1).alias("duplicates_removed"),
        count(when(is_empty, 1)).alias("empty_rows_removed"),
        F.sum(when(~is_empty, count_null_fields(config.defaults))).alias(
            "cells_filled"
        ),
    )
    non_empty_df = cleaning.drop_empty_rows(deduplicated_df.drop("_copies"))
    pruned_df = cleaning.drop_sparse_columns(non_empty_df, config.dropped)
    cleaned_df = cleaning.fill_defaults(pruned_df, config.defaults)
    null_count = total(count_null_fields(cleaned_df.columns)).alias("nulls_left")
    target.replace(
        cleaned_df.observe(output_metrics, count("*").alias("rows_out"), null_count)
    )
    return {
        name: step_metrics.get.get(name) or 0 for name in _STEP_COUNTS
    } | output_metrics.get


def _is_cleaned(table: StoredTable, run_id: str | None) -> bool:
    """Return whether this run has already written the table and recorded its audit metrics."""
    if run_id is None:
        return False
    metadata = table.notes()
    return metadata.get("run_id") == run_id and all(
        name in metadata for name in _WRITTEN_COUNTS
    )


def _build_audit(table: StoredTable, config: CleaningConfig) -> DataFrame:
    counts = table.notes()
    return table.spark.range(0, 1, 1, 1).select(
        *[lit(counts[name]).cast("long").alias(name) for name in _STEP_COUNTS],
        lit(len(config.dropped)).alias("columns_dropped"),
        *[lit(counts[name]).cast("long").alias(name) for name in _WRITTEN_COUNTS],
    )


def clean_tables(
    spark: SparkSession, data_dir: str, output_dir: str, run_id: str | None = None
) -> DataFrame:
    """Drop duplicate and empty rows, fill defaults and write each table; return the audit.

    Outliers, rule violations and other nulls are retained. Tables already cleaned under the same
    ``run_id`` are skipped. If ``run_id`` is None, every table is overwritten.
    """
    catalog = Catalog(spark, data_dir)

    def clean_table(name: str) -> DataFrame:
        table = get_cleaned_table(spark, output_dir, name)
        config = CLEANING_CONFIGS.get(name, CleaningConfig())
        if not _is_cleaned(table, run_id):
            # With bounded partition sizes, deduplication needs one shuffle and no spill to disk.
            counts = _write_cleaned(
                catalog.clustered(name, keep_copies=True), config, table
            )
            table.annotate({"run_id": run_id, **counts})
        return _build_audit(table, config)

    return labelled_union(
        map_concurrently(spark, clean_table, BUSINESS_TABLES), "table_name"
    )


def run_cleaning(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Validate the inputs, then write the cleaned tables and their audit to ``output_dir``."""
    Catalog(spark, data_dir).require()
    audit_df = clean_tables(spark, data_dir, output_dir)
    return (
        StoredTable(spark, child(output_dir, "cleaning_audit")).replace(audit_df).read()
    )


def prune_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    max_null_pct: float = cleaning.MAX_NULL_PCT,
) -> DataFrame:
    """Drop sparse columns, write the affected tables and return null counts for all columns.

    Parquet requires at least one column, so a table whose columns are all sparse is reported but
    not written.
    """
    tables = Catalog(spark, data_dir).raw_tables()
    null_counts_df = profiling.report_per_table(tables, profiling.null_counts)
    flagged_df = cleaning.flag_sparse_columns(null_counts_df, max_null_pct)
    report_df = (
        StoredTable(spark, child(output_dir, "null_counts")).replace(flagged_df).read()
    )
    sparse_columns: dict[str, list[str]] = {}
    for row in report_df.filter("dropped").collect():
        sparse_columns.setdefault(row.table_name, []).append(row.column_name)

    def write_pruned_table(name: str) -> None:
        pruned_df = cleaning.drop_sparse_columns(tables[name], sparse_columns[name])
        if pruned_df.columns:
            StoredTable(spark, child(output_dir, "pruned", name)).replace(pruned_df)
        else:
            log.warning(
                "Every column of %s is nearly empty, so nothing is left to write", name
            )

    map_concurrently(spark, write_pruned_table, sparse_columns)
    return report_df


def data_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all tables and return one row of cleaning metrics per table."""
    return run_cleaning(spark, data_dir, new_scratch_path(spark, "cleaning"))


def sparse_column_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop columns that are over 99% null and return each column's null count and dropped flag."""
    return prune_sparse_columns(spark, data_dir, new_scratch_path(spark, "pruning"))
