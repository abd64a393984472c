"""Profile a directory of CSV tables with unknown schemas."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillcast.concurrency import map_concurrently
from tillcast.functions.numbers import total
from tillcast.operators import profiling
from tillcast.operators.reshape import labelled_union
from tillcast.sources import csv_files
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child, list_files
from tillcast.sources.scratch import new_scratch_path, materialize

log = logging.getLogger(__name__)

PREVIEW_ROWS = 3


def export_tables(spark: SparkSession, data_dir: str, csv_dir: str) -> None:
    """Export the raw tables unchanged to ``<name>.csv`` directories for tools that require CSV."""
    tables = Catalog(spark, data_dir).raw_tables()

    def export_table(name: str) -> None:
        csv_files.write_csv(tables[name], child(csv_dir, f"{name}.csv"))

    map_concurrently(spark, export_table, tables)


def _sizes(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    total_bytes = total("length").alias("bytes")
    sizes = {
        name: list_files(spark, path).agg(total_bytes) for name, path in paths.items()
    }
    return labelled_union(sizes, "table_name")


def _build_detail_reports(
    tables: profiling.Tables, column_profiles: DataFrame
) -> dict[str, DataFrame]:
    # One row per column is small enough for a single file. Sort to preserve source column order.
    sorted_profiles = column_profiles.coalesce(1).sortWithinPartitions("column_id")
    schemas = profiling.schema_report(sorted_profiles)
    reports = {"missing_values": profiling.columns_with_nulls(sorted_profiles)}
    for name, table in tables.items():
        reports[f"schemas/{name}"] = schemas.filter(schemas.table_name == name)
        # Coalesce so a single task stops early; a plain limit would start scanning every file.
        reports[f"previews/{name}"] = table.coalesce(1).limit(PREVIEW_ROWS)
    return reports


def describe_folder(
    spark: SparkSession, csv_dir: str, output_dir: str, multiline: bool = True
) -> DataFrame:
    """Discover CSV tables in a directory, write profiling reports, and return the size overview.

    Reports are written as CSV to a new directory in ``output_dir``: ``sizes``, ``missing_values``,
    and per-table ``schemas/<table>`` and ``previews/<table>``. All counts come from one profile.
    """
    paths = csv_files.find_tables(spark, csv_dir)
    if not paths:
        raise FileNotFoundError(f"{csv_dir} holds no CSV tables")
    tables = csv_files.discover_tables(
        spark, csv_dir, names=list(paths), multiline=multiline
    )
    column_profiles = profiling.classify_columns(tables)
    overview = materialize(
        profiling.table_overview(column_profiles, _sizes(spark, paths))
    )
    reports = {
        "sizes": overview.coalesce(1),
        **_build_detail_reports(tables, column_profiles),
    }
    report_dir = csv_files.new_export_path(output_dir, "overview")

    def write_report(name: str) -> None:
        csv_files.write_csv(reports[name], child(report_dir, name))

    map_concurrently(spark, write_report, reports)
    log.info("Wrote reports on %d tables to %s", len(tables), report_dir)
    return overview


def data_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tables as CSV and report each one's size and row, column and null counts."""
    scratch_dir = new_scratch_path(spark, "overview")
    export_tables(spark, data_dir, child(scratch_dir, "tables"))
    return describe_folder(
        spark, child(scratch_dir, "tables"), child(scratch_dir, "reports")
    )
