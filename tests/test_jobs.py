"""Tests for batch job outputs and for rerun and restart behavior."""

import csv
import logging
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward_tables
from tests.comparison import assert_matches_sql, assert_rows_equal, query_duckdb
from tests.plans import plan_of
from tests.stops import SimulatedJobFailure, stop_at_commit
from tillcast import cli
from tillcast.functions.csv_text import MISSING_MARKERS
from tillcast.functions.dates import Period
from tillcast.jobs import (
    analysis_run,
    cleaning,
    incremental_sales,
    overview,
    sales_master,
    traffic,
)
from tillcast.reports import all_reports, equivalent_sql
from tillcast.sources import csv_files
from tillcast.sources.catalog import MissingInputError
from tillcast.sources.schemas import BUSINESS_TABLES, TABLES
from tillcast.sources.stored import StoredTable

STAGES = [stage for phase in analysis_run.PHASES for stage in phase]


def get_report_sql(name):
    return equivalent_sql(all_reports()[name])


def read_report(report_dir):
    (part_file,) = report_dir.glob("*.csv")
    with part_file.open(newline="", encoding="utf-8") as f:
        return list(csv.DictReader(f))


def test_overview_of_exported_tables_matches_source_counts(
    spark, awkward_dir, tmp_path
):
    overview.export_tables(spark, awkward_dir, tmp_path / "csv")
    result = overview.describe_folder(spark, tmp_path / "csv", tmp_path / "out")
    (report_dir,) = (tmp_path / "out").iterdir()
    expected, missing = [], set()
    for name in BUSINESS_TABLES:
        rows, columns = (
            query_duckdb(awkward_dir, f"FROM {name}"),
            TABLES[name].schema.names,
        )
        null_counts = [
            sum(v is None or v in MISSING_MARKERS for v in col) for col in zip(*rows)
        ]
        size = sum(
            part.stat().st_size for part in (tmp_path / "csv").glob(f"{name}.csv/*.csv")
        )
        stats = (
            len(rows),
            len(columns),
            sum(null_counts),
            sum(map(bool, null_counts)),
            round(size / 2**20, 2),
        )
        expected.append((name, *stats))
        missing |= {
            (name, c, str(n)) for c, n in zip(columns, null_counts, strict=True) if n
        }
        assert [
            row["column_name"] for row in read_report(report_dir / "schemas" / name)
        ] == columns
        assert len(read_report(report_dir / "previews" / name)) == 3
    assert_rows_equal(result, expected)
    row_counts = [int(row["row_count"]) for row in read_report(report_dir / "sizes")]
    assert row_counts == sorted((row[1] for row in expected), reverse=True)
    assert {
        tuple(row.values())[:3] for row in read_report(report_dir / "missing_values")
    } == missing


def test_preview_uses_single_task_for_many_small_files(spark, tmp_path, monkeypatch):
    table_dir = tmp_path / "csv" / "numbers.csv"
    written_dfs = {}
    write_csv = csv_files.write_csv
    write_csv(spark.range(0, 5, 1, 8), table_dir)

    def spy_write_csv(df, path):
        written_dfs[Path(path).parent.name] = df
        write_csv(df, path)

    monkeypatch.setattr(csv_files, "write_csv", spy_write_csv)
    overview.describe_folder(spark, table_dir.parent, tmp_path / "out")
    (preview_dir,) = tmp_path.glob("out/*/previews/numbers")
    assert len({row["id"] for row in read_report(preview_dir)} & set("01234")) == 3
    assert "Coalesce 1" in plan_of(written_dfs["previews"])


def test_cleaning_is_idempotent_and_does_not_modify_inputs(
    spark, awkward_dir, tmp_path
):
    input_snapshot = {path: path.read_bytes() for path in Path(awkward_dir).iterdir()}
    first_result = cleaning.run_cleaning(spark, awkward_dir, tmp_path).collect()
    assert_rows_equal(cleaning.run_cleaning(spark, awkward_dir, tmp_path), first_result)
    order_items = cleaning.get_cleaned_table(spark, tmp_path, "order_items").read()
    expected_sql = (
        f"SELECT * EXCLUDE (sales_amount) FROM ({get_report_sql('clean_order_items')})"
    )
    assert_matches_sql(order_items, awkward_dir, expected_sql)
    assert input_snapshot == {
        path: path.read_bytes() for path in Path(awkward_dir).iterdir()
    }


def test_only_tables_with_sparse_columns_are_rewritten(spark, retail_dir, tmp_path):
    cleaning.prune_sparse_columns(spark, retail_dir, tmp_path)
    assert [path.name for path in (tmp_path / "pruned").iterdir()] == ["order_items"]
    pruned_df = StoredTable(spark, tmp_path / "pruned" / "order_items").read()
    assert_matches_sql(
        pruned_df, retail_dir, "SELECT * EXCLUDE (promo_id_2) FROM order_items"
    )


def test_pruning_continues_when_all_columns_of_a_table_are_dropped(
    spark, tmp_path, caplog
):
    tables = dict.fromkeys(BUSINESS_TABLES, ()) | {"promotions": [(None,) * 10]}
    data_dir = awkward_tables.write(tmp_path / "in", tables)
    report = cleaning.prune_sparse_columns(spark, data_dir, tmp_path / "out")
    assert_rows_equal(
        report.filter("dropped").groupBy("table_name").count(), [("promotions", 10)]
    )
    assert "Every column of promotions" in caplog.text


def test_invalid_traffic_lines_are_quarantined_with_raw_text(
    spark, awkward_dir, tmp_path
):
    traffic.load_traffic(spark, awkward_dir, tmp_path)
    expected_sql = f"""SELECT file_name, line_no, line, status FROM ({get_report_sql("traffic_csv_ingest")})
        JOIN traffic_csv_lines USING (file_name, line_no) WHERE status <> 'ok'"""
    quarantine_df = StoredTable(spark, tmp_path / "traffic_quarantine").read()
    assert_matches_sql(quarantine_df, awkward_dir, expected_sql)


def test_rebuilt_sales_master_can_be_read_by_period(spark, awkward_dir, tmp_path):
    for _ in range(2):
        sales_master.build_sales_master(spark, awkward_dir, tmp_path)
    sales_2021_df = StoredTable(spark, tmp_path / "sales_master").read(
        Period.of_year(2021)
    )
    expected_sql = (
        f"FROM ({get_report_sql('sales_master_build')}) WHERE year(order_date) = 2021"
    )
    assert_matches_sql(sales_2021_df, awkward_dir, expected_sql)


def test_analysis_reports_all_missing_inputs_before_writing(
    spark, awkward_dir, tmp_path
):
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "in", ignore=shutil.ignore_patterns("ship*")
    )
    products = pq.read_table(data_dir / "products.parquet").drop_columns("cogs")
    pq.write_table(products, data_dir / "products.parquet")
    with pytest.raises(
        MissingInputError, match="products lacks cogs.*shipments is missing"
    ):
        analysis_run.run_analysis(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
    with pytest.raises(MissingInputError, match="products lacks cogs$"):
        cli.main(["report", "products_below_cost", str(data_dir)])


def test_restart_reprocesses_only_tables_with_missing_audit_counts(
    spark, awkward_dir, tmp_path
):
    cleaning.clean_tables(spark, awkward_dir, tmp_path, "run")
    tables = {
        name: cleaning.get_cleaned_table(spark, tmp_path, name)
        for name in BUSINESS_TABLES
    }
    metadata = tables["shipments"].notes()
    tables["shipments"].annotate(
        {key: metadata[key] for key in metadata.keys() - {"nulls_left"}}
    )
    audit_df = cleaning.clean_tables(spark, awkward_dir, tmp_path, "run")
    assert_matches_sql(audit_df, awkward_dir, get_report_sql("data_cleaning_job"))
    assert [name for name, table in tables.items() if table.superseded()] == [
        "shipments"
    ]


@pytest.mark.parametrize("after", [False, True])
def test_load_interrupted_at_commit_is_applied_exactly_once(
    spark, awkward_dir, tmp_path, after
):
    with stop_at_commit("monthly_sales/_pending", after, skip=1), pytest.raises(
        SimulatedJobFailure
    ):
        incremental_sales.backfill_by_year(spark, awkward_dir, tmp_path)
    table = incremental_sales.monthly_sales_table(spark, tmp_path)
    assert table.notes()["loads"] == (["2020", "2022"] if after else ["2020"])
    incremental_sales.backfill_by_year(spark, awkward_dir, tmp_path)
    replayed_df = incremental_sales.merge_load(
        spark, awkward_dir, awkward_dir, "2022", tmp_path
    )
    assert_matches_sql(
        replayed_df, awkward_dir, get_report_sql("monthly_sales_incremental_merge")
    )
    assert table.notes()["loads"] == ["2020", "2022", "2023"]


def test_cli_lists_and_writes_reports(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_reports())
    cli.main(["report", "top_priced_products", awkward_dir, "--output", str(tmp_path)])
    assert "product_name" in capsys.readouterr().out
    assert StoredTable(spark, tmp_path).read().count() == 10


def test_cli_passes_options_to_job(spark, awkward_dir, tmp_path):
    ledger_path = f"{awkward_dir}/daily_ledger.parquet"
    output_path = tmp_path / "out.csv"
    options = ["--horizon", "2022-01-01..2022-01-03", "--base-year", "2021"]
    cli.main(["submission", ledger_path, str(output_path), *options])
    assert len(output_path.read_text().splitlines()) == 4
    cli.main(
        [
            "submission",
            ledger_path,
            str(tmp_path / "again.csv"),
            "--horizon",
            str(output_path),
        ]
    )
    assert len((tmp_path / "again.csv").read_text().splitlines()) == 4
