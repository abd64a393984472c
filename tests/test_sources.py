"""Test CSV I/O, the catalog, the shared scratch directory and stored tables."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.comparison import assert_rows_equal
from tests.stops import SimulatedJobFailure, stop_at_commit
from tillcast.functions.csv_text import MISSING_MARKERS
from tillcast.functions.dates import Period
from tillcast.sources import csv_files, filesystem, scratch
from tillcast.sources.catalog import Catalog, MissingInputError
from tillcast.sources.stored import MergedTable, StoredTable

OLD, NEW = date(2020, 5, 1), date(2021, 5, 1)


def test_types_are_inferred_from_all_values(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_bytes(
        "\ufeffn,x.y,day,at,flag,late,none\r\n"
        "1,1,2020-05-01,2020-05-01 10:00:00,true,1,\r\n"
        ",,,,,,\r\n"
        "NA,2.5e1,5/1/2021,NULL,False,x,NaN\r\n".encode()
    )
    df = csv_files.read_table(spark, path)
    dtypes = [
        "bigint",
        "double",
        "date",
        "timestamp_ntz",
        "boolean",
        "string",
        "string",
    ]
    assert df.dtypes == list(
        zip("n x.y day at flag late none".split(), dtypes, strict=True)
    )
    first_row = (1, 1.0, OLD, datetime(2020, 5, 1, 10), True, "1", None)
    assert_rows_equal(
        df, [first_row, (None,) * 7, (None, 25.0, NEW, None, False, "x", None)]
    )


def test_explicit_schema_matches_columns_by_name_and_rejects_invalid_values(
    spark, tmp_path
):
    path = tmp_path / "t.csv"
    path.write_text("n,day\n7,5/1/2020\nmany,\n")
    schema = StructType.fromDDL("day date, n string")
    assert_rows_equal(
        csv_files.read_table(spark, path, schema), [(OLD, "7"), (None, "many")]
    )
    assert_rows_equal(
        csv_files.read_series(spark, path, "day"), [("7", OLD), ("many", None)]
    )
    with pytest.raises(PySparkException, match="n must be int but holds: many"):
        csv_files.read_table(spark, path, StructType.fromDDL("n int")).collect()
    with pytest.raises(PySparkException, match="n must be date"):
        csv_files.read_series(spark, path, "n").collect()


def test_edge_case_text_round_trips_through_csv(spark, tmp_path):
    df = spark.createDataFrame(enumerate(EDGE_CASE_TEXTS), "id long, t string")
    csv_files.write_csv(df, tmp_path / "t")
    expected = [
        (i, None if text in MISSING_MARKERS else text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_rows_equal(csv_files.read_table(spark, tmp_path / "t"), expected)


def test_tables_are_discovered_by_pattern_or_name(spark, tmp_path):
    for name in ("a.csv", "b.v2.csv", "notes.txt", "_hidden.csv", "deeper/c.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("x\n1\n")
    assert list(csv_files.discover_tables(spark, tmp_path)) == ["a", "b.v2"]
    assert list(csv_files.find_tables(spark, tmp_path, "*.txt")) == ["notes"]
    with pytest.raises(FileNotFoundError, match="no table c"):
        csv_files.discover_tables(spark, tmp_path, names=["a", "c"])


def test_catalog_reads_csv_and_parquet_identically(spark, awkward_dir, tmp_path):
    parquet_df = Catalog(spark, awkward_dir).raw("shop_orders")
    csv_files.write_csv(parquet_df, tmp_path / "shop_orders.csv")
    csv_df = Catalog(spark, tmp_path).raw("shop_orders")
    assert csv_df.dtypes == parquet_df.dtypes
    assert_rows_equal(csv_df, parquet_df.collect())


def test_large_csv_is_split_into_partitions(
    spark, awkward_dir, tmp_path, configure, many_partitions
):
    tables = Catalog(spark, awkward_dir).raw_tables(["order_items", "product_reviews"])
    for name, df in tables.items():
        csv_files.write_csv(df.coalesce(1), tmp_path / f"{name}.csv")
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    order_items, reviews = map(Catalog(spark, tmp_path).raw, tables)
    assert order_items.rdd.getNumPartitions() > 5 and reviews.rdd.getNumPartitions() > 5
    assert [order_items.count(), reviews.count()] == [
        df.count() for df in tables.values()
    ]


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_renamed_column_raises_instead_of_reading_null(
    spark, awkward_dir, tmp_path, kind
):
    df = (
        Catalog(spark, awkward_dir)
        .raw("order_items")
        .withColumnRenamed("unit_price", "price")
    )
    df.write.save(f"{tmp_path}/my data/order_items.{kind}", kind, header=True)
    with pytest.raises(MissingInputError, match="order_items lacks unit_price"):
        Catalog(spark, tmp_path / "my data").raw("order_items")


def test_write_forecast_does_not_overwrite_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(IsADirectoryError):
        csv_files.write_forecast(spark.range(1), tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture
def amounts(spark):
    return lambda *rows: spark.createDataFrame(rows, "day date, amount long")


@pytest.fixture
def table(spark, tmp_path, amounts):
    df = amounts((OLD, 1), (NEW, 2), (None, 3))
    return StoredTable(spark, tmp_path / "table").replace(df, "day", {"step": 1})


def list_data_files(table):
    """Return the paths of the table's data files that are visible to any Parquet reader."""
    return {str(path) for path in Path(table.path).glob("period_*/*.parquet")}


def test_period_read_prunes_year_partitions(table):
    for path in list_data_files(table):
        if "=2021/" not in path:
            Path(path).write_text("made unreadable for the test")
    assert_rows_equal(table.read(Period.of_year(2021)), [(NEW, 2)])
    assert_rows_equal(table.read(Period.of_year(1999)), [])
    assert table.years() == [2020, 2021]


@pytest.mark.parametrize("date_column", ["day", None])
def test_all_readers_see_only_new_rows_after_replace(
    spark, table, amounts, date_column
):
    for amount in (8, 9):
        table.replace(amounts((NEW, amount)), date_column)
    assert_rows_equal(table.read(), [(NEW, 9)])
    for reader in (spark.read, spark.read.option("recursiveFileLookup", True)):
        assert_rows_equal(
            reader.parquet(table.path).select("day", "amount"), [(NEW, 9)]
        )
    assert pq.read_table(table.path)["amount"].to_pylist() == [9]
    superseded_df = spark.read.parquet(*table.superseded())
    assert_rows_equal(superseded_df, [(OLD, 1), (NEW, 2), (None, 3), (NEW, 8)])


def test_merges_rewrite_only_affected_month_partitions(spark, tmp_path, amounts):
    table = MergedTable(spark, tmp_path)
    june = date(2021, 6, 1)
    table.create_if_missing(amounts().schema, "day")
    table.upsert(amounts((OLD, 1), (NEW, 2), (june, 4), (None, 3)), ["day"])
    files_before = list_data_files(table)
    table.upsert(amounts((NEW, 20), (None, 30), (date(2022, 1, 1), 40)), ["day"])
    table.accumulate(amounts((NEW, 5), (None, 5)), ["day"], {"amount": F.sum})
    assert_rows_equal(
        table.read(),
        [(OLD, 1), (NEW, 25), (june, 4), (None, 35), (date(2022, 1, 1), 40)],
    )
    unchanged_partitions = {
        Path(path).parent.name for path in files_before & list_data_files(table)
    }
    assert unchanged_partitions == {"period_month=202005", "period_month=202106"}


def test_failure_between_renames_leaves_no_table_and_rerun_recovers(table, amounts):
    with stop_at_commit("/table"), pytest.raises(SimulatedJobFailure):
        table.replace(amounts((OLD, 8)), "day", {"step": 2})
    assert not table.exists() and table.notes() == {} and len(table.superseded()) == 3
    assert_rows_equal(table.replace(amounts((OLD, 8))).read(), [(OLD, 8)])


@pytest.mark.parametrize("moves", range(5))
def test_interrupted_merge_completes_on_restart(spark, tmp_path, amounts, moves):
    table = MergedTable(spark, tmp_path / "table")
    table.create_if_missing(amounts().schema, "day")
    table.upsert(amounts((OLD, 1), (NEW, 2)), ["day"], {"step": 1})
    move_entries = filesystem.move_entries
    remaining_moves = iter(range(moves))

    def move_until_failure(spark, source, target, names):
        for name in names:
            if next(remaining_moves, None) is None:
                raise SimulatedJobFailure
            move_entries(spark, source, target, [name])

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(filesystem, "move_entries", move_until_failure)
        table.upsert(amounts((OLD, 8), (NEW, 9), (None, 7)), ["day"], {"step": 2})
    with pytest.raises(RuntimeError, match="being changed"):
        table.read()
    assert table.notes() == {"step": 2}
    assert_rows_equal(table.read(), [(OLD, 8), (NEW, 9), (None, 7)])


def test_replace_rejects_directory_with_unmanaged_data(spark, tmp_path, amounts):
    (tmp_path / "part-0.parquet").touch()
    with pytest.raises(FileExistsError, match="another program"):
        StoredTable(spark, tmp_path).replace(amounts((OLD, 1)))


def test_failed_write_preserves_rows_and_metadata(table, amounts):
    failing_df = amounts((OLD, 1), (NEW, 0)).withColumn("amount", expr("1 DIV amount"))
    with pytest.raises(PySparkException):
        table.replace(failing_df, "day", {"step": 2})
    assert (table.read().count(), table.notes()) == (3, {"step": 1})


def test_metadata_update_preserves_rows(table):
    for step in (2, 3):
        table.annotate({"step": step})
        assert (table.read().count(), table.notes()) == (3, {"step": step})


def test_publish_rejects_existing_target(spark, tmp_path):
    for name in ("first", "second"):
        filesystem.write_text(spark, tmp_path / name, name)
    with pytest.raises(FileExistsError):
        filesystem.publish(spark, tmp_path / "second", tmp_path / "first")
    assert filesystem.read_text(spark, tmp_path / "first") == "first"
