"""Tests for detecting columns that are missing from some of a table's Parquet files."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillcast.sources.catalog import Catalog, MissingInputError
from tillcast.sources.parquet_files import find_files_with_sentinels
from tillcast.sources.schemas import TABLES


def write_parts(base_dir, name, parts):
    path = Path(base_dir, f"{name}.parquet")
    path.mkdir(parents=True)
    for file_name, table in parts.items():
        pq.write_table(table, path / file_name)
    return path


def get_flagged_files(spark, path, name):
    flagged_df = find_files_with_sentinels(spark, str(path), TABLES[name].schema)
    return {Path(row.file_path).name for row in flagged_df.collect()}


@pytest.mark.parametrize("name", TABLES)
def test_detects_missing_numeric_string_and_date_columns(
    spark, awkward_dir, tmp_path, name
):
    table = pq.read_table(f"{awkward_dir}/{name}.parquet")
    columns = [
        field.name for field in table.schema if not pa.types.is_timestamp(field.type)
    ]
    null_table = pa.table(
        {field.name: pa.nulls(2, field.type) for field in table.schema}
    )
    incomplete_parts = {
        f"no-{column}": table.drop_columns(column) for column in columns
    }
    path = write_parts(
        tmp_path, name, {"whole": table, "only-nulls": null_table, **incomplete_parts}
    )
    assert get_flagged_files(spark, path, name) == set(incomplete_parts)


def test_column_renamed_in_one_file_raises(spark, awkward_dir, tmp_path):
    order_items = pq.read_table(f"{awkward_dir}/order_items.parquet")
    monthly_parts = {f"month-{month}": order_items for month in range(1, 13)}
    monthly_parts["month-7"] = order_items.rename_columns({"unit_price": "price"})
    write_parts(tmp_path / "my data", "order_items", monthly_parts)
    with pytest.raises(
        MissingInputError, match="month-7, table order_items lacks unit_price"
    ):
        Catalog(spark, tmp_path / "my data").raw("order_items")


def test_timestamp_column_missing_from_all_files_raises(spark, awkward_dir, tmp_path):
    orders = pq.read_table(f"{awkward_dir}/shop_orders.parquet").drop_columns(
        "loaded_at"
    )
    write_parts(tmp_path, "shop_orders", {"one": orders, "two": orders})
    with pytest.raises(MissingInputError, match="shop_orders lacks loaded_at"):
        Catalog(spark, tmp_path).raw("shop_orders")


def test_value_equal_to_sentinel_does_not_raise(spark, tmp_path):
    area = {
        "zip": [-(2**63) + 1],
        "city": ["\U0010ffff"],
        "REGION": ["Coast"],
        "district": ["1"],
    }
    write_parts(tmp_path, "zip_areas", {"one": pa.table(area), "two": pa.table(area)})
    assert (
        Catalog(spark, tmp_path).raw("zip_areas").filter("region = 'Coast'").count()
        == 2
    )


@pytest.mark.parametrize("name", ["order_items", "shop_orders"])
def test_reads_only_footer_when_file_has_all_columns(spark, retail_dir, tmp_path, name):
    path = write_parts(
        tmp_path, name, {"whole": pq.read_table(f"{retail_dir}/{name}.parquet")}
    )
    # Corrupt the data pages by zeroing all bytes between the leading magic number and the footer.
    content = (path / "whole").read_bytes()
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    (path / "whole").write_bytes(
        content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
    )
    assert get_flagged_files(spark, path, name) == set()
