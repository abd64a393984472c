"""Materialize the denormalized order lines so downstream analyses need not repeat the joins."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.plans.sales import load_sales_master
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.stored import StoredTable


def build_sales_master(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the ``sales_master`` table, partitioned by order year, and return its rows."""
    table = StoredTable(spark, child(output_dir, "sales_master"))
    return table.replace(
        load_sales_master(Catalog(spark, data_dir)), "order_date"
    ).read()


def sales_master_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the distinct order lines with a matching product, order and zip code."""
    return build_sales_master(spark, data_dir, new_scratch_path(spark, "sales-master"))
