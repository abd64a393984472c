"""Test that partition count scales with row count to bound task size, without changing results."""

import math

import pytest
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tests.comparison import assert_matches_sql
from tillcast import skew
from tillcast.reports import all_reports, equivalent_sql
from tillcast.sources.catalog import Catalog

# (report, table that determines the partition count, partition key, expected repartition calls)
CASES = [
    ("ledger_head_and_tail", "daily_ledger", "store_id", 1),
    ("revenue_drivers", "order_items", "order_id", 3),
    ("table_grain_report", "daily_ledger", "store_id", 1),
    ("boosted_revenue_forecast", "daily_ledger", "store_id", 1),
    ("monthly_order_kpis", "order_items", "order_id", 2),
    ("stockout_sales_impact", "order_items", "order_id", 2),
    ("customer_future_value", "order_items", "order_id", 2),
    ("daily_stockout_imputation", "order_items", "order_id", 2),
    ("stockout_adjusted_forecast", "order_items", "order_id", 2),
    ("campaign_controlled_lift", "order_items", "order_id", 2),
    ("customer_value", "order_items", "order_id", 2),
    ("data_cleaning_job", "daily_ledger", "store_id", 1),
    ("traffic_sales_analysis", "order_items", "order_id", 2),
    ("segment_performance", "order_items", "order_id", 2),
    ("revenue_autocorrelation", "daily_ledger", "store_id", 1),
    ("lag_features", "daily_ledger", "store_id", 1),
]


@pytest.mark.parametrize(("name", "table", "key", "frames"), CASES)
def test_partition_count_scales_with_row_count(
    spark, awkward_dir, monkeypatch, name, table, key, frames
):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    source_df = Catalog(spark, awkward_dir).raw(table)
    monkeypatch.setattr(
        skew, "ROWS_PER_TASK", source_df.count() / (num_partitions - 0.5)
    )
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", math.inf)
    repartition_calls = []
    original_repartition = ClassicDataFrame.repartition

    def record_call(df, *args):
        if isinstance(args[-1], str):
            repartition_calls.append(args)
        return original_repartition(df, *args)

    monkeypatch.setattr(ClassicDataFrame, "repartition", record_call)
    report = all_reports()[name]
    result_df = report(spark, awkward_dir)
    assert repartition_calls.count((num_partitions, key)) == frames
    if sql := equivalent_sql(report):
        assert_matches_sql(result_df, awkward_dir, sql)
