"""Test that task sizes stay bounded with heavy duplication, long strings or broadcasts disabled."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.plans import plan_of, record_repartitions
from tillcast import skew
from tillcast.operators import profiling
from tillcast.operators.campaigns import promo_features
from tillcast.plans.inventory import daily_stockout_imputation
from tillcast.plans.ledger import clean_ledger
from tillcast.plans.promotions import campaigns_between
from tillcast.reports import all_reports, equivalent_sql
from tillcast.sources.catalog import Catalog


def force_extra_partitions(df, monkeypatch):
    """Lower ``ROWS_PER_TASK`` so ``df`` needs more partitions than cores; return how many."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism + 1
    monkeypatch.setattr(skew, "ROWS_PER_TASK", df.count() / (num_partitions - 0.5))
    return num_partitions


@pytest.fixture(scope="module")
def flooded_dir(spark, tmp_path_factory):
    """A ledger of 20 stores and 50 days, plus 29,000 duplicates of one row."""
    folder = tmp_path_factory.mktemp("flooded")
    spark.range(30_000).selectExpr("if(id < 1000, id, 0) AS n").selectExpr(
        "n % 20 AS store_id",
        "date '2020-01-01' + int(n / 20) AS sale_date",
        "cast(n * n % 97 AS decimal(18, 2)) AS revenue",
        "cast(n % 13 AS decimal(18, 2)) AS cogs",
    ).write.parquet(f"{folder}/daily_ledger.parquet")
    return folder


@pytest.mark.parametrize(
    "name", ["ledger_head_and_tail", "revenue_autocorrelation", "lag_features"]
)
def test_store_partitions_stay_bounded_with_heavy_duplication(
    spark, flooded_dir, monkeypatch, name
):
    num_partitions = force_extra_partitions(
        Catalog(spark, flooded_dir).raw("daily_ledger"), monkeypatch
    )
    report = all_reports()[name]
    repartition_calls = record_repartitions(monkeypatch)
    result = report(spark, flooded_dir)
    assert repartition_calls == [(num_partitions, "store_id")]
    if sql := equivalent_sql(report):
        assert_matches_sql(result, flooded_dir, sql)


def test_grain_report_groups_long_strings_by_hash(spark, monkeypatch):
    long_text = "x" * 5000
    captured_dfs = []
    count_copies = profiling.count_copies
    monkeypatch.setattr(
        profiling,
        "count_copies",
        lambda df: captured_dfs.append(df) or count_copies(df),
    )
    rows = [
        (1, long_text + "a"),
        (1, long_text + "a"),
        (1, long_text + "b"),
        (2, "2020-01-01"),
        (None, long_text),
    ]
    notes_df = spark.createDataFrame(rows, "id long, note string")
    report = profiling.grain_report({"notes": notes_df}, {"notes": ["id"]})
    assert_rows_equal(report, [("notes", 5, 1, 3, 1, 1, False, "")])
    assert captured_dfs[0].agg(F.max(length("note"))).first()[0] == 64


def test_promo_features_use_broadcast_join(spark, awkward_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    date_bounds = lit("2012-01-01").cast("date"), lit("2022-12-31").cast("date")
    campaigns = campaigns_between(spark, awkward_dir, *date_bounds)
    plan = plan_of(
        promo_features(clean_ledger(spark, awkward_dir), "sale_date", campaigns)
    )
    assert (
        "BroadcastHashJoin [sale_date" in plan
        and "SortMergeJoin [sale_date" not in plan
    )


def test_imputation_deduplicates_inventory_in_bounded_partitions(
    spark, awkward_dir, monkeypatch
):
    num_partitions = force_extra_partitions(
        Catalog(spark, awkward_dir).raw("inventory"), monkeypatch
    )
    monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", float("inf"))
    repartition_calls = record_repartitions(monkeypatch)
    result = daily_stockout_imputation(spark, awkward_dir)
    assert [args[-1] for args in repartition_calls].count("product_id") == 2
    assert (num_partitions, "product_id") in repartition_calls
    assert_matches_sql(result, awkward_dir, equivalent_sql(daily_stockout_imputation))
