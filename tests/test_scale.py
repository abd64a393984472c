"""Test query plans under large-cluster conditions: broadcast joins disabled and skewed keys."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from tests.plans import plan_of, record_checkpoints, record_frames
from tillcast.jobs import incremental_sales
from tillcast.operators.joins import join_stats
from tillcast.plans.ledger import seasonality_index
from tillcast.plans.promotions import promo_revenue_overlay
from tillcast.reports import all_reports
from tillcast.skew import HotKeys, join_lookup, partition_if_even
from tillcast.sources.catalog import Catalog
from tillcast.sources.schemas import TABLES

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def write_synthetic_table(spark, folder, name, num_rows, **column_exprs):
    """Write a table from SQL expressions over the row number ``id``; other columns are null."""
    fields = [
        expr(column_exprs.get(field.name, "null"))
        .cast(field.dataType)
        .alias(field.name)
        for field in TABLES[name].schema
    ]
    spark.range(num_rows).select(fields).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    """Skewed tables: one order/product pair has a third of the lines; one order, all shipments."""
    folder = tmp_path_factory.mktemp("skewed")
    keys = {
        "order_id": "if(id % 3 = 0, 0, id % 5000)",
        "product_id": "if(id % 3 = 0, 0, id % 700)",
    }
    amounts = {
        "quantity": "1 + id % 5",
        "unit_price": "id % 97",
        "discount_amount": "id / 100",
    }
    day = "date '2020-01-01' + int(id % 400)"
    write_synthetic_table(
        spark, folder, "order_items", 60_000, **keys, **amounts, promo_id="id % 4"
    )
    write_synthetic_table(
        spark, folder, "order_returns", 900, **keys, return_id="id", return_quantity="1"
    )
    write_synthetic_table(
        spark,
        folder,
        "shipments",
        30_000,
        order_id="3",
        ship_date=day,
        shipping_fee="id",
    )
    write_synthetic_table(
        spark, folder, "products", 700, product_id="id", category="id % 4", cogs="5"
    )
    write_synthetic_table(
        spark, folder, "shop_orders", 5000, order_id="id", order_date=day, zip="id % 9"
    )
    write_synthetic_table(spark, folder, "zip_areas", 9, zip="id", region="id % 3")
    return folder


@pytest.fixture
def facts(spark):
    """A fact table in which a third of the rows have key 7 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id % 1000) END AS key"
    return spark.range(60_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, facts, configure, how):
    configure(NO_BROADCAST)
    lookup = spark.range(500).selectExpr("id AS key", "-id AS value")
    salted = join_lookup(facts, lookup, "key", how=how)
    unsalted = facts.join(lookup, "key", how)
    assert salted.columns == unsalted.columns
    assert salted.exceptAll(unsalted).union(unsalted.exceptAll(salted)).isEmpty()


def test_salting_splits_hot_keys_and_replicates_only_their_lookup_rows(
    spark, facts, configure
):
    lookup = spark.range(500).toDF("key")
    assert "_salt" not in plan_of(join_lookup(facts, lookup, "key"))
    configure(NO_BROADCAST)
    salted_df, replicated_df, keys = HotKeys(facts, ["key"]).balance(
        facts, lookup, ["key"]
    )
    assert salted_df.groupBy(*keys).count().agg(F.max("count")).first()[0] < 3000
    num_salts = salted_df.filter("key = 7").select(*keys).distinct().count()
    assert num_salts >= 8 and replicated_df.count() == 499 + num_salts


def test_salting_splits_all_hot_keys(spark, configure):
    configure({**NO_BROADCAST, "spark.sql.shuffle.partitions": "400"})
    facts = spark.range(1_000_000).selectExpr("id", "id % 50 AS key")
    salted_df, _, keys = HotKeys(facts, ["key"]).balance(
        facts, spark.range(50).toDF("key"), ["key"]
    )
    assert (
        salted_df.groupBy(*keys).count().agg(F.max("count")).first()[0]
        < 1_000_000 / 400
    )


def test_star_join_scans_order_items_once_in_full_and_once_for_keys(
    spark, skewed_dir, configure, monkeypatch
):
    configure({**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"})
    checkpointed = record_checkpoints(monkeypatch)
    collected = record_frames(monkeypatch, "collect")
    result = all_reports()["monthly_sales_by_region"](spark, skewed_dir)
    plans = "".join(map(plan_of, (*checkpointed, *collected, result)))
    scans = re.findall(r"FileScan parquet \[(order_id#\w+,product_id[^]]*)", plans)
    assert sorted(len(columns.split(",")) for columns in scans) == [2, 7]


def test_join_stats_broadcasts_up_to_row_limit_and_salts_above_it(facts, configure):
    configure(NO_BROADCAST)
    stats = facts.groupBy("key").count()
    broadcast, salted = (
        join_stats(facts, stats, ["key"], max_rows) for max_rows in (1001, 1000)
    )
    assert re.search("BroadcastHashJoin.*_their_key", plan_of(broadcast))
    assert re.search("SortMergeJoin.*_salt.*_their_key", plan_of(salted))
    assert broadcast.exceptAll(salted).union(salted.exceptAll(broadcast)).isEmpty()


def test_deduplication_and_windows_share_one_shuffle_unless_skewed(
    spark, retail_dir, skewed_dir
):
    for name in (
        "rolling_features",
        "weekly_revenue_decomposition",
        "seasonal_profile",
    ):
        assert plan_of(all_reports()[name](spark, retail_dir)).count("Exchange") == 1
    order_shuffle = re.compile(r"hashpartitioning\(order_id#\w+, \d+\)")
    assert order_shuffle.search(
        plan_of(Catalog(spark, retail_dir).clustered("order_items"))
    )
    assert not order_shuffle.search(
        plan_of(Catalog(spark, skewed_dir).clustered("order_items"))
    )


def test_heavily_duplicated_row_counts_as_hot_key(spark):
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 0, id) AS key")
    assert partition_if_even(skewed_df, "key") is skewed_df


def test_scans_use_predicate_pushdown_and_column_pruning(spark, retail_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    overlay_plan = plan_of(promo_revenue_overlay(spark, retail_dir))
    assert "GreaterThanOrEqual(sale_date,2022-01-01)" in overlay_plan
    assert "cogs" not in plan_of(seasonality_index(spark, retail_dir))
    assert "review_text" not in plan_of(
        all_reports()["rating_vs_returns"](spark, retail_dir)
    )


@pytest.mark.parametrize(
    "name", ["baseline_backcast_mape", "forecast_holdout_backtest"]
)
def test_backtests_shuffle_only_to_partition_by_store(
    spark, retail_dir, configure, name
):
    configure(NO_BROADCAST)
    assert plan_of(all_reports()[name](spark, retail_dir)).count("Exchange") <= 3


def test_incremental_load_does_not_shuffle_by_product(spark, awkward_dir, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    names = "shop_orders", "order_items", "products", "zip_areas"
    totals = incremental_sales._aggregate_load(
        *Catalog(spark, awkward_dir).raw_tables(names).values()
    )
    assert not re.search(r"hashpartitioning\([^)]*product_id", plan_of(totals))
