"""Tests for boosted and neural forecasts: holdout accuracy and no leakage of future data."""

import csv
import logging
import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.awkward_tables import days
from tests.comparison import assert_rows_equal, query_duckdb
from tests.plans import plan_of
from tillcast.functions.dates import Period
from tillcast.jobs import deep_forecast, demand_scoring, learned_forecasts
from tillcast.jobs.feature_table import FEATURE_TABLE, build_feature_table
from tillcast.jobs.learned_forecasts import TEST_START
from tillcast.models import sequence
from tillcast.models.boosting import BoostedTrees, BoostingConfig, category_codes
from tillcast.models.daily_demand import DailyDemandModel
from tillcast.models.network import Network
from tillcast.models.product_demand import product_demand_forecast
from tillcast.plans import forecasting
from tillcast.plans.forecasting import (
    forecast_holdout_backtest,
    forecast_model_comparison,
)
from tillcast.plans.ledger import STORE_KEYS, clean_ledger
from tillcast.plans.quality import clean_promotions
from tillcast.reports import equivalent_sql
from tillcast.sources.catalog import Catalog
from tillcast.sources.stored import StoredTable

SMALL_ENSEMBLE = BoostingConfig(trees=2, depth=3)


def relative_mae(rows, prediction_column, baseline_column):
    """Return the ratio of the model's mean absolute error to the baseline's."""
    scored_rows = [
        row
        for row in rows
        if row.actual is not None and row[baseline_column] is not None
    ]
    model_error, baseline_error = (
        sum(abs(float(row.actual) - float(row[name])) for row in scored_rows)
        for name in (prediction_column, baseline_column)
    )
    return model_error / baseline_error


def shuffle_and_scale_from_date(df, date_column, start_date, columns):
    """Reorder the rows and multiply ``columns`` by 7 on and after ``start_date``."""
    should_scale = col(date_column) >= start_date
    scaled_df = df.withColumns(
        {c: when(should_scale, df[c] * 7).otherwise(df[c]) for c in columns}
    )
    return scaled_df.orderBy(xxhash64(*df.columns)).checkpoint()


def assert_same_finite_predictions(expected_df, actual_df):
    rows = expected_df.collect()
    assert rows and all(math.isfinite(row.predicted) for row in rows)
    assert_rows_equal(actual_df, rows)


def test_next_day_revenue_forecast_beats_seasonal_naive_baseline(
    spark, retail_dir, caplog
):
    with caplog.at_level(logging.INFO, "tillcast"):
        result = learned_forecasts.boosted_revenue_forecast(spark, retail_dir)
    expected_sql = """SELECT DISTINCT now.store_id, now.sale_date, now.revenue, past.revenue
        FROM daily_ledger AS now LEFT JOIN daily_ledger AS past
            ON past.store_id = now.store_id AND past.sale_date = now.sale_date - 7
        WHERE now.revenue IS NOT NULL AND year(now.sale_date) >= 2022"""
    assert_rows_equal(result.drop("predicted"), query_duckdb(retail_dir, expected_sql))
    assert relative_mae(result.collect(), "predicted", "naive") < 0.8
    assert "Test MAPE" in caplog.text and "zero revenue" in caplog.text


def test_horizon_forecast_beats_flat_baseline_and_is_exported(
    spark, retail_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tillcast"):
        result = learned_forecasts.write_boosted_forecast(spark, retail_dir, tmp_path)
    expected_sql = """WITH amounts AS (
            FROM (SELECT DISTINCT * FROM daily_ledger)
            UNPIVOT (amount FOR measure IN (revenue, cogs))
        ), grid AS (
            SELECT store_id, measure, avg(amount) AS flat,
                DATE '2021-07-01' + unnest(generate_series(1, 548))::INT AS sale_date
            FROM amounts WHERE amounts.sale_date BETWEEN DATE '2020-07-02' AND DATE '2021-07-01'
            GROUP BY store_id, measure
        )
        SELECT store_id, measure, sale_date, amount, flat
        FROM grid LEFT JOIN amounts USING (store_id, measure, sale_date)"""
    assert_rows_equal(result.drop("predicted"), query_duckdb(retail_dir, expected_sql))
    for measure in ("revenue", "cogs"):
        rows = result.filter(col("measure") == measure).collect()
        assert relative_mae(rows, "predicted", "flat") < 0.7
        assert f"Held-out MAPE of {measure}" in caplog.text
    files = [
        part.read_text().splitlines()
        for part in tmp_path.glob("boosted_forecast-*/*.csv")
    ]
    dates = sorted(
        {row["forecast_date"] for lines in files for row in csv.DictReader(lines)}
    )
    assert (len(dates), dates[0], dates[-1]) == (548, "2023-01-01", "2024-07-01")
    stores = {
        (int(row["store_id"]),) for lines in files for row in csv.DictReader(lines)
    }
    assert stores == set(query_duckdb(retail_dir, "SELECT store_id FROM daily_ledger"))


def test_model_comparison_scores_all_models_on_same_days(spark, data_dir):
    result = forecast_model_comparison(spark, data_dir).checkpoint()
    scored_df = result.filter("scored_days > 0").select(
        *STORE_KEYS, "scored_days", "mape", "mae", "model"
    )
    backtest_sql = equivalent_sql(forecast_holdout_backtest)
    seasonal_sql = f"SELECT * EXCLUDE (test_year), 'seasonal' FROM ({backtest_sql}) WHERE test_year = 2022"
    assert_rows_equal(
        scored_df.filter("model = 'seasonal'"), query_duckdb(data_dir, seasonal_sql)
    )
    flat_sql = """WITH days AS (
            SELECT *,
                avg(revenue) FILTER (year(sale_date) = 2021) OVER (PARTITION BY store_id) AS flat
            FROM (SELECT DISTINCT * FROM daily_ledger)
        )
        SELECT store_id, count(*), 100 * avg(abs(revenue - flat) / revenue),
            avg(abs(revenue - flat)), 'flat'
        FROM days WHERE year(sale_date) = 2022 AND revenue <> 0 GROUP BY store_id"""
    assert_rows_equal(
        scored_df.filter("model = 'flat'"), query_duckdb(data_dir, flat_sql)
    )

    rows_by_store = defaultdict(list)
    for row in result.collect():
        rows_by_store[row.store_id].append(row)
    for rows in rows_by_store.values():
        assert sorted(row.model for row in rows) == ["boosted", "flat", "seasonal"]
        assert len({row.scored_days for row in rows}) == 1
        min_mae = min(
            (row.mae for row in rows if row.mae is not None), default=math.nan
        )
        assert all(row.is_best == (row.mae == min_mae) for row in rows)


def test_product_demand_beats_previous_month_baseline(spark, retail_dir, caplog):
    with caplog.at_level(logging.INFO, "tillcast"):
        result = learned_forecasts.product_demand_model(spark, retail_dir)
    expected_sql = """WITH used AS (
            SELECT DISTINCT product_id, month_end, units_sold
            FROM inventory JOIN products USING (product_id) WHERE units_sold >= 0
        )
        SELECT now.*, sum(past.units_sold)
        FROM used AS now LEFT JOIN used AS past ON past.product_id = now.product_id
            AND date_diff('month', past.month_end, now.month_end) = 1
        WHERE year(now.month_end) >= 2022 GROUP BY ALL"""
    assert_rows_equal(result.drop("predicted"), query_duckdb(retail_dir, expected_sql))
    rows = result.collect()
    assert min(row.predicted for row in rows) >= 0
    assert relative_mae(rows, "predicted", "naive") < 0.7
    assert "last month's sales" in caplog.text


def test_product_demand_has_no_leakage_from_current_or_future_months(
    spark, awkward_dir
):
    inventory, products = map(
        Catalog(spark, awkward_dir).distinct, ("inventory", "products")
    )

    def predict(df):
        forecast = product_demand_forecast(df, products, TEST_START, SMALL_ENSEMBLE)
        return forecast.filter(col("month_end") <= date(2022, 6, 30)).drop("actual")

    quantity_columns = ["units_sold", "units_received", "stock_on_hand"]
    perturbed_df = shuffle_and_scale_from_date(
        inventory, "month_end", date(2022, 6, 1), quantity_columns
    )
    assert_same_finite_predictions(predict(inventory), predict(perturbed_df))


@pytest.mark.parametrize("rows", [0, 1, 4])
def test_boosted_trees_fit_tiny_training_set_and_predict_null_if_empty(spark, rows):
    feature = col("id")
    model = BoostedTrees.fit(
        spark.range(rows), {"x": feature}, feature + 5.0, SMALL_ENSEMBLE
    )
    expected = [(x, min(x, rows - 1) + 5.0 if rows else None) for x in range(4)]
    assert_rows_equal(model.predict(spark.range(4)), expected)


def test_category_codes_are_unique(spark):
    df = spark.range(200).selectExpr("nullif(string(id % 100), '0') AS category")
    codes = category_codes(df, "category", lit(1.0))
    assert sorted(row.category_code for row in codes.collect()) == list(range(1, 101))


def test_saved_demand_model_rescores_a_period_idempotently(
    spark, retail_dir, tmp_path, caplog
):
    features_df = build_feature_table(spark, retail_dir, tmp_path)
    paths = tmp_path / FEATURE_TABLE, tmp_path / "model", tmp_path / "scores"
    demand_scoring.train_demand_model(spark, *paths[:2])
    with caplog.at_level(logging.INFO, "tillcast"):
        scores = demand_scoring.score_demand(spark, *paths).collect()
    expected = features_df.select(
        "region", "category", "feature_date", "net_sales", "mean_30"
    )
    assert_rows_equal(
        expected.filter("year(feature_date) >= 2022"), [row[:5] for row in scores]
    )
    assert (
        relative_mae(scores, "predicted", "naive") < 0.97
        and "30-day mean" in caplog.text
    )

    demand_scoring.score_demand(
        spark, *paths, Period(date(2022, 3, 10), date(2022, 4, 5))
    )
    assert_rows_equal(StoredTable(spark, paths[2]).read(), scores)

    unknown_features = {
        name: lit(None).cast(dtype) for name, dtype in features_df.dtypes
    }
    unknown_features["region"] = lit("Nowhere")
    model = DailyDemandModel.load(spark, paths[1])
    assert math.isfinite(
        model.predict(features_df.limit(1).withColumns(unknown_features))
        .first()
        .predicted
    )


@pytest.mark.parametrize(
    "job",
    [
        learned_forecasts.boosted_revenue_forecast,
        learned_forecasts.boosted_horizon_forecast,
        learned_forecasts.product_demand_model,
        demand_scoring.demand_model_train_and_score,
        deep_forecast.deep_hierarchical_forecast,
    ],
)
def test_empty_tables_give_empty_forecasts(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    net = Network(4, 3, (0.1, 0.9), state_size=3, hidden_size=5)
    weights = net.initial_weights(seed=1)
    batch = [rng.normal(size=shape) for shape in ((6, 5, 4), (6, 7, 3))]
    batch.append(rng.normal(scale=4, size=(6, 7)))

    def loss(perturbed_weights):
        return net.loss_and_gradient(perturbed_weights, *batch)[0]

    numerical_grad = [
        (loss(weights + h) - loss(weights - h)) / 2e-6
        for h in 1e-6 * np.eye(len(weights))
    ]
    assert net.loss_and_gradient(weights, *batch)[1] == pytest.approx(
        numerical_grad, abs=1e-7
    )


def test_sequence_model_ignores_values_after_forecast_origin(spark):
    series = spark.range(200).selectExpr(
        "date '2022-01-01' + int(id) AS day", "1.0D + id % 7 AS y"
    )
    origin = date(2022, 5, 1)
    net = sequence.SequenceModel.untrained(0).net
    model = sequence.SequenceModel(net, net.initial_weights(seed=1))

    def predict(df):
        windows = sequence.build_windows(df, "day", "y", [], lit(origin), [])
        return model.predict(windows.filter("week = 0"), [])

    rows = predict(series).collect()
    assert sorted(row.forecast_date for row in rows)[::27] == [
        date(2022, 5, 2),
        date(2022, 5, 29),
    ]
    assert_rows_equal(
        predict(shuffle_and_scale_from_date(series, "day", date(2022, 5, 2), ["y"])),
        rows,
    )
    assert (
        predict(shuffle_and_scale_from_date(series, "day", origin, ["y"])).collect()
        != rows
    )


def test_sequence_model_training_is_independent_of_partitioning(spark, configure):
    series = spark.range(900).selectExpr(
        "date '2020-01-01' + int(id) AS day", "1.0D + id % 9 AS y"
    )
    windows = sequence.build_windows(
        series, "day", "y", [], lit(date(2022, 5, 1)), []
    ).checkpoint()
    single_partition_model = sequence.SequenceModel.untrained(0).train(
        windows, [0.05] * 3
    )
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    multi_partition_model = sequence.SequenceModel.untrained(0).train(
        windows, [0.05] * 3
    )
    assert multi_partition_model.weights == pytest.approx(
        single_partition_model.weights, abs=1e-7
    )


def test_short_history_gives_null_holdout_but_valid_forecast(
    spark, retail_dir, tmp_path, caplog
):
    for name in ("order_items", "products", "zip_areas", "promotions", "inventory"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{retail_dir}/{name}.parquet")
    recent_orders = (
        Catalog(spark, retail_dir)
        .raw("shop_orders")
        .filter("order_date >= '2021-10-01'")
    )
    recent_orders.write.parquet(f"{tmp_path}/shop_orders.parquet")
    forecast_df = deep_forecast.deep_hierarchical_forecast(spark, tmp_path)
    rows = forecast_df.filter("region IS NULL AND category IS NULL").collect()
    holdout_rows = [row for row in rows if row.actual is not None]
    future_rows = [row for row in rows if row.actual is None]
    assert {(row.forecast, row.lower, row.upper) for row in holdout_rows} == {
        (None, None, None)
    }
    assert "too short to train on" in caplog.text
    mean_actual = np.mean([float(row.actual) for row in holdout_rows])
    assert 0.5 < np.mean([row.forecast for row in future_rows]) / mean_actual < 2


@pytest.fixture(scope="module")
def deep(spark, retail_dir):
    return deep_forecast.deep_hierarchical_forecast(spark, retail_dir)


def test_deep_holdout_forecast_ignores_last_four_weeks(
    spark, retail_dir, deep, tmp_path
):
    catalog = Catalog(spark, retail_dir)
    holdout_start = date(2022, 12, 4)
    tables = catalog.raw_tables(["shop_orders", "products", "zip_areas", "promotions"])
    order_dates = catalog.distinct("shop_orders").select("order_id", "order_date")
    order_items = catalog.raw("order_items").join(order_dates, "order_id", "left")
    tables["order_items"] = shuffle_and_scale_from_date(
        order_items, "order_date", holdout_start, ["quantity"]
    )
    inventory = catalog.raw("inventory")
    tables["inventory"] = shuffle_and_scale_from_date(
        inventory, "month_end", holdout_start, ["stockout_flag"]
    )
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    perturbed_forecast = deep_forecast.deep_hierarchical_forecast(spark, tmp_path)

    is_holdout = col("origin_date") < holdout_start
    expected = deep.filter(is_holdout).drop("actual").collect()
    assert_rows_equal(
        perturbed_forecast.filter(is_holdout).drop("actual"), expected, tolerance=1e-6
    )
    future_total = F.sum(when(~is_holdout, col("forecast")))
    assert (
        perturbed_forecast.agg(future_total).first()[0]
        > 1.2 * deep.agg(future_total).first()[0]
    )


def test_deep_forecast_is_coherent_beats_naive_and_has_calibrated_intervals(deep):
    rows = deep.collect()
    assert len({(row.region, row.category, row.forecast_date) for row in rows}) == len(
        rows
    )
    assert all(0 <= row.lower <= row.forecast <= row.upper for row in rows)
    assert len({row.forecast_date for row in rows if row.actual is None}) == 28

    leaf_sums = defaultdict(float)
    for row in (row for row in rows if None not in (row.region, row.category)):
        for level in ((row.region, None), (None, row.category), (None, None)):
            leaf_sums[*level, row.forecast_date] += row.forecast
    totals = [row for row in rows if None in (row.region, row.category)]
    assert {
        (*row[:2], row.forecast_date): row.forecast for row in totals
    } == pytest.approx(leaf_sums)

    assert relative_mae(rows, "forecast", "naive") < 0.85
    covered = [
        row.lower <= row.actual <= row.upper for row in totals if row.actual is not None
    ]
    assert 0.7 < np.mean(covered) < 0.9


def test_model_comparison_materializes_ledger_before_boosting(
    spark, empty_dir, monkeypatch
):
    calls = []
    original_forecast = forecasting.horizon_forecast
    monkeypatch.setattr(
        forecasting,
        "horizon_forecast",
        lambda *a: calls.append(a) or original_forecast(*a),
    )
    assert forecasting.forecast_model_comparison(spark, empty_dir).isEmpty()
    assert "Exchange" not in plan_of(calls[0][0])
