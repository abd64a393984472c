"""Tests that reconciled forecasts are coherent and match dense weighted least squares."""

from datetime import date
from itertools import product

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, query_duckdb
from tillcast.business import HORIZON
from tillcast.models.reconciliation import reconcile
from tillcast.plans.forecasting import hierarchy_forecast, reconciled_forecast
from tillcast.reports import equivalent_sql


def reconcile_dense(series, base, variances):
    """Reconcile the ``base`` forecasts by weighted least squares with a dense summing matrix."""
    leaves = [key for key in series if None not in key]
    summing_matrix = np.array(
        [
            [all(a in (None, b) for a, b in zip(s, leaf)) for leaf in leaves]
            for s in series
        ],
        float,
    )
    weights = 1 / np.sqrt(variances)
    return (
        summing_matrix
        @ np.linalg.lstsq(
            summing_matrix * weights[:, None], base * weights, rcond=None
        )[0]
    )


def test_equal_variances_split_the_adjustment_evenly(spark):
    rows = [
        (1, "a", 10.0, 1.0),
        (1, "b", 20.0, 1.0),
        (1, None, 36.0, 1.0),
        (2, "a", 5.0, 9.0),
    ]
    forecasts = spark.createDataFrame(
        rows, "day int, part string, value double, variance double"
    )
    reconciled = reconcile(forecasts, "day", ["part"], "value", "variance")
    expected = [(1, "a", 12.0), (1, "b", 22.0), (1, None, 34.0), (2, "a", 5.0)]
    assert_rows_equal(reconciled.select("day", "part", "reconciled"), expected)


def test_three_dimensions_with_missing_series_and_very_unequal_variances(spark):
    rng = np.random.default_rng(0)
    all_keys = product(["n", "s", None], [*"abcd", None], [2**60, 2**60 + 1, None])
    series = [key for key in all_keys if rng.random() < 0.8]
    base = rng.normal(100, 50, len(series))
    variances = 10 ** rng.uniform(0, 6, len(series))
    rows = [
        (1, *key, *map(float, stats)) for key, *stats in zip(series, base, variances)
    ]
    schema = "day int, x string, y string, z long, value double, variance double"
    reconciled = reconcile(
        spark.createDataFrame(rows, schema), "day", "xyz", "value", "variance"
    )
    expected = reconcile_dense(series, base, variances).tolist()
    assert_rows_equal(
        reconciled, [(*row, value) for row, value in zip(rows, expected)], 1e-7
    )


def test_reconciled_forecast_uses_leaf_base_forecasts_and_is_coherent(spark, data_dir):
    result = reconciled_forecast(spark, data_dir).checkpoint()
    bottom_up = query_duckdb(data_dir, equivalent_sql(hierarchy_forecast))
    assert_rows_equal(result.select(result.columns[:3]), [row[:3] for row in bottom_up])
    leaf_df = result.dropna().select(result.columns[:4])
    assert_rows_equal(leaf_df, [row for row in bottom_up if None not in row], 1e-7)
    for day in (HORIZON.first, date(2024, 2, 29)) if bottom_up else ():
        rows = [row for row in result.collect() if row.forecast_date == day]
        base, variances, reconciled = np.array([row[3:] for row in rows]).T
        assert reconciled == pytest.approx(
            reconcile_dense([row[1:3] for row in rows], base, variances)
        )


def test_error_variance_equals_mse_of_each_leaf_series(spark, retail_dir):
    model_ctes = equivalent_sql(hierarchy_forecast).rpartition("SELECT forecast_date")[
        0
    ]
    mse_sql = """SELECT region, category,
            avg((amount - base * pow(growth, year(day) - 2022) * coalesce(factor, 1)) ** 2) AS mse
        FROM (SELECT *, strftime(day, '%m-%d') AS month_day FROM panel)
        JOIN growths USING (region, category) JOIN bases USING (region, category)
        JOIN factors USING (region, category, month_day)
        GROUP BY ALL HAVING mse IS NOT NULL"""
    leaf_df = reconciled_forecast(spark, retail_dir).dropna()
    variances = leaf_df.select("region", "category", "error_variance").distinct()
    assert_rows_equal(variances, query_duckdb(retail_dir, model_ctes + mse_sql), 1e-7)
