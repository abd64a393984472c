"""Test calendars, decomposition, autocorrelation, features and campaign days."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.comparison import assert_rows_equal, query_duckdb
from tillcast.functions.dates import MONTH, Period
from tillcast.operators import campaigns, features, reshape, seasonality, timeseries
from tillcast.plans.ledger import revenue_autocorrelation

START = date(2024, 1, 1)
DATES_NEAR_EPOCH = st.dates(date(1969, 11, 1), date(1970, 3, 1))


def make_daily_series(spark, values):
    rows = [
        (START + timedelta(n), float(y)) for n, y in enumerate(values) if y is not None
    ]
    return spark.createDataFrame(rows, "day date, y double")


@settings(max_examples=6, deadline=None, database=None)
@given(st.dictionaries(DATES_NEAR_EPOCH, st.integers(-9, 9), min_size=1))
def test_weekly_sums_match_pandas(spark, values):
    weeks = (
        pd.Series(list(values.values()), pd.to_datetime(list(values)))
        .resample("W")
        .sum()
    )
    df = spark.createDataFrame(list(values.items()), "day date, y long")
    expected = [(sunday.date(), int(total)) for sunday, total in weeks.items()]
    assert_rows_equal(timeseries.resample_weekly(df, "day", ["y"]), expected)


def test_fill_panel_adds_missing_months_for_every_group(spark):
    sales = [
        ("A", date(2024, 1, 15), 10),
        ("B", date(2024, 3, 1), 5),
        (None, date(2020, 1, 1), 1),
    ]
    df = spark.createDataFrame(sales, "region string, day date, y long")
    monthly_totals = timeseries.totals_by(df, "day", ["y"], MONTH, "month", ["region"])
    panel = timeseries.fill_panel(monthly_totals, "month", MONTH, ["region"])
    expected = [
        (date(2024, 1, 31), 10, 0),
        (date(2024, 2, 29), 0, 0),
        (date(2024, 3, 31), 0, 5),
    ]
    assert_rows_equal(reshape.pivot_dimension(panel, "month", "region", "y"), expected)


def test_date_coverage_detects_gap_despite_duplicate_date(spark):
    df = make_daily_series(spark, [1, None, 1]).union(make_daily_series(spark, [1]))
    coverage = timeseries.date_coverage(df, "day").first()
    assert coverage.rows_match_span and not coverage.is_complete
    assert coverage.longest_gap == 1


@pytest.mark.parametrize("season", [(3, -1, -4, 2), (2, -3, 1)])
def test_decomposition_recovers_linear_trend_and_seasonality(spark, season):
    period = len(season)
    half_window = len(season) // 2
    series = make_daily_series(spark, [10 + t + season[t % period] for t in range(12)])
    components = (
        seasonality.decompose_additive(series, "day", "y", period)
        .orderBy("day")
        .collect()
    )
    for t, row in enumerate(components):
        has_trend = half_window <= t < 12 - half_window
        assert row.seasonal == pytest.approx(season[t % period])
        expected = (10 + t, 0) if has_trend else (None, None)
        assert (row.trend, row.residual) == pytest.approx(expected)


def brute_force_correlations(revenue):
    mean = sum(revenue.values()) / len(revenue)
    deviation = {day: float(value - mean) for day, value in revenue.items()}
    lagged_products = [
        [
            d * deviation[day - lag]
            for day, d in deviation.items()
            if day - lag in deviation
        ]
        for lag in map(timedelta, range(31))
    ]
    acf = np.array([sum(products) for products in lagged_products]) / (
        sum(lagged_products[0]) or 1
    )
    for k in range(1, 31):
        if acf[0] == 0:
            yield k, len(lagged_products[k]), None, None
        else:
            toeplitz = acf[abs(np.subtract.outer(range(k), range(k)))]
            pacf = np.linalg.solve(toeplitz, acf[1 : k + 1])[-1]
            yield k, len(lagged_products[k]), float(acf[k]), float(pacf)


def test_autocorrelation_matches_direct_yule_walker_solution(spark, data_dir):
    revenue_by_store = defaultdict(dict)
    for store, day, revenue, _ in query_duckdb(
        data_dir, "FROM daily_ledger WHERE revenue IS NOT NULL"
    ):
        revenue_by_store[store][day] = revenue
    expected = [
        (s, *row)
        for s, series in revenue_by_store.items()
        for row in brute_force_correlations(series)
    ]
    assert_rows_equal(revenue_autocorrelation(spark, data_dir), expected)


def test_features_do_not_leak_current_or_future_values(spark):
    def compute_features(values):
        lagged = features.lag_features(make_daily_series(spark, values), "day", ["y"])
        return (
            features.rolling_features(lagged, "day", "y")
            .drop("y")
            .orderBy("day")
            .collect()
        )

    before = compute_features(range(40))
    after = compute_features([*range(20), 999, *range(21, 40)])
    assert before[:21] == after[:21]
    assert before[21] != after[21]


def test_overlay_requires_campaigns_fully_within_period_but_features_count_all(spark):
    schedule = [("A", -2, 0), ("B", 1, 2), ("C", 2, 3)]
    rows = [
        (promo_id, START + timedelta(start), START + timedelta(end))
        for promo_id, start, end in schedule
    ]
    promos_df = spark.createDataFrame(
        rows, "promo_id string, start_date date, end_date date"
    )
    constants = {"promo_name": "Sale", "promo_type": "fixed", "discount_value": 5}
    promos_df = promos_df.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    series = make_daily_series(spark, range(5))
    overlay = campaigns.promo_overlay(series, "day", promos_df, Period.of_year(2024))
    expected = [
        (0.0, None),
        (1.0, "B"),
        (2.0, "B"),
        (2.0, "C"),
        (3.0, "C"),
        (4.0, None),
    ]
    assert_rows_equal(overlay.select("y", "promo_id"), expected)
    counts = campaigns.promo_features(series, "day", promos_df).orderBy("day").collect()
    assert [row.active_count for row in counts] == [1, 1, 2, 1, 0]
