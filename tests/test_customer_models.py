"""Tests for time-to-reorder curves on known examples and the repeat-buying model on simulated data."""

import math
from dataclasses import astuple
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_rows_equal, query_duckdb
from tillcast.jobs.customer_forecast import write_customer_forecast
from tillcast.models import survival
from tillcast.models.repeat_buying import (
    HISTORY_COLUMNS,
    RepeatBuyingModel,
    fit_repeat_buying,
)


def test_kaplan_meier_matches_hand_computed_curve(spark):
    order_days = {1: [0, 10, 10, 40], 2: [20, 30], 3: [30], 4: [0], None: [90]}
    rows = [
        (c, date(2022, 1, 1) + timedelta(d))
        for c, days in order_days.items()
        for d in days
    ]
    orders = spark.createDataFrame(
        [*rows, (1, None)], "customer_id long, order_date date"
    )
    curve = survival.kaplan_meier(
        survival.reorder_durations(orders), "wait_days", "reordered"
    )
    # Reorders occur after 10, 10 and 30 days. Durations of 0, 10, 10 and 40 days are censored.
    expected = [
        (0, 7, 0, 1, 1.0),
        (10, 6, 2, 2, 2 / 3),
        (30, 2, 1, 0, 1 / 3),
        (40, 1, 0, 1, 1 / 3),
    ]
    assert_rows_equal(curve.drop("lower", "upper"), expected)
    summary = survival.summarize_curves(curve, "wait_days", horizon=36)
    assert_rows_equal(summary, [(7, 3, 30, 10, None, 10 + 20 * 2 / 3 + 6 / 3)])


# (weeks in remission, relapse observed) pairs from the trial by Freireich et al. (1963).
TREATED = [
    *((weeks, True) for weeks in (6, 6, 6, 7, 10, 13, 16, 22, 23)),
    *((weeks, False) for weeks in (6, 9, 10, 11, 17, 19, 20, 25, 32, 32, 34, 35)),
]
UNTREATED = [
    (weeks, True)
    for weeks in (1, 1, 2, 2, 3, 4, 4, 5, 5, 8, 8, 8, 8, 11, 11, 12, 12, 15, 17, 22, 23)
]


def test_kaplan_meier_confidence_interval_matches_published_values(spark):
    durations = spark.createDataFrame(TREATED, "t int, ended boolean")
    curve = survival.kaplan_meier(durations, "t", "ended")
    actual = curve.where("t IN (6, 23)").select("t", "survival", "lower", "upper")
    assert_rows_equal(
        actual, [(6, 0.857, 0.620, 0.952), (23, 0.448, 0.188, 0.680)], tolerance=1e-3
    )


def test_log_rank_matches_published_values_and_handles_single_group(spark):
    arms = {
        ("trial", "drug"): TREATED,
        ("trial", "placebo"): UNTREATED,
        ("lone", "drug"): TREATED,
    }
    rows = [
        (*labels, *obs) for labels, observations in arms.items() for obs in observations
    ]
    durations = spark.createDataFrame(
        rows, "study string, arm string, t int, ended boolean"
    )
    curves = survival.kaplan_meier(durations, "t", "ended", ["study", "arm"])
    # The published chi-square is 16.79.
    expected = [
        ("trial", "drug", 21, 9, 19.25, 9 / 19.25, -math.sqrt(16.79), True),
        ("trial", "placebo", 21, 21, 10.75, 21 / 10.75, math.sqrt(16.79), True),
        ("lone", "drug", 21, 9, 9.0, 1.0, None, False),
    ]
    assert_rows_equal(
        survival.log_rank(curves, "t", "arm", ["study"]), expected, tolerance=1e-3
    )


def simulate_customers(model, num_customers, horizon_days=365):
    """Simulate customer purchase histories and holdout purchase counts from the model."""
    rng = np.random.default_rng(0)
    rate = rng.gamma(model.r, 1 / model.alpha, num_customers)
    p_churn = rng.beta(model.a, model.b, num_customers)
    age = rng.integers(300, 3000, num_customers)
    purchase_time = np.zeros(num_customers)
    active = np.ones(num_customers, bool)
    frequency, recency, holdout = (np.zeros(num_customers, int) for _ in range(3))
    while active.any():
        purchase_time += rng.exponential(1 / rate)
        active &= purchase_time <= age + horizon_days
        observed = active & (purchase_time <= age)
        frequency = frequency + observed
        holdout = holdout + (active & ~observed)
        recency[observed] = np.round(purchase_time[observed])
        active &= rng.random(num_customers) > p_churn
    return pd.DataFrame(
        dict(
            zip(
                (*HISTORY_COLUMNS, "later"),
                (frequency, recency, age, holdout),
                strict=True,
            )
        )
    )


def reference_log_likelihood(model, x, recency, age):
    r, alpha, a, b = astuple(model)
    common_term = math.lgamma(r + x) - math.lgamma(r) + r * math.log(alpha)
    common_term += (
        math.lgamma(a + b)
        + math.lgamma(b + x)
        - math.lgamma(b)
        - math.lgamma(a + b + x)
    )
    churn_term = (
        math.log(a / (b + x - 1)) - (r + x) * math.log(alpha + recency)
        if x
        else -math.inf
    )
    return common_term + np.logaddexp(-(r + x) * math.log(alpha + age), churn_term)


def reference_expected_purchases(model, x, age, days):
    """Return an active customer's closed-form expected purchases, using Euler's transformation."""
    r, alpha, a, b = astuple(model)
    z = days / (alpha + age + days)
    c = a + b + x - 1
    term = 1.0
    series = 0.0
    for n in range(5000):
        series = series + term
        term = term * (c - r - x + n) * (a - 1 + n) / (c + n) / (n + 1) * z
    return c / (a - 1) * (1 - (1 - z) ** (a - 1) * series)


def test_fit_recovers_true_parameters_and_predicts_holdout_purchases(spark):
    true_model = RepeatBuyingModel(r=0.8, alpha=90, a=0.7, b=4)
    histories = spark.createDataFrame(
        simulate_customers(true_model, 60_000).assign(mean_spend=2.0)
    )
    fitted_model = fit_repeat_buying(histories)
    assert astuple(fitted_model) == pytest.approx(astuple(true_model), rel=0.08)
    totals = (
        fitted_model.predict(histories, 365)
        .groupBy()
        .sum("later", "expected_spend")
        .first()
    )
    assert totals[1] == pytest.approx(2 * totals[0], rel=0.03)


@pytest.mark.parametrize(
    "model", [RepeatBuyingModel(0.24, 31, 0.79, 2.4), RepeatBuyingModel(9, 700, 3, 90)]
)
def test_model_matches_published_formulas_and_numerical_gradient(model):
    cases = [
        (0, 0, 0),
        (0, 0, 900),
        (1, 5, 900),
        (7, 800, 900),
        (3400, 3460, 3460),
        (90, 99, 3000),
    ]
    x, recency, age = np.array(cases).T
    log_lik = model.log_likelihood(x, recency, age)
    assert log_lik[0] == pytest.approx(
        [reference_log_likelihood(model, *case) for case in cases]
    )
    expected = [reference_expected_purchases(model, x, age, 365) for x, _, age in cases]
    assert model.purchases_if_alive(x, age, 365) == pytest.approx(expected)
    for delta, gradient in zip(np.eye(4) * 1e-5, log_lik[1:], strict=True):
        plus, minus = (
            RepeatBuyingModel(*astuple(model) * np.exp(step))
            for step in (delta, -delta)
        )
        diff = (
            plus.log_likelihood(x, recency, age)[0]
            - minus.log_likelihood(x, recency, age)[0]
        )
        assert gradient == pytest.approx(diff / 2e-5, abs=1e-4)


def test_job_maximizes_training_likelihood_and_forecasts_all_customers(
    spark, data_dir, tmp_path
):
    holdout_df = write_customer_forecast(spark, data_dir, tmp_path)
    histories_sql = """WITH days AS (
            SELECT customer_id, order_date AS day, order_date <= DATE '2021-12-31' AS known,
                coalesce(sum(quantity::DECIMAL(19, 0) * unit_price - discount_amount), 0) AS spend
            FROM (SELECT DISTINCT * FROM shop_orders)
            LEFT JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
        )
        SELECT customer_id, count_if(known) - 1, max(day) FILTER (known) - min(day),
            DATE '2021-12-31' - min(day), avg(spend) FILTER (known), count_if(year(day) = 2022)
        FROM days GROUP BY ALL"""
    all_customers = query_duckdb(data_dir, histories_sql)
    train_customers = [row for row in all_customers if row[1] >= 0]
    assert_rows_equal(
        holdout_df.select(
            "customer_id", *HISTORY_COLUMNS, "mean_spend", "actual_purchases"
        ),
        train_customers,
    )
    assert spark.read.parquet(f"{tmp_path}/customer_forecast").count() == len(
        all_customers
    )
    errors = {
        row.method: row
        for row in spark.read.parquet(f"{tmp_path}/holdout_errors").collect()
    }
    if not train_customers:
        assert errors == {}
        return

    assert errors["model"].actual == sum(row[-1] for row in train_customers)
    assert np.isfinite(holdout_df.toPandas().to_numpy(float)).all()
    fitted = np.array(holdout_df.select("r", "alpha", "a", "b").first())
    columns = np.array([row[1:4] for row in train_customers]).T
    perturbed = fitted * np.exp(
        np.random.default_rng(0).normal(0, [[0.05], [1]] * 150, (300, 4))
    )
    log_liks = [
        RepeatBuyingModel(*p).log_likelihood(*columns)[0].mean()
        for p in (fitted, *perturbed)
    ]
    assert log_liks[0] >= max(log_liks) - 1e-5
