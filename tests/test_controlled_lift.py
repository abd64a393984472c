"""Tests for campaign lift: injected and placebo effects, exact totals and the block bootstrap."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, query_duckdb
from tillcast.models.controlled_lift import BootstrapConfig, controlled_lift
from tillcast.plans.promotions import campaign_controlled_lift
from tillcast.plans.quality import clean_promotions
from tillcast.reports import equivalent_sql

CAMPAIGN_SCHEMA = (
    "promo_id string, applicable_category string, start_date date, end_date date"
)


def day(offset):
    return date(2010, 1, 1) + timedelta(int(offset))


def test_recovers_injected_lift_despite_seasonality_and_finds_no_placebo_effect(spark):
    rng = np.random.default_rng(1)
    days = np.arange(4200)
    seasonality = (2 + np.sin(days / 20)) * np.where(days % 7 > 4, 2, 1)
    uplift = {
        "A": np.where((days >= 40) & (days < 75), 1.3, 1),
        "B": np.where(days == 50, 99, 1),
    }
    rows = [
        (day(offset), category, int(units))
        for category in "ABCD"
        for offset, units in enumerate(
            rng.poisson(200 * seasonality * uplift.get(category, 1))
        )
    ]
    campaigns = [
        ("planted", "A", day(40), day(74)),
        ("no control", "B", day(50), day(50)),
        ("never sold", "Z", day(40), date(9999, 12, 31)),
        ("whole shop", "ALL", day(40), day(74)),
        (None, "C", day(40), day(74)),
        *[
            (f"placebo {n}", "A", day(100 * n + 50), day(100 * n + 91))
            for n in range(1, 41)
        ],
    ]
    sales_df = spark.createDataFrame(
        rows, "day_of_sale date, category string, units long"
    )
    campaigns_df = spark.createDataFrame(campaigns, CAMPAIGN_SCHEMA)
    lifts_df = controlled_lift(sales_df, "day_of_sale", ["units"], campaigns_df)
    estimates = {row.promo_id: row[2:] for row in lifts_df.collect()}
    assert len(estimates) == 43 and estimates["never sold"] == (None, None, None)
    lift, lower, upper = estimates["planted"]
    assert 1.2 < lower < 1.3 < upper < 1.4 and lift == pytest.approx(1.3, abs=0.05)
    placebos = [
        estimate for name, estimate in estimates.items() if name.startswith("placebo")
    ]
    assert sum(lower < 1 < upper for _, lower, upper in placebos) >= 33
    assert all(abs(lift - 1) < 0.05 for lift, _, _ in placebos)


@pytest.mark.parametrize("length", [1, 3, 7, 17])
def test_block_bootstrap_totals_match_exact_distribution(length):
    series = np.array([5, 0, 0, 1, 9, 0, 0, 0, 0, 0, 0, 0, 0, 0, 30, 2, 0.0])[:length]
    starts = np.array(list(product(range(length), repeat=-(-length // 7))))
    indices = (starts[:, :, None] + np.arange(7)).reshape(len(starts), -1)[
        :, :length
    ] % length
    exact = series[indices].sum(axis=1)
    nonzero = np.flatnonzero(series)
    sampled = BootstrapConfig().totals(
        nonzero, series[nonzero, None], length, np.random.default_rng(0)
    )
    for value in set(exact):
        assert (sampled <= value).mean() == pytest.approx(
            (exact <= value).mean(), abs=0.012
        )


def test_lift_report_matches_sql_and_is_deterministic(spark, data_dir, configure):
    expected_sql = f"""WITH studied AS (
            FROM ({equivalent_sql(clean_promotions)})
            WHERE period_status = 'ok' AND promo_id IS NOT NULL AND applicable_category <> 'ALL'
        ), lines AS (
            SELECT order_date, category, quantity,
                quantity::DECIMAL(19, 0) * unit_price - discount_amount AS net
            FROM (SELECT DISTINCT * FROM order_items) JOIN products USING (product_id)
            JOIN (SELECT DISTINCT * FROM shop_orders) USING (order_id)
            WHERE net IS NOT NULL AND category IS NOT NULL
        ), sides AS (
            SELECT promo_id, measure, if(measure = 'units', quantity, net) AS amount,
                order_date >= start_date AS during, category = applicable_category AS own,
                category NOT IN (
                    SELECT applicable_category FROM studied AS other
                    WHERE other.start_date <= one.end_date AND other.end_date >= one.start_date - 28
                ) AS control
            FROM (FROM studied, (VALUES ('units'), ('net_sales')) AS measures(measure)) AS one
            LEFT JOIN lines ON order_date BETWEEN start_date - 28 AND end_date
        )
        SELECT promo_id, measure, CASE WHEN least(a, b, c, d) > 0 THEN a / b / (c / d) END
        FROM (
            SELECT promo_id, measure,
                sum(amount) FILTER (during AND own) AS a,
                sum(amount) FILTER (during AND control) AS b,
                sum(amount) FILTER (NOT during AND own) AS c,
                sum(amount) FILTER (NOT during AND control) AS d
            FROM sides GROUP BY ALL
        )"""
    result = campaign_controlled_lift(spark, data_dir).checkpoint()
    assert_rows_equal(
        result.drop("lower", "upper"), query_duckdb(data_dir, expected_sql)
    )
    assert all((row.lift is None) == (row.lower is None) for row in result.collect())
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_rows_equal(
        campaign_controlled_lift(spark, data_dir), result.collect(), tolerance=0
    )
