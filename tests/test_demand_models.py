"""Tests for campaign effects and censored demand against brute-force results and ground truth."""

import calendar
import csv
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tests import awkward_tables
from tests.comparison import assert_rows_equal, query_duckdb
from tillcast.functions.dates import Period
from tillcast.jobs.stockout_forecast import write_stockout_forecast
from tillcast.models.promo_effect import fit_promo_effect
from tillcast.plans.inventory import censored_demand_fit, daily_stockout_imputation
from tillcast.plans.promotions import promo_effect_regression
from tillcast.plans.quality import clean_promotions
from tillcast.reports import equivalent_sql


def month_length(day):
    return calendar.monthrange(day.year, day.month)[1]


def brute_force_effect(daily_revenue, promo_periods):
    dates, revenue = zip(*daily_revenue, strict=True)
    is_promo = np.array(
        [any(start <= day <= end for start, end in promo_periods) for day in dates]
    )
    covariates = np.array(
        [
            [
                1,
                (day - dates[0]).days,
                *np.eye(7)[day.weekday()],
                *np.eye(12)[day.month - 1],
            ]
            for day in dates
        ]
    )
    design_matrix = np.column_stack([covariates, is_promo])
    if np.linalg.matrix_rank(design_matrix) == np.linalg.matrix_rank(covariates):
        return len(dates), int(is_promo.sum()), None, None
    effect = float(
        np.linalg.lstsq(design_matrix, np.log(np.array(revenue, float)))[0][-1]
    )
    return len(dates), int(is_promo.sum()), effect, 100 * float(np.expm1(effect))


def test_campaign_effect_matches_least_squares_on_all_days(spark, data_dir):
    revenue_by_store = defaultdict(list)
    campaigns = query_duckdb(data_dir, equivalent_sql(clean_promotions))
    periods = [(row[4], row[5]) for row in campaigns if row[-1] == "ok"]
    for store, day, revenue, _ in query_duckdb(
        data_dir, "SELECT DISTINCT * FROM daily_ledger"
    ):
        if revenue is not None and revenue > 0:
            revenue_by_store[store].append((day, revenue))
    expected = [
        (store, *brute_force_effect(rows, periods))
        for store, rows in revenue_by_store.items()
    ]
    assert_rows_equal(
        promo_effect_regression(spark, data_dir), expected, tolerance=1e-7
    )


def test_flag_collinear_with_calendar_features_has_null_coefficient(spark):
    flags = {
        "never": lambda day: False,
        "always": lambda day: True,
        "december": lambda day: day.month == 12,
        "weekends": lambda day: day.weekday() >= 5,
        "december but for one day": lambda day: day.month == 12
        and day != date(2021, 12, 9),
    }
    rows = [
        (
            name,
            day,
            1.001**n * (1 + day.weekday()) * (1.3 if flag(day) else 1),
            flag(day),
        )
        for name, flag in flags.items()
        for n, day in enumerate(
            awkward_tables.days(date(2020, 1, 1), date(2021, 12, 31))
        )
    ]
    df = spark.createDataFrame(rows, "name string, day date, y double, flag boolean")
    effects = fit_promo_effect(df, "day", "y", "flag", ["name"]).select(
        "name", "uplift_pct"
    )
    assert_rows_equal(effects, zip(flags, [None, None, None, None, 30.0], strict=True))


def brute_force_demand(rows):
    level, seasonality = {}, defaultdict(lambda: 1.0)
    for _ in range(20):
        sold, expected = Counter(), Counter()
        for product, category, day, units, stockout_days in rows:
            sold[product] += units
            expected[product] += (month_length(day) - stockout_days) * seasonality[
                category, day.month
            ]
        level = {
            key: sold[key] / expected[key] if expected[key] else 0.0 for key in sold
        }
        sold, expected = Counter(), Counter()
        for product, category, day, units, stockout_days in rows:
            sold[category, day.month] += units
            expected[category, day.month] += (
                month_length(day) - stockout_days
            ) * level[product]
        seasonality = {
            key: sold[key] / expected[key] if expected[key] else 1.0 for key in sold
        }
    for product, category, day, units, stockout_days in rows:
        demand = level[product] * seasonality[category, day.month]
        yield product, day, demand, units + demand * stockout_days


def test_censored_demand_matches_brute_force(spark, data_dir):
    rows = query_duckdb(
        data_dir,
        """SELECT DISTINCT product_id, category, month_end, units_sold, stockout_days
        FROM inventory JOIN products USING (product_id)
        WHERE units_sold >= 0 AND stockout_days BETWEEN 0 AND day(last_day(month_end))
            AND category IS NOT NULL""",
    )
    assert_rows_equal(censored_demand_fit(spark, data_dir), brute_force_demand(rows))


def write_shop_tables(data_dir, demand, stockouts, reported_periods=()):
    """Write shop tables whose sales equal ``demand`` per product and day, except on stockout days."""
    days = sorted({day for _, day in demand})
    stockout_days = Counter(
        (product, day.replace(day=month_length(day))) for product, day in stockouts
    )
    tables = {
        "products": [
            (p, None, "AB"[p % 2], *[None] * 5) for p in {p for p, _ in demand}
        ],
        "shop_orders": [(day.toordinal(), day, *[None] * 6) for day in days],
        "order_items": [
            (day.toordinal(), product, units, *[None] * 4)
            for (product, day), units in demand.items()
            if (product, day) not in stockouts
        ],
        "inventory": [
            (*key, None, None, None, count, 1) for key, count in stockout_days.items()
        ],
    }
    return awkward_tables.write(
        data_dir,
        tables | ({"stockout_periods": reported_periods} if reported_periods else {}),
    )


def test_detects_unreported_stockout_days_and_imputes_demand(spark, tmp_path):
    days = list(awkward_tables.days(date(2022, 1, 1), date(2022, 3, 31)))
    demand = {
        (p, day): p * (3 if day.weekday() == 5 else 1)
        for p in range(1, 21)
        for day in days
    }
    stockouts = {(1, day) for day in days[9:16]} | {
        (2, day) for day in days if day.month == 2
    }
    rows = daily_stockout_imputation(
        spark, write_shop_tables(tmp_path, demand, stockouts)
    ).collect()
    assert {row[:2]: row.certainty for row in rows if row.certainty} == dict.fromkeys(
        stockouts, 1
    )
    mean_daily_demand = {(product, day): product * 9 / 7 for product, day in stockouts}
    imputed_demand = {row[:2]: row.demand_units for row in rows}
    assert imputed_demand == pytest.approx(demand | mean_daily_demand, rel=0.05)
    lost_units = sum(demand[key] for key in stockouts)
    assert sum(imputed_demand[key] for key in stockouts) == pytest.approx(
        lost_units, rel=0.02
    )


def test_stockouts_use_reported_periods_or_spread_over_zero_sales_days(spark, tmp_path):
    days = list(awkward_tables.days(date(2022, 1, 1), date(2022, 2, 28)))
    demand = {(1, day): 10 for day in days} | {(2, days[15]): 31}
    reported_periods = [
        (1, days[29], days[31]),
        (1, days[30], days[32]),
        (1, days[-2], None),
        (1, date(1, 1, 1), days[0]),
        (1, None, days[9]),
        (1, days[9], days[5]),
    ]
    data_dir = write_shop_tables(
        tmp_path, demand, {(2, day) for day in days[:15]}, reported_periods
    )
    rows = {
        row[:2]: row for row in daily_stockout_imputation(spark, data_dir).collect()
    }
    reported = {(1, day): 1 for day in (days[0], *days[29:33], *days[-2:])}
    inferred = {(2, day): 0.5 for day in (*days[:15], *days[16:31])}
    assert {
        key: row.certainty for key, row in rows.items() if row.certainty
    } == reported | inferred
    first, last = rows[2, days[0]], rows[2, days[30]]
    assert first.demand_units == last.demand_units == last.estimated_demand / 2 > 0


@pytest.mark.parametrize("has_stockouts", [True, False])
def test_forecast_adjustment_restores_demand_and_is_noop_without_stockouts(
    spark, tmp_path, has_stockouts
):
    days = list(awkward_tables.days(date(2021, 1, 1), date(2022, 12, 31)))
    demand = {(product, day): 5 for product in range(20) for day in days}
    stockout_dates = [
        day for day in days if day.month == 6 and day.day <= 20 and has_stockouts
    ]
    data_dir = write_shop_tables(
        tmp_path,
        demand,
        {(product, day) for product in (0, 2) for day in stockout_dates},
    )
    horizon = Period(date(2023, 6, 1), date(2023, 6, 20))
    rows = write_stockout_forecast(spark, data_dir, tmp_path, horizon).collect()
    with (tmp_path / "stockout_totals.csv").open() as totals_file:
        gaps = {
            row["category"]: float(row["gap"]) for row in csv.DictReader(totals_file)
        }
    assert (
        len(rows)
        == 40
        == len((tmp_path / "stockout_forecast.csv").read_text().splitlines()) - 1
    )
    if has_stockouts:
        baseline_error, adjusted_error = (
            sum(abs(row[i] - 50) for row in rows) for i in (2, 3)
        )
        assert adjusted_error < 1e-6 * baseline_error and gaps == pytest.approx(
            {"A": 200, "B": 0}
        )
    else:
        assert {row.demand_ratio for row in rows} == {1} and gaps == {"A": 0, "B": 0}
