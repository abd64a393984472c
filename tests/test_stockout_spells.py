"""Test stockout periods and their adjacent sales against hand-calculated results."""

from datetime import date

from tests.comparison import assert_rows_equal
from tillcast.operators.stockout_spells import (
    add_adjacent_sales,
    merge_stockout_periods,
)

PERIOD_SCHEMA = "product_id long, start_date date, end_date date"


def march_dates(*days):
    return [day and date(2022, 3, day) for day in days]


def test_merges_overlapping_and_adjacent_periods(spark):
    valid_periods = [
        (1, 9),
        (2, 3),
        (5, 6),
        (10, 11),
        (13, 13),
        (13, 14),
        (20, None),
        (25, 26),
    ]
    rows = [
        (1, *march_dates(*days)) for days in [*valid_periods, (None, 12), (12, 11)]
    ] + [(2, *march_dates(12, 12))]
    expected = [(1, 1, 11, 4), (1, 13, 14, 2), (1, 20, None, 2), (2, 12, 12, 1)]
    merged_df = merge_stockout_periods(spark.createDataFrame(rows, PERIOD_SCHEMA))
    assert_rows_equal(
        merged_df, [(product, *march_dates(*days), n) for product, *days, n in expected]
    )


def test_adjacent_sales_ignore_sales_during_stockout_and_non_positive_quantities(spark):
    periods = [
        (1, *march_dates(5, 8)),
        (1, *march_dates(20, None)),
        (2, *march_dates(5, 8)),
    ]
    units_by_day = {2: 1, 3: 1, 4: 0, 5: 1, 8: 1, 9: -1, 11: 2, 12: 1, 22: 1}
    order_items = [(day, 1, quantity) for day, quantity in units_by_day.items()]
    orders = [(day, *march_dates(day)) for day in units_by_day]
    result = add_adjacent_sales(
        spark.createDataFrame(periods, PERIOD_SCHEMA),
        spark.createDataFrame(
            order_items, "order_id long, product_id long, quantity int"
        ),
        spark.createDataFrame(orders, "order_id long, order_date date"),
    )
    adjacent_sales = [
        (*march_dates(3, 11), 3),
        (*march_dates(12, None), None),
        (None, None, None),
    ]
    assert_rows_equal(
        result,
        [
            (*period, *sales)
            for period, sales in zip(periods, adjacent_sales, strict=True)
        ],
    )
