"""Test FIFO stock matching against a queue-based reference implementation."""

from collections import Counter, defaultdict, deque
from datetime import date, timedelta
from random import Random

from tests.comparison import assert_rows_equal, query_duckdb
from tests.plans import plan_of
from tillcast.operators.stock_age import match_fifo
from tillcast.plans.inventory import stock_age_fifo

SCHEMA = "product_id long, month_end date, units_received long, units_sold long"


def reference_fifo_stock_age(rows):
    by_product = defaultdict(list)
    for product, month, received, sold in rows:
        by_product[product].append((month, max(received or 0, 0), max(sold or 0, 0)))
    for product, months in by_product.items():
        lots = deque()
        for month, received, demand in sorted(months):
            lots.append((month, received))
            while demand and lots:
                received_month, units = lots.popleft()
                if allocated := min(units, demand):
                    yield product, received_month, month, "sold", allocated, (
                        month - received_month
                    ).days
                if units > allocated:
                    lots.appendleft((received_month, units - allocated))
                demand -= allocated
            if demand:
                yield product, None, month, "unmatched", demand, None
        for received_month, units in lots:
            if units:
                yield product, received_month, None, "unsold", units, (
                    max(months)[0] - received_month
                ).days


def test_match_fifo_for_single_product(spark):
    jan = date(2022, 1, 31)
    feb = date(2022, 2, 28)
    apr = date(2022, 4, 30)
    may = date(2022, 5, 31)
    rows = [(1, jan, 10, 4), (1, feb, 5, 13), (1, apr, 7, -2), (1, may, None, 3)]
    expected = [
        (1, jan, jan, "sold", 4, 0),
        (1, jan, feb, "sold", 6, 28),
        (1, feb, feb, "sold", 5, 0),
        (1, None, feb, "unmatched", 2, None),
        (1, apr, may, "sold", 3, 31),
        (1, apr, None, "unsold", 4, 31),
    ]
    matched_df = match_fifo(spark.createDataFrame(rows, SCHEMA))
    assert plan_of(matched_df).count("Exchange") == 1
    assert_rows_equal(matched_df, expected)


def test_random_quantities_with_ties_match_reference_and_conserve_units(spark):
    rng = Random(0)
    quantities = [None, -1, 0, 1, 1, 2, 3, 2**62]
    months = [date(2020, 1, 31) + timedelta(30 * n) for n in range(12)]
    rows = [
        (product, month, rng.choice(quantities), rng.choice(quantities))
        for product in range(400)
        for month in rng.sample(months, rng.randint(1, 8))
    ]
    matched_df = match_fifo(spark.createDataFrame(rows, SCHEMA))
    assert_rows_equal(matched_df, reference_fifo_stock_age(rows))
    for month_column, quantity_index in (("received_month", 2), ("sold_month", 3)):
        units = Counter()
        for row in matched_df.dropna(subset=month_column).collect():
            units[row.product_id, row[month_column]] += row.units
        assert units == +Counter({row[:2]: row[quantity_index] or 0 for row in rows})


def test_stock_age_report_matches_reference(spark, data_dir):
    sql = "SELECT DISTINCT product_id, month_end, units_received, units_sold FROM inventory"
    assert_rows_equal(
        stock_age_fifo(spark, data_dir),
        reference_fifo_stock_age(query_duckdb(data_dir, sql)),
    )
