"""Test the spike, return and allocation reports against small, hand-calculated examples."""

from datetime import date

from tests import awkward_tables
from tests.awkward_tables import money
from tests.comparison import assert_rows_equal
from tillcast.plans.inventory import regional_stock_allocation
from tillcast.plans.products import category_return_cost
from tillcast.plans.promotions import company_spike_overlay
from tillcast.sources.schemas import TABLES


def write(folder, **tables):
    """Write tables, padding each row's omitted trailing columns with nulls."""
    widths = {name: len(TABLES[name].schema) for name in tables}
    padded = {
        n: [r + (None,) * (widths[n] - len(r)) for r in rows]
        for n, rows in tables.items()
    }
    return awkward_tables.write(folder, padded)


def test_spike_overlay_flags_spikes_and_lists_active_campaigns(spark, tmp_path):
    dates = [None, *[date(2022, 1, n) for n in range(1, 7)]]
    revenue = [None, *map(money, ("9.00", "10.00", "10.00", "10.01", "10.03", None))]
    ledger = [(1, dates[n], revenue[n]) for n in (1, 2, 3, 4, 6, 1)]
    ledger += [
        (1, dates[5], money(4)),
        (2, dates[5], money("6.03")),
        (1, date(2021, 1, 5), money(99)),
    ]
    periods = [("old", "12/30/2021", "1/1/2022"), ("a", "1/4/2022", "1/5/2022")]
    periods += [("B", "2022-01-05", "2022-01-05"), (None, "1/2/2022", "1/2/2022")]
    promotions = [
        (promo_id, None, None, None, *date_bounds) for promo_id, *date_bounds in periods
    ]
    data_dir = write(tmp_path, daily_ledger=ledger, promotions=promotions)
    campaigns = {1: ([], True), 4: (["a"], True), 5: (["B", "a"], True)}
    expected = [
        (dates[n], revenue[n], *campaigns.get(n, ([], False)), n == 5)
        for n in range(1, 7)
    ]
    assert_rows_equal(company_spike_overlay(spark, data_dir), expected)


def test_returns_and_reviews_are_counted_once_per_category(spark, tmp_path):
    data_dir = write(
        tmp_path,
        products=[(1, None, "Coats"), (2, None, "Coats"), (3, None, "Never sold")],
        order_items=[
            (1, 1, 3, money(10), money(5)),
            (2, 1, 1, money(15), money(0)),
            (3, 1, -1),
        ],
        order_returns=[
            (1, 1, 1, None, None, 1, money(8)),
            (2, 9, 2, None, None, 2, money(2)),
        ],
        product_reviews=[
            (1, 1, 1, 1, None, 5),
            (2, 1, 1, 1, None, 3),
            (3, 1, 2, 1, None, 1),
        ],
    )
    expected = ("Coats", 4, money(40), 3, money(10), 0.75, money(30), 0.25, 3.0)
    assert_rows_equal(category_return_cost(spark, data_dir), [expected])


def test_allocation_uses_largest_remainder_and_breaks_ties_by_region(spark, tmp_path):
    data_dir = write(
        tmp_path,
        products=[(1, None, "Coats")],
        inventory=[(1, date(2022, 12, 31), 7, 0, 42, 10)],
        zip_areas=[(1, None, "b"), (2, None, "a"), (3, None, "Z")],
        shop_orders=[(n, date(2022, 5, 1), None, n) for n in (1, 2, 3)],
        order_items=[(1, 1, 3), (2, 1, 1), (3, 1, 1)],
    )
    allocations = {"b": (0.6, 4), "a": (0.2, 1), "Z": (0.2, 2)}
    expected = [
        (1, region, s, n, 62 * s, n / (62 * s))
        for region, (s, n) in allocations.items()
    ]
    assert_rows_equal(regional_stock_allocation(spark, data_dir), expected)
