"""Tests for the boundary conditions of business rules."""

from datetime import date
from decimal import Decimal

from tests.comparison import assert_rows_equal
from tillcast.operators import rules


def test_flags_only_prices_strictly_below_non_null_cost(spark):
    products = spark.createDataFrame([(5, 6), (5, 5), (None, 5)], "price int, cogs int")
    assert_rows_equal(
        rules.find_products_below_cost(products), [(5, 6, Decimal("1.00"))]
    )


def test_discount_equal_to_line_value_is_allowed(spark):
    order_items = [
        (2, Decimal(10), Decimal(discount)) for discount in ("20.00", "20.01")
    ]
    schema = "quantity int, unit_price decimal(18,2), discount_amount decimal(18,2)"
    violations = rules.find_excess_discounts(spark.createDataFrame(order_items, schema))
    assert_rows_equal(violations.select("excess"), [(Decimal("0.01"),)])


def test_shipment_rules_compare_parsed_dates_and_skip_orphan_records(spark):
    early_shipment, early_delivery, same_day, lexically_reversed, orphan = range(5)
    shipment_rows = [
        (early_shipment, "2020-09-04", "2020-09-08"),
        (early_delivery, "2020-09-07", "9/6/2020"),
        (same_day, "9/5/2020", "2020-09-05"),
        (lexically_reversed, "9/30/2020", "10/1/2020"),
        (orphan, "2020-09-07", "2020-09-06"),
    ]
    shipments = spark.createDataFrame(
        shipment_rows, ["order_id", "ship_date", "delivery_date"]
    )
    order_rows = [(order_id, date(2020, 9, 5)) for order_id in range(orphan)]
    orders = spark.createDataFrame(order_rows, ["order_id", "order_date"])
    for rule, expected_order_id in (
        (rules.shipped_before_order, early_shipment),
        (rules.delivered_before_ship, early_delivery),
    ):
        assert_rows_equal(
            rule(shipments, orders).select("order_id"), [(expected_order_id,)]
        )
