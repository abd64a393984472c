"""Business rule checks. Violations are reported, never dropped; equal values and nulls always pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, datediff

from tillcast.functions.amounts import gross_amount
from tillcast.functions.numbers import MONEY_TOTAL, safe_divide
from tillcast.operators.cleaning import parse_dates
from tillcast.operators.reshape import stack_rows, union_all
from tillcast.operators.star import shipments_with_orders
from tillcast.skew import HotKeys

SHIPMENT_DATES = ("ship_date", "delivery_date")


@dataclass(frozen=True)
class Rule:
    """A constraint on the ``subject`` table: column ``value`` must not be less than column ``floor``."""

    name: str
    subject: str
    value: str
    floor: str

    def is_broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule, and false or null otherwise."""
        return col(self.value) < col(self.floor)


PRICE_BELOW_COST = Rule("price_below_cost", "products", "price", "cogs")
DISCOUNT_OVER_GROSS = Rule(
    "discount_over_gross", "lines", "gross_amount", "discount_amount"
)
SHIPPED_BEFORE_ORDER = Rule(
    "shipped_before_order", "parcels", "ship_date", "order_date"
)
DELIVERED_BEFORE_SHIPPED = Rule(
    "delivered_before_shipped", "parcels", "delivery_date", "ship_date"
)

SHIPMENT_RULES = (SHIPPED_BEFORE_ORDER, DELIVERED_BEFORE_SHIPPED)
RULES = (PRICE_BELOW_COST, DISCOUNT_OVER_GROSS, *SHIPMENT_RULES)


def _with_gross_amount(items: DataFrame) -> DataFrame:
    return items.withColumn("gross_amount", gross_amount().cast(MONEY_TOTAL))


def join_shipment_dates(
    shipments: DataFrame, orders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Parse ship and delivery dates and inner-join the order date. Unparseable dates become null."""
    parsed_shipments = parse_dates(shipments, SHIPMENT_DATES, strict=False)
    return shipments_with_orders(
        parsed_shipments, orders.select("order_id", "order_date"), hot_keys
    )


def find_products_below_cost(products: DataFrame) -> DataFrame:
    """Return products priced below cost, with the loss per unit."""
    loss = (col("cogs") - col("price")).cast(MONEY_TOTAL)
    return products.filter(PRICE_BELOW_COST.is_broken()).withColumn(
        "loss_per_unit", loss
    )


def find_excess_discounts(items: DataFrame) -> DataFrame:
    """Return order lines whose discount exceeds their gross amount, with the excess."""
    excess = (col("discount_amount") - col("gross_amount")).cast(MONEY_TOTAL)
    return (
        _with_gross_amount(items)
        .filter(DISCOUNT_OVER_GROSS.is_broken())
        .withColumn("excess", excess)
    )


def shipped_before_order(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return shipments whose ship date precedes the order date."""
    return join_shipment_dates(shipments, orders).filter(
        SHIPPED_BEFORE_ORDER.is_broken()
    )


def delivered_before_ship(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return shipments that match an order and whose delivery date precedes the ship date."""
    return join_shipment_dates(shipments, orders).filter(
        DELIVERED_BEFORE_SHIPPED.is_broken()
    )


def find_shipment_violations(
    shipments: DataFrame, orders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return one row per shipment and violated date rule, with ``days_early``, using a single join."""
    checks = {
        rule.name: {"days_early": datediff(rule.floor, rule.value)}
        for rule in SHIPMENT_RULES
    }
    return (
        join_shipment_dates(shipments, orders, hot_keys)
        .select("*", stack_rows("rule_name", checks))
        .filter(col("days_early") > 0)
        .select("order_id", "rule_name", "order_date", *SHIPMENT_DATES, "days_early")
    )


def rule_summary(tables: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Report rows checked, violations and pass rate per rule, in a single pass over each table."""
    aggs_by_subject: dict[str, dict[str, dict[str, Column]]] = {}
    for rule in rules:
        aggs = {"checked": count("*"), "violations": count_if(rule.is_broken())}
        aggs_by_subject.setdefault(rule.subject, {})[rule.name] = aggs
    summary = union_all(
        tables[subject].agg(stack_rows("rule_name", aggs_by_rule))
        for subject, aggs_by_rule in aggs_by_subject.items()
    )
    pass_count = col("checked") - col("violations")
    return summary.withColumn("pass_pct", safe_divide(100 * pass_count, "checked"))


def audit_rules(
    products: DataFrame,
    items: DataFrame,
    shipments: DataFrame,
    orders: DataFrame,
    shipment_hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the ``rule_summary`` for the price, discount and shipment date rules."""
    tables = {
        "products": products,
        "lines": _with_gross_amount(items),
        "parcels": join_shipment_dates(shipments, orders, shipment_hot_keys),
    }
    return rule_summary(tables, RULES)
