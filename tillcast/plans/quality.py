"""Cleaned views of individual tables and reports of business rule violations."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.business import NO_PROMO
from tillcast.operators import campaigns, cleaning, csv_lines, rules
from tillcast.plans.pricing import PRICE_LIST_COLUMNS
from tillcast.sources.catalog import Catalog


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order lines, fill missing promo codes with the default and add net sales."""
    lines = Catalog(spark, data_dir).distinct("order_items")
    pruned_lines = cleaning.drop_sparse_columns(lines, ["promo_id_2"])
    return cleaning.net_sales(
        cleaning.fill_defaults(pruned_lines, {"promo_id": NO_PROMO})
    )


def clean_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate campaigns, parse dates, fill missing categories and validate date ranges."""
    return campaigns.clean_campaigns(Catalog(spark, data_dir).distinct("promotions"))


def shipment_date_parsing(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse raw shipment dates and flag malformed values, or fail on them if ``strict`` is set."""
    shipments = Catalog(spark, data_dir).raw("shipments")
    return cleaning.parse_dates(
        shipments, rules.SHIPMENT_DATES, strict=strict, flag_prefix="bad_"
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each traffic file from all values, without sampling."""
    return csv_lines.infer_line_types(Catalog(spark, data_dir).raw("traffic_csv_lines"))


def business_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct rows checked and failed for each price, discount and shipment date rule."""
    catalog = Catalog(spark, data_dir)
    products, items, orders = map(
        catalog.distinct, ("products", "order_items", "shop_orders")
    )
    shipments = catalog.clustered("shipments")
    return rules.audit_rules(
        products, items, shipments, orders, catalog.hot_keys("shipments")
    )


def products_below_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose list price is below their unit cost."""
    return rules.find_products_below_cost(
        Catalog(spark, data_dir).distinct("products").select(*PRICE_LIST_COLUMNS)
    )


def excess_discount_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated order lines whose discount exceeds their gross amount."""
    # Deduplicate after filtering so that only the few violating rows are shuffled.
    violations = rules.find_excess_discounts(
        Catalog(spark, data_dir).raw("order_items")
    )
    return cleaning.drop_duplicate_rows(violations).drop("promo_id_2")


def shipment_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct shipments shipped before the order date or delivered before the ship date."""
    catalog = Catalog(spark, data_dir)
    shipments = catalog.clustered("shipments")
    orders = catalog.distinct("shop_orders")
    return rules.find_shipment_violations(
        shipments, orders, catalog.hot_keys("shipments")
    )
