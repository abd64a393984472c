"""Schemas, keys and uniqueness guarantees of the retail tables."""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillcast.functions.numbers import MONEY

LONG = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()


class KeyRule(Enum):
    """What an export guarantees about rows that share a key."""

    UNIQUE = auto()  # no duplicate keys
    COPIES = auto()  # rows with the same key are exact duplicates
    NONE = auto()  # rows with the same key may differ


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, its logical primary key and that key's uniqueness guarantee."""

    schema: StructType
    key: tuple[str, ...]
    key_rule: KeyRule


def _table(key: tuple[str, ...], key_rule: KeyRule, **columns: DataType) -> TableSpec:
    fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return TableSpec(StructType(fields), key, key_rule)


TABLES = {
    "order_items": _table(
        ("order_id", "product_id"),
        KeyRule.NONE,
        order_id=LONG,
        product_id=LONG,
        quantity=INT,
        unit_price=MONEY,
        discount_amount=MONEY,
        promo_id=TEXT,
        promo_id_2=TEXT,
    ),
    "shop_orders": _table(
        ("order_id",),
        KeyRule.COPIES,
        order_id=LONG,
        order_date=DATE,
        customer_id=LONG,
        zip=LONG,
        order_status=TEXT,
        payment_method=TEXT,
        order_source=TEXT,
        loaded_at=TimestampNTZType(),
    ),
    "products": _table(
        ("product_id",),
        KeyRule.UNIQUE,
        product_id=LONG,
        product_name=TEXT,
        category=TEXT,
        segment=TEXT,
        size=TEXT,
        color=TEXT,
        price=MONEY,
        cogs=MONEY,
    ),
    "zip_areas": _table(
        ("zip",), KeyRule.UNIQUE, zip=LONG, city=TEXT, region=TEXT, district=TEXT
    ),
    "shop_customers": _table(
        ("customer_id",),
        KeyRule.COPIES,
        customer_id=LONG,
        zip=LONG,
        city=TEXT,
        signup_date=TEXT,
        gender=TEXT,
        age_group=TEXT,
        acquisition_channel=TEXT,
    ),
    "shipments": _table(
        ("order_id",),
        KeyRule.NONE,
        order_id=LONG,
        ship_date=TEXT,
        delivery_date=TEXT,
        shipping_fee=MONEY,
    ),
    "order_returns": _table(
        ("return_id",),
        KeyRule.COPIES,
        return_id=LONG,
        order_id=LONG,
        product_id=LONG,
        return_date=DATE,
        return_reason=TEXT,
        return_quantity=INT,
        refund_amount=MONEY,
    ),
    "product_reviews": _table(
        ("review_id",),
        KeyRule.COPIES,
        review_id=LONG,
        order_id=LONG,
        product_id=LONG,
        customer_id=LONG,
        review_date=DATE,
        rating=INT,
        review_text=TEXT,
    ),
    "inventory": _table(
        ("product_id", "month_end"),
        KeyRule.COPIES,
        product_id=LONG,
        month_end=DATE,
        stock_on_hand=LONG,
        units_received=LONG,
        units_sold=LONG,
        stockout_days=INT,
        stockout_flag=INT,
    ),
    "daily_ledger": _table(
        ("store_id", "sale_date"),
        KeyRule.COPIES,
        store_id=LONG,
        sale_date=DATE,
        revenue=MONEY,
        cogs=MONEY,
    ),
    # A campaign's promo_id may be missing, so rows with the same key aren't always duplicates.
    "promotions": _table(
        ("promo_id",),
        KeyRule.NONE,
        promo_id=TEXT,
        promo_name=TEXT,
        promo_type=TEXT,
        discount_value=MONEY,
        start_date=TEXT,
        end_date=TEXT,
        applicable_category=TEXT,
        promo_channel=TEXT,
        stackable_flag=INT,
        min_order_value=MONEY,
    ),
    "traffic_csv_lines": _table(
        ("file_name", "line_no"),
        KeyRule.UNIQUE,
        file_name=TEXT,
        line_no=LONG,
        line=TEXT,
    ),
    "stockout_periods": _table(
        ("product_id", "start_date"),
        KeyRule.NONE,
        product_id=LONG,
        start_date=DATE,
        end_date=DATE,
    ),
}

# The tables that every shop exports. Traffic lines are raw text that still has to be parsed, and
# stockout reports are optional.
BUSINESS_TABLES = tuple(
    n for n in TABLES if n not in ("traffic_csv_lines", "stockout_periods")
)

# Free-text columns may contain line breaks. Any other CSV file can be split at any line.
FREE_TEXT_TABLES = frozenset(
    [
        "products",
        "zip_areas",
        "shop_customers",
        "order_returns",
        "product_reviews",
        "promotions",
    ]
)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )
