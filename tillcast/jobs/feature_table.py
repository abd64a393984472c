"""Feature table for training demand models, with one row per region, category and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, weekday

from tillcast.operators import campaigns, features, inventory, sales
from tillcast.operators.timeseries import date_span
from tillcast.plans.promotions import campaigns_between
from tillcast.plans.sales import load_sales_master
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.stored import StoredTable

FEATURE_TABLE = "demand_features"

_KEYS = ("region", "category")
_DATE_COLUMN = "feature_date"


def _build_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = Catalog(spark, data_dir)
    daily_sales = sales.daily_panel(
        load_sales_master(catalog), *_KEYS
    ).withColumnRenamed("order_date", _DATE_COLUMN)
    campaigns_df = campaigns_between(
        spark, data_dir, *date_span(daily_sales, _DATE_COLUMN)
    )
    inventory_df = catalog.distinct("inventory")
    products = catalog.distinct("products")
    return (
        daily_sales.transform(
            features.lag_features, _DATE_COLUMN, ["net_sales"], keys=_KEYS
        )
        .transform(features.rolling_features, _DATE_COLUMN, "net_sales", keys=_KEYS)
        .transform(campaigns.promo_features, _DATE_COLUMN, campaigns_df, "category")
        .transform(
            inventory.previous_month_stockouts, _DATE_COLUMN, inventory_df, products
        )
        .select(
            *_KEYS,
            _DATE_COLUMN,
            "net_sales",
            *[col(f"net_sales_lag_{lag}").alias(f"lag_{lag}") for lag in features.LAGS],
            *[f"mean_{window_size}" for window_size in features.WINDOWS],
            weekday(_DATE_COLUMN).alias("weekday_no"),
            month(_DATE_COLUMN).alias("month_no"),
            "has_promo",
            "stockout_share",
        )
    )


def build_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the ``demand_features`` table, partitioned by year, and return its rows."""
    table = StoredTable(spark, child(output_dir, FEATURE_TABLE))
    return table.replace(_build_demand_features(spark, data_dir), _DATE_COLUMN).read()


def demand_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily net sales with lag, rolling, calendar, promo and prior-month stockout features."""
    return build_feature_table(spark, data_dir, new_scratch_path(spark, "features"))
