"""Feature tables for forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.business import (
    BASE_YEAR,
    FIRST_TRADING_DAY,
    HOLIDAYS,
    HORIZON,
    LEDGER_MEASURES,
)
from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import Holidays, Period
from tillcast.operators import campaigns, features
from tillcast.plans.ledger import STORE_KEYS, clean_ledger
from tillcast.plans.promotions import campaigns_between
from tillcast.sources.catalog import Catalog


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-week and two-week lags of revenue and cost per store and day."""
    ledger = clean_ledger(spark, data_dir)
    return features.lag_features(ledger, "sale_date", LEDGER_MEASURES, keys=STORE_KEYS)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and dispersion of revenue over the prior 7 and 30 days per store and day."""
    ledger = clean_ledger(spark, data_dir).drop("cogs")
    return features.rolling_features(ledger, "sale_date", "revenue", keys=STORE_KEYS)


def calendar_features(
    spark: SparkSession, data_dir: str, holidays: Holidays = HOLIDAYS
) -> DataFrame:
    """Return calendar fields and weekend and holiday flags per store and day."""
    ledger = clean_ledger(spark, data_dir)
    return features.calendar_features(ledger, "sale_date", holidays, BASE_YEAR).select(
        *STORE_KEYS,
        "sale_date",
        "revenue",
        "sale_year",
        "quarter_no",
        "month_no",
        "day_no",
        "day_of_year",
        "weekday_no",
        "years_ahead",
        "is_weekend",
        "is_holiday",
    )


def promo_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active campaign features per category and day of the history and forecast horizon."""
    products = Catalog(spark, data_dir).raw("products")
    categories = products.filter(all_not_null("category")).select("category").distinct()
    period = Period(FIRST_TRADING_DAY, HORIZON.last)
    category_dates = categories.withColumn("feature_date", period.each_day())
    period_campaigns = campaigns_between(
        spark, data_dir, lit(period.first), lit(period.last)
    )
    return campaigns.promo_features(
        category_dates, "feature_date", period_campaigns, "category"
    )
