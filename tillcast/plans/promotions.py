"""Revenue and margin impact of campaigns and holidays, computed on deduplicated tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillcast.business import BASE_YEAR, HOLIDAYS, NO_PROMO
from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import Holidays, Period
from tillcast.functions.numbers import MONEY_TOTAL
from tillcast.models.controlled_lift import controlled_lift
from tillcast.models.promo_effect import fit_promo_effect
from tillcast.operators import campaigns, cleaning, discounts, quantiles, sales, star
from tillcast.operators.timeseries import date_span
from tillcast.plans.ledger import STORE_KEYS, clean_ledger
from tillcast.plans.quality import clean_promotions
from tillcast.sources.catalog import Catalog
from tillcast.sources.scratch import materialize


def campaigns_between(
    spark: SparkSession, data_dir: str, start: Column, end: Column
) -> DataFrame:
    """Return the cleaned campaigns, clipped to the date range from ``start`` to ``end``."""
    return campaigns.clip_campaigns(clean_promotions(spark, data_dir), start, end)


def overlay_campaigns(
    ledger: DataFrame, promotions: DataFrame, year: int = BASE_YEAR
) -> DataFrame:
    """Tag each store's daily revenue in ``year`` with the campaigns active on that date."""
    tagged = campaigns.promo_overlay(
        ledger, "sale_date", promotions, Period.of_year(year)
    )
    return tagged.select(*STORE_KEYS, "sale_date", "promo_id", "promo_name", "revenue")


def promo_revenue_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the base year's daily revenue with active campaigns to help explain revenue peaks."""
    ledger = Catalog(spark, data_dir).distinct("daily_ledger")
    return overlay_campaigns(ledger, clean_promotions(spark, data_dir))


def company_spike_overlay(
    spark: SparkSession, data_dir: str, year: int = BASE_YEAR
) -> DataFrame:
    """Return company-wide daily revenue for ``year`` with active campaigns and a spike flag."""
    period = Period.of_year(year)
    ledger = Catalog(spark, data_dir).distinct("daily_ledger")
    daily_totals = materialize(
        cleaning.filter_range(ledger, "sale_date", period.first, period.last)
        .groupBy("sale_date")
        .agg(F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))
    )
    is_spike = coalesce(quantiles.is_above_fence(daily_totals, "revenue"), lit(False))
    flagged = quantiles.flag_outliers(daily_totals, "revenue")
    promotions = clean_promotions(spark, data_dir)
    tagged = campaigns.list_campaigns(flagged, "sale_date", promotions, period)
    return tagged.select(
        *daily_totals.columns, "promo_ids", "has_promo", is_spike.alias("is_spike")
    )


def promo_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean daily revenue per store in each campaign with the two weeks before and after."""
    ledger = clean_ledger(spark, data_dir)
    events = clean_promotions(spark, data_dir)
    study = campaigns.event_study(
        ledger, "sale_date", "revenue", events, "promo_id", keys=STORE_KEYS
    )
    return study.drop("total_during")


def holiday_uplift(
    spark: SparkSession, data_dir: str, holidays: Holidays = HOLIDAYS
) -> DataFrame:
    """Compare each store's revenue on each holiday with the two weeks before and after it."""
    ledger = clean_ledger(spark, data_dir)
    return campaigns.holiday_uplift(
        ledger, "sale_date", "revenue", holidays, STORE_KEYS
    )


def promo_effect_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate campaign revenue lift per store, controlling for trend, weekday and month."""
    ledger = clean_ledger(spark, data_dir)
    promotions = campaigns_between(spark, data_dir, *date_span(ledger, "sale_date"))
    features = campaigns.promo_features(ledger, "sale_date", promotions)
    return fit_promo_effect(features, "sale_date", "revenue", "has_promo", STORE_KEYS)


def campaign_controlled_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category campaign's lift in units and net sales over untargeted categories."""
    catalog = Catalog(spark, data_dir)
    hot_keys = catalog.hot_keys("order_items")
    dated_items = star.items_with_dates(*catalog.lines_and_orders(), hot_keys)
    categories = star.product_categories(catalog.distinct("products"))
    lines = star.items_with_products(dated_items, categories, hot_keys)
    daily_totals = sales.line_totals(lines, "order_date", "category")
    promotions = clean_promotions(spark, data_dir)
    return controlled_lift(
        daily_totals, "order_date", ["units", "net_sales"], promotions
    )


def _compare_promo_lines(
    catalog: Catalog, products: DataFrame, *by: Column | str
) -> DataFrame:
    items = catalog.distinct("order_items")
    returns = catalog.distinct("order_returns")
    return discounts.promo_comparison(
        items, products, returns, by, catalog.hot_keys("order_items")
    )


def promo_vs_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, margin and returns of lines with and without a promo code, per category."""
    catalog = Catalog(spark, data_dir)
    products = catalog.distinct("products").filter(all_not_null("category"))
    is_promoted = (col("promo_id") != NO_PROMO).alias("promoted")
    return _compare_promo_lines(catalog, products, "category", is_promoted)


def campaign_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, margin and returns per promo code to identify unprofitable campaigns."""
    catalog = Catalog(spark, data_dir)
    metrics = _compare_promo_lines(catalog, catalog.distinct("products"), "promo_id")
    promo_names = catalog.distinct("promotions").select("promo_id", "promo_name")
    return promo_names.join(metrics, "promo_id", "right")


def discount_vs_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross margin by discount depth."""
    read_table = Catalog(spark, data_dir).distinct
    return discounts.discount_vs_margin(
        read_table("order_items"), read_table("products")
    )
