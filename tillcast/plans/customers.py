"""Customer value, frequency and retention reports over deduplicated orders of all statuses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.models import survival
from tillcast.operators import customers, star
from tillcast.sources.catalog import Catalog

SEGMENT_DIMENSIONS = ("age_group", "gender", "acquisition_channel")

_SEGMENT_KEYS = ("dimension", "segment")


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, spend and average order value, ranked by spend."""
    catalog = Catalog(spark, data_dir)
    items, orders = catalog.lines_and_orders()
    return customers.customer_value(items, orders)


def order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days between each customer's consecutive orders."""
    return customers.order_gaps(Catalog(spark, data_dir).distinct("shop_orders"))


def _reorder_curves(catalog: Catalog, first_only: bool = False) -> DataFrame:
    durations = survival.reorder_durations(catalog.raw("shop_orders"))
    if first_only:
        durations = durations.filter("is_first")
    segmented = survival.expand_by_segment(
        durations, catalog.distinct("shop_customers"), SEGMENT_DIMENSIONS
    )
    return survival.kaplan_meier(segmented, "wait_days", "reordered", _SEGMENT_KEYS)


def reorder_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's Kaplan-Meier curve: the share yet to reorder by days since an order."""
    curves = _reorder_curves(Catalog(spark, data_dir))
    return curves.drop("lower", "upper").withColumnRenamed("events", "reorders")


def reorder_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's median days to reorder, its 95% CI and the 365-day restricted mean."""
    curves = _reorder_curves(Catalog(spark, data_dir))
    summary = survival.summarize_curves(curves, "wait_days", 365, _SEGMENT_KEYS)
    return summary.withColumnRenamed("events", "reorders")


def second_order_log_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-rank test of each segment's time to second order against the other segments.

    Only each customer's first duration is used, since the test assumes independent observations.
    """
    curves = _reorder_curves(Catalog(spark, data_dir), first_only=True)
    segment_curves = curves.filter(col("dimension") != survival.OVERALL_SEGMENT)
    results = survival.log_rank(segment_curves, "wait_days", "segment", ["dimension"])
    return results.withColumnsRenamed({"waits": "customers", "events": "reorders"})


def order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the histogram of orders per customer."""
    return customers.order_frequency(Catalog(spark, data_dir).distinct("shop_orders"))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value, repeat rate and spend by age group, gender and acquisition channel."""
    catalog = Catalog(spark, data_dir)
    items, orders = catalog.lines_and_orders()
    customer_profiles = catalog.distinct("shop_customers")
    return customers.segment_performance(
        items, orders, customer_profiles, SEGMENT_DIMENSIONS
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each cohort, defined by month of first order."""
    return customers.cohort_retention(Catalog(spark, data_dir).raw("shop_orders"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per month and region, with subtotals and a grand total."""
    catalog = Catalog(spark, data_dir)
    orders = catalog.distinct("shop_orders")
    regions = catalog.distinct("zip_areas")
    return customers.active_customers(star.orders_with_geography(orders, regions))
