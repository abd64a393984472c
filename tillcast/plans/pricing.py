"""Distribution and outlier reports for product prices and order line values."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillcast.functions.amounts import net_amount
from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import MONEY_TOTAL
from tillcast.operators import cleaning, distributions, ordering, quantiles
from tillcast.operators.reshape import labelled_union, with_overall_group
from tillcast.operators.star import items_with_products, product_categories
from tillcast.sources.catalog import Catalog
from tillcast.sources.scratch import staged

log = logging.getLogger(__name__)

PRICE_LIST_COLUMNS = ("product_id", "product_name", "category", "price", "cogs")

_QUARTILES = ("q1", "q2", "q3")
_FENCES = ("lower_fence", "upper_fence")


def _load_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).distinct("products").select(*PRICE_LIST_COLUMNS)


def _as_doubles(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: col(name).cast("double") for name in columns})


def _with_net_amount(items: DataFrame) -> DataFrame:
    return items.filter(all_not_null("product_id")).withColumn(
        "net", net_amount().cast(MONEY_TOTAL)
    )


def top_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive products, breaking ties by lowest product ID."""
    products = _load_price_list(spark, data_dir)
    return ordering.top_k(products, "price", 10, "product_id").select(
        "place", *products.columns
    )


def price_outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with a price outlier flag and a log price for modelling."""
    return flag_price_outliers(_load_price_list(spark, data_dir))


def flag_price_outliers(products: DataFrame) -> DataFrame:
    """Flag price outliers, log their count and add a log-transformed price.

    Outliers are retained because premium products represent valid sales.
    """
    flagged = _as_doubles(
        quantiles.flag_outliers(products.select(*PRICE_LIST_COLUMNS), "price"), *_FENCES
    )
    summary = flagged.agg(
        count_if("is_outlier"), count("*"), F.max("upper_fence")
    ).first()
    log.info(
        "%d of %d products have an outlying price; the upper fence is %s", *summary
    )
    return cleaning.log_transform(flagged, "price")


def category_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose price is an IQR outlier within their category."""
    products = _load_price_list(spark, data_dir).filter(all_not_null("category"))
    return _as_doubles(
        quantiles.iqr_outliers(products, "price", keys=["category"]), *_FENCES
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for list prices, per category and overall (null category)."""
    products = with_overall_group(_load_price_list(spark, data_dir), "category")
    stats = quantiles.box_stats(products, "price", ["category"])
    return _as_doubles(stats, *_QUARTILES).withColumnRenamed(
        "value_count", "product_count"
    )


def price_cost_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fit between price and cost, per category and overall (null category)."""
    return distributions.price_cost_fit(_load_price_list(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build histograms of price and log price to show how the log transform reduces skew."""
    products = cleaning.log_transform(_load_price_list(spark, data_dir), "price")
    histograms = {
        name: distributions.histogram(products, name) for name in ("price", "price_log")
    }
    return labelled_union(histograms, "measure").withColumnRenamed(
        "value_count", "product_count"
    )


def price_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves to overlay on ``price_histogram``."""
    products = cleaning.log_transform(_load_price_list(spark, data_dir), "price")
    values = _as_doubles(products, "price").unpivot(
        [], ["price", "price_log"], "measure", "value"
    )
    return distributions.density_curve(values, "value", keys=["measure"])


def line_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated order lines whose net amount is an IQR outlier for their product."""
    lines = _with_net_amount(Catalog(spark, data_dir).distinct("order_items"))
    # The lines are read twice (to compute and apply the fences), so stage them to deduplicate once.
    staged_lines = staged(lines.select("order_id", "product_id", "quantity", "net"))
    return _as_doubles(
        quantiles.iqr_outliers(staged_lines, "net", keys=["product_id"]), *_FENCES
    )


def approx_line_value_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line value quartiles per category, with an exact count outside their fences."""
    catalog = Catalog(spark, data_dir)
    keys = ["category"]
    categories = product_categories(catalog.distinct("products"))
    items = _with_net_amount(catalog.distinct("order_items"))
    lines = items_with_products(items, categories, catalog.hot_keys("order_items"))
    counts = quantiles.outlier_counts(lines, "net", keys=keys, approx=True)
    return _as_doubles(counts, *_QUARTILES, *_FENCES).withColumnRenamed(
        "value_count", "line_count"
    )
