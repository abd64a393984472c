"""Product metrics: profit, returns and ratings.

Line items, returns and reviews are each aggregated per product before joining. This prevents
fan-out from multiple returns of one line item and avoids join skew from best sellers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tillcast.functions.amounts import net_amount
from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import (
    MONEY_TOTAL,
    money_ratio,
    money_total,
    safe_divide,
    total,
)
from tillcast.operators.joins import join_stats
from tillcast.operators.ranking import rank_rows
from tillcast.operators.sales import line_totals
from tillcast.sources.scratch import materialize

RATING_SCALE = (1, 5)

_RANKS = {
    "revenue_rank": "revenue",
    "profit_rank": "gross_profit",
    "margin_rank": "gross_margin",
}


def with_profit(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``category`` and ``gross_profit`` to the line totals of products with a known cost."""
    costs = products.filter(all_not_null("cogs")).select(
        "product_id", "category", "cogs"
    )
    profit = col("net_sales") - col("units") * col("cogs")
    return totals.join(costs, "product_id").withColumn(
        "gross_profit", profit.cast(MONEY_TOTAL)
    )


def _profit_by(items: DataFrame, products: DataFrame, *by: str) -> DataFrame:
    return (
        with_profit(
            line_totals(items, "product_id"), products.filter(all_not_null("category"))
        )
        .groupBy(*by)
        .agg(
            F.sum("units").alias("units"),
            F.sum("net_sales").alias("revenue"),
            F.sum("gross_profit").alias("gross_profit"),
        )
        .withColumn("gross_margin", money_ratio("gross_profit", "revenue"))
    )


def category_performance(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, gross profit and margin per category, with a rank for each metric."""
    return rank_rows(_profit_by(items, products, "category"), _RANKS, "category")


def product_performance(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, gross profit and margin per product, each ranked within the category."""
    metrics = _profit_by(items, products, "product_id", "category")
    return rank_rows(metrics, _RANKS, "product_id", ["category"])


def _sales_by_product(items: DataFrame) -> DataFrame:
    return (
        items.filter(col("quantity") > 0)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("sold_units"),
            money_total(net_amount()).alias("revenue"),
        )
    )


def return_totals(returns: DataFrame, *by: str) -> DataFrame:
    """Sum units and refunds for returns with a positive quantity."""
    return (
        returns.filter(col("return_quantity") > 0)
        .groupBy(*by)
        .agg(
            F.sum("return_quantity").alias("returned_units"),
            money_total("refund_amount").alias("refunds"),
        )
    )


def return_rate(items: DataFrame, returns: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the unit return rate, revenue and refunds for each known product with sales."""
    return (
        products.select("product_id", "category")
        .join(_sales_by_product(items), "product_id")
        .join(return_totals(returns, "product_id"), "product_id", "left")
        .fillna(0, ["returned_units", "refunds"])
        .withColumn("return_rate", safe_divide("returned_units", "sold_units"))
    )


def return_reasons(
    returns: DataFrame, products: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each return reason's count and share per value of each product column in ``by``."""
    reasons = materialize(
        returns.filter(all_not_null("return_reason"))
        .groupBy("product_id", "return_reason")
        .agg(count("*").alias("returns"), total("return_quantity").alias("units"))
        .join(products, "product_id")
        .unpivot(
            ["return_reason", "returns", "units"], list(by), "dimension", "segment"
        )
        .filter(all_not_null("segment"))
        .groupBy("dimension", "segment", "return_reason")
        .agg(
            F.sum("returns").alias("return_count"),
            F.sum("units").alias("returned_units"),
        )
    )
    # Reasons may be high-cardinality free text, so join segment totals instead of using a window.
    segment_keys = ["dimension", "segment"]
    totals = reasons.groupBy(*segment_keys).agg(
        F.sum("return_count").alias("all_returns")
    )
    return join_stats(reasons, totals, segment_keys).select(
        *reasons.columns, safe_divide("return_count", "all_returns").alias("share")
    )


def _ratings_by_product(reviews: DataFrame) -> DataFrame:
    return (
        reviews.filter(
            all_not_null("product_id") & col("rating").between(*RATING_SCALE)
        )
        .groupBy("product_id")
        .agg(count("*").alias("review_count"), avg("rating").alias("mean_rating"))
    )


def return_cost(
    items: DataFrame,
    returns: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    by: str,
) -> DataFrame:
    """Compute the cost of returns and the mean rating for each product group with sales.

    Returns and reviews count toward their product's group even if that product was never sold.
    """
    product_metrics = (
        _sales_by_product(items)
        .unionByName(return_totals(returns, "product_id"), allowMissingColumns=True)
        .unionByName(_ratings_by_product(reviews), allowMissingColumns=True)
    )
    revenue = money_total("revenue")
    refunds = money_total("refunds")
    rating_sum = F.sum(col("mean_rating") * col("review_count"))
    return (
        product_metrics.join(
            products.filter(all_not_null(by)).select("product_id", by), "product_id"
        )
        .groupBy(by)
        .agg(
            F.sum("sold_units").alias("sold_units"),
            revenue.alias("revenue"),
            total("returned_units").alias("returned_units"),
            refunds.alias("refunds"),
            safe_divide(total("returned_units"), F.sum("sold_units")).alias(
                "return_rate"
            ),
            (revenue - refunds).cast(MONEY_TOTAL).alias("kept_revenue"),
            money_ratio(refunds, revenue).alias("refund_share"),
            safe_divide(rating_sum, F.sum("review_count")).alias("mean_rating"),
        )
        .filter(all_not_null("sold_units"))
    )


def rating_vs_returns(
    reviews: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute mean rating and return rate per rated product, ignoring out-of-range ratings."""
    return (
        _ratings_by_product(reviews)
        .join(_sales_by_product(items).drop("revenue"), "product_id", "left")
        .join(
            return_totals(returns, "product_id").drop("refunds"), "product_id", "left"
        )
        .fillna(0, ["sold_units", "returned_units"])
        .withColumn("return_rate", safe_divide("returned_units", "sold_units"))
    )
