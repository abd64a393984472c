"""Estimate demand censored by stockouts: daily demand = product level x monthly category factor.

Sales are only observed on in-stock days. Levels and factors are updated alternately so that
expected sales on those days match observed sales, giving the Poisson maximum-likelihood fit.
Products in a category share seasonal factors, so even a fully out-of-stock month gets an estimate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    element_at,
    lit,
    when,
    zeroifnull,
)

from tillcast.functions.numbers import safe_divide, total
from tillcast.operators.inventory import open_days, filter_valid_months, with_category
from tillcast.operators.joins import MAX_BROADCAST_ROWS
from tillcast.sources.scratch import materialize

ITERATIONS = 20

_MONTHS = range(1, 13)
_FACTOR_COLUMNS = [f"factor_{month}" for month in _MONTHS]


def _monthly_sums(value: Column, prefix: str) -> list[Column]:
    """Build one sum aggregate per calendar month, named ``<prefix>_1`` to ``<prefix>_12``."""
    month = F.month("month_end")
    return [
        total(when(month == m, value)).cast("double").alias(f"{prefix}_{m}")
        for m in _MONTHS
    ]


def _fit_levels(exposure: DataFrame, iterations: int) -> DataFrame:
    """Fit each product's ``level`` and its category's monthly ``factors``.

    Each iteration scans one row per product and shuffles one row of partial sums per category and
    task.
    """
    weighted_days = sum(col(f"open_{m}") * col(f"factor_{m}") for m in _MONTHS)
    level = zeroifnull(safe_divide("all_sold", weighted_days))
    factor_exprs = [
        safe_divide(F.sum(f"sold_{m}"), F.sum(col(f"open_{m}") * col("level"))).alias(
            f"factor_{m}"
        )
        for m in _MONTHS
    ]
    categories = materialize(exposure.select("category").distinct())
    can_broadcast = categories.count() <= MAX_BROADCAST_ROWS

    def join_factors(products: DataFrame, factors: DataFrame) -> DataFrame:
        return products.join(
            broadcast(factors) if can_broadcast else factors, "category"
        )

    factors = categories.withColumns(dict.fromkeys(_FACTOR_COLUMNS, lit(1.0)))
    for _ in range(iterations):
        levels = (
            join_factors(exposure, factors)
            .withColumn("level", level)
            .drop(*_FACTOR_COLUMNS)
        )
        factors = materialize(levels.groupBy("category").agg(*factor_exprs)).fillna(1.0)
    fitted = join_factors(levels, factors)
    return fitted.select(
        "product_id", "level", array(*_FACTOR_COLUMNS).alias("factors")
    )


def fit_censored_demand(
    inventory: DataFrame, products: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Estimate ``daily_demand`` and units sold plus lost to stockouts, per product and month."""
    if iterations < 1:
        raise ValueError("The fit needs at least one iteration")
    valid_months = filter_valid_months(inventory)
    product_totals = valid_months.groupBy("product_id").agg(
        F.sum("units_sold").alias("all_sold"),
        *_monthly_sums(col("units_sold"), "sold"),
        *_monthly_sums(open_days(), "open"),
    )
    fitted = _fit_levels(
        materialize(with_category(product_totals, products)), iterations
    )
    daily_demand = col("level") * element_at("factors", F.month("month_end"))
    return valid_months.join(fitted, "product_id").select(
        "product_id",
        "month_end",
        daily_demand.alias("daily_demand"),
        (col("units_sold") + daily_demand * col("stockout_days")).alias(
            "adjusted_units"
        ),
    )
