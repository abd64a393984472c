"""A gradient-boosted tree model of monthly units sold per product.

The baseline multiplies the product's recent sales per in-stock day by the month's in-stock days.
The trees are fitted to the residual of that baseline in log space.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    lit,
    log1p,
    when,
    zeroifnull,
)

from tillcast.functions.dates import days_in_month, month_index
from tillcast.functions.numbers import safe_divide
from tillcast.models.boosting import (
    BoostedTrees,
    BoostingConfig,
    Features,
    category_codes,
    one_hot_features,
)
from tillcast.operators.cleaning import log_transform
from tillcast.operators.inventory import has_valid_stockout_days, open_days
from tillcast.operators.joins import join_stats, scalar
from tillcast.sources.scratch import staged

# Window bounds for sales per in-stock day, as month offsets from the month being predicted.
_LOOKBACK_WINDOWS = {
    "last_month": (-1, -1),
    "last_quarter": (-3, -1),
    "last_year": (-12, -1),
    "year_ago": (-12, -12),
}


def _with_history(monthly_sales: DataFrame) -> DataFrame:
    product_window = Window.partitionBy("product_id").orderBy(month_index("month_end"))

    def sales_rate(start: int, end: int) -> Column:
        frame = product_window.rangeBetween(start, end)
        return safe_divide(
            F.sum("units_sold").over(frame), F.sum("open_days").over(frame)
        )

    in_stock_days = when(has_valid_stockout_days(), open_days()).otherwise(
        days_in_month("month_end")
    )
    return monthly_sales.withColumn("open_days", in_stock_days).withColumns(
        {
            **{name: sales_rate(*bounds) for name, bounds in _LOOKBACK_WINDOWS.items()},
            "lifetime": sales_rate(Window.unboundedPreceding, -1),
            "naive": F.sum("units_sold").over(product_window.rangeBetween(-1, -1)),
            "months_seen": count("*").over(product_window.rangeBetween(-12, -1)),
            "stockouts_before": avg("stockout_flag").over(
                product_window.rangeBetween(-3, -1)
            ),
        }
    )


def _build_features() -> Features:
    numeric = {
        name: safe_divide(name, "daily_rate")
        for name in (*_LOOKBACK_WINDOWS, "lifetime")
    }
    passthrough_cols = (
        "daily_rate",
        "months_seen",
        "stockouts_before",
        "price_log",
        "open_days",
    )
    numeric |= {
        name: col(name)
        for name in (*passthrough_cols, "stockout_flag", "stockout_days")
    }
    month = F.month("month_end")
    calendar = {"month": month, **one_hot_features("month", month, range(1, 13))}
    return numeric | calendar | {"category": col("category_code")}


def product_demand_forecast(
    inventory: DataFrame,
    products: DataFrame,
    test_start: date,
    config: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train on the months before ``test_start`` and predict each remaining month from its history.

    Each row has ``actual``, ``predicted`` and ``naive`` (previous month's) units. If there are no
    training months, the prediction falls back to the baseline.
    """
    catalogue = log_transform(
        products.select("product_id", "category", "price"), "price"
    )
    monthly_sales = inventory.filter(col("units_sold") >= 0).drop(
        "stock_on_hand", "units_received"
    )
    history = staged(_with_history(monthly_sales.join(catalogue, "product_id")))
    is_training = col("month_end") < test_start
    global_rate = scalar(
        history.filter(is_training),
        safe_divide(F.sum("units_sold"), F.sum("open_days")),
    )
    daily_rate = coalesce("last_year", "lifetime", global_rate, lit(0.0))
    with_rate = history.withColumn("daily_rate", daily_rate)
    log_baseline = log1p(col("daily_rate") * col("open_days"))
    label = log1p("units_sold") - log_baseline
    codes = category_codes(with_rate.filter(is_training), "category", label)
    encoded = join_stats(with_rate, codes, ["category"])
    model = BoostedTrees.fit(
        encoded.filter(is_training), _build_features(), label, config
    )
    predicted_units = expm1(log_baseline + zeroifnull("prediction"))
    return model.predict(encoded.filter(~is_training)).select(
        "product_id",
        "month_end",
        col("units_sold").alias("actual"),
        "naive",
        greatest(predicted_units, lit(0.0)).alias("predicted"),
    )
