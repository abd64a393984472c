"""Inventory metrics: stockout frequency, turnover and lost sales.

The input has one row per product and month, so rows per product are bounded by the month count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat_ws,
    count,
    count_if,
    last_day,
    when,
    zeroifnull,
)

from tillcast.functions.amounts import net_amount
from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import days_in_month
from tillcast.functions.numbers import exact_mean, safe_divide, total
from tillcast.operators.joins import attach
from tillcast.operators.quantiles import quartiles
from tillcast.operators.star import items_with_dates, product_categories
from tillcast.skew import HotKeys
from tillcast.sources.scratch import materialize

OVERSTOCK_DAYS = 90


def open_days() -> Column:
    """Return the number of days in the month that the product was in stock."""
    return days_in_month("month_end") - col("stockout_days")


def has_valid_stockout_days() -> Column:
    """Check that ``stockout_days`` is non-null and between zero and the length of the month."""
    return col("stockout_days").between(0, days_in_month("month_end"))


def filter_valid_months(inventory: DataFrame) -> DataFrame:
    """Keep rows usable for demand estimation: non-negative sales and valid stockout days."""
    return inventory.filter((col("units_sold") >= 0) & has_valid_stockout_days())


def with_category(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product category, dropping rows for products without one."""
    return inventory.join(product_categories(products), "product_id")


def stockout_trend(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the out-of-stock product share and total stockout days per month and category."""
    stockout_count = count_if(col("stockout_flag") == 1)
    return (
        with_category(inventory, products)
        .groupBy("month_end", "category")
        .agg(
            count("*").alias("product_count"),
            stockout_count.alias("stockout_products"),
            safe_divide(stockout_count, count("*")).alias("stockout_share"),
            total("stockout_days").alias("stockout_days"),
        )
    )


def inventory_kpis(
    inventory: DataFrame, products: DataFrame, overstock_days: int = OVERSTOCK_DAYS
) -> DataFrame:
    """Compute monthly fill rate, sell-through, days of supply and overstock count per category."""
    valid_df = filter_valid_months(inventory).filter(col("stock_on_hand") >= 0)
    days = days_in_month("month_end")
    units_sold = F.sum("units_sold")
    stock = F.sum("stock_on_hand")
    is_overstocked = col("stock_on_hand") * days > col("units_sold") * overstock_days
    return (
        with_category(valid_df, products)
        .groupBy("month_end", "category")
        .agg(
            count("*").alias("product_count"),
            units_sold.alias("units_sold"),
            stock.alias("stock_on_hand"),
            safe_divide(F.sum(open_days()), F.sum(days)).alias("fill_rate"),
            safe_divide(units_sold, units_sold + stock).alias("sell_through"),
            safe_divide(stock * days, units_sold).alias("days_of_supply"),
            count_if(is_overstocked).alias("overstock_products"),
        )
    )


def inventory_matrix(inventory: DataFrame) -> DataFrame:
    """Classify products as fast/slow and deep/lean against the medians of products with sales."""
    units_sold, stock = (
        F.sum(name).cast("decimal(20,0)") for name in ("units_sold", "stock_on_hand")
    )
    days = F.sum(days_in_month("month_end"))
    months = count("*")
    # Each metric is a single division of two integers, so equal ratios yield identical doubles.
    turnover = materialize(
        inventory.filter((col("units_sold") >= 0) & (col("stock_on_hand") >= 0))
        .groupBy("product_id")
        .agg(
            months.alias("month_count"),
            safe_divide(units_sold, days).alias("daily_units"),
            safe_divide(stock * days, months * units_sold).alias("days_of_supply"),
        )
    )
    metrics = ["daily_units", "days_of_supply"]
    has_sales = all_not_null("days_of_supply")
    values = turnover.filter(has_sales).unpivot([], metrics, "figure", "value")
    metric_quartiles = quartiles(values, "value", ["figure"])
    medians = metric_quartiles.agg(
        *[
            F.max(when(col("figure") == m, col("q2"))).alias(f"median_{m}")
            for m in metrics
        ]
    )
    is_fast, is_deep = (col(metric) > col(f"median_{metric}") for metric in metrics)
    velocity = when(is_fast, "fast").otherwise("slow")
    depth = when(is_deep, "deep").otherwise("lean")
    stock_class = when(has_sales, concat_ws("_", velocity, depth)).otherwise("no_sales")
    return attach(turnover, medians).select(
        *turnover.columns, stock_class.alias("stock_class")
    )


def stockout_adjust(inventory: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate monthly demand and lost revenue from each month's in-stock daily sales rate.

    Estimates are null for months with no in-stock days.
    """
    units_sold = col("units_sold").cast("double")
    lost_units = safe_divide(units_sold * col("stockout_days"), open_days())
    return (
        filter_valid_months(inventory)
        .join(products.select("product_id", "price"), "product_id")
        .select(
            "product_id",
            "month_end",
            "units_sold",
            "stockout_days",
            safe_divide(units_sold * days_in_month("month_end"), open_days()).alias(
                "estimated_demand"
            ),
            lost_units.alias("lost_units"),
            (lost_units * col("price")).alias("lost_revenue"),
        )
    )


def stockout_sales_impact(
    inventory: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compare mean order revenue in stockout and in-stock months, for products that have both."""
    sales = (
        items_with_dates(items, orders, hot_keys)
        .groupBy("product_id", last_day("order_date").alias("month"))
        .agg(F.sum(net_amount()).alias("sales"))
    )
    stockout_sales = when(col("stockout_flag") == 1, zeroifnull("sales"))
    in_stock_sales = when(col("stockout_flag") == 0, zeroifnull("sales"))
    return (
        inventory.withColumn("month", last_day("month_end"))
        .join(sales, ["product_id", "month"], "left")
        .groupBy("product_id")
        .agg(
            count(stockout_sales).alias("stockout_months"),
            count(in_stock_sales).alias("stocked_months"),
            exact_mean(stockout_sales).alias("mean_sales_stockout"),
            exact_mean(in_stock_sales).alias("mean_sales_stocked"),
        )
        .filter((col("stockout_months") > 0) & (col("stocked_months") > 0))
        .withColumn(
            "sales_ratio", safe_divide("mean_sales_stockout", "mean_sales_stocked")
        )
    )


def previous_month_stockouts(
    series: DataFrame, date: str, inventory: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the category's ``stockout_share`` for the previous month, the latest known at the time."""
    by_month = inventory.withColumn("month_end", last_day("month_end"))
    shares = stockout_trend(by_month, products).select(
        "month_end", "category", "stockout_share"
    )
    return (
        series.withColumn("month_end", last_day(add_months(date, -1)))
        .join(shares, ["month_end", "category"], "left")
        .select(*series.columns, "stockout_share")
    )
