"""Sales aggregations over time and across the region and category hierarchy."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    last_day,
    lit,
    median,
    row_number,
    stddev_samp,
    when,
    year,
)

from tillcast.functions.amounts import gross_amount, net_amount
from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import DAY, MONTH, Grain
from tillcast.functions.numbers import (
    MONEY_TOTAL,
    correlation,
    exact_mean,
    money_ratio,
    money_total,
    safe_divide,
    has_multiple_values,
)
from tillcast.operators.joins import scalar
from tillcast.operators.star import items_with_products, product_categories
from tillcast.operators.timeseries import fill_panel, totals_by
from tillcast.skew import HotKeys


def filter_lines_with_net_amount(items: DataFrame) -> DataFrame:
    """Keep order lines with a non-null quantity, unit price and discount."""
    return items.filter(all_not_null("quantity", "unit_price", "discount_amount"))


def filter_positive_lines(items: DataFrame) -> DataFrame:
    """Keep lines with a net amount and a positive quantity and price, as per-unit rates require."""
    return filter_lines_with_net_amount(items).filter(
        (col("quantity") > 0) & (col("unit_price") > 0)
    )


def line_totals(items: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate line count, units, gross sales, discounts and net sales per group.

    Lines without a net amount are excluded. Pre-aggregating by order or product before joining
    that table leaves one row per join key, which avoids skew and lets the join reuse the
    partitioning.
    """
    return (
        filter_lines_with_net_amount(items)
        .groupBy(*group_cols)
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            money_total(gross_amount()).alias("gross_sales"),
            money_total("discount_amount").alias("discounts"),
            money_total(net_amount()).alias("net_sales"),
        )
    )


def _net_sales_by(
    master: DataFrame, grain: Grain, period_col: str, dims: Sequence[str]
) -> DataFrame:
    lines = master.withColumnRenamed("sales_amount", "net_sales")
    return totals_by(lines, "order_date", ["net_sales"], grain, period_col, dims)


def daily_by_dimension(master: DataFrame, *dims: str) -> DataFrame:
    """Return net sales by order date and ``dims``, omitting days without order lines."""
    return _net_sales_by(master, DAY, "order_date", dims)


def daily_panel(master: DataFrame, *dims: str) -> DataFrame:
    """Return daily net sales by ``dims`` over the full date range, filling gaps with 0."""
    return fill_panel(daily_by_dimension(master, *dims), "order_date", DAY, dims)


def monthly_sales(master: DataFrame, *dims: str) -> DataFrame:
    """Return monthly net sales by ``dims`` over the full date range, filling gaps with 0."""
    panel = fill_panel(
        _net_sales_by(master, MONTH, "month_end", dims), "month_end", MONTH, dims
    )
    return panel.select("month_end", *dims, "net_sales")


def hierarchy_totals(
    df: DataFrame, date_col: str, dims: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by date and every subset of ``dims``. Rolled-up dimensions are null."""
    grouping_sets = [
        [date_col, *subset]
        for n in range(len(dims) + 1)
        for subset in combinations(dims, n)
    ]
    return df.groupingSets(grouping_sets, date_col, *dims).agg(*aggregates)


def hierarchy_rollup(master: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Compute net sales, share of total and monthly variability at every level of the hierarchy."""
    panel = monthly_sales(filter_lines_with_net_amount(master), *dims)
    monthly_totals = hierarchy_totals(
        panel, "month_end", dims, F.sum("net_sales").alias("monthly")
    )
    monthly_std = when(has_multiple_values("monthly"), stddev_samp("monthly")).when(
        count("*") > 1, 0.0
    )
    group_stats = monthly_totals.groupBy(*dims).agg(
        F.sum("monthly").alias("net_sales"),
        exact_mean("monthly").alias("monthly_mean"),
        monthly_std.alias("monthly_std"),
    )
    return group_stats.select(
        *dims,
        "net_sales",
        safe_divide("net_sales", scalar(panel, F.sum("net_sales"))).alias("share"),
        "monthly_mean",
        "monthly_std",
        safe_divide("monthly_std", "monthly_mean").alias("variation"),
    )


def region_sales_correlation(master: DataFrame) -> DataFrame:
    """Compute the correlation of monthly net sales for each pair of regions.

    Order lines are aggregated to one row per region and month before the self-join, so its cost
    depends on the number of regions and months rather than the number of lines.
    """
    panel = monthly_sales(filter_lines_with_net_amount(master), "region")
    left, right = (
        panel.toDF("month_end", f"region_{side}", f"sales_{side}") for side in "ab"
    )
    return (
        left.join(right, "month_end")
        .filter(col("region_a") < col("region_b"))
        .groupBy("region_a", "region_b")
        .agg(
            count("*").alias("month_count"),
            correlation("sales_a", "sales_b").alias("correlation"),
        )
    )


def profit_trend(
    ledger: DataFrame, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly revenue, COGS, profit and margin from days with non-null revenue and COGS.

    A month is flagged if its revenue is above the group median and its margin is below the median.
    """
    monthly_totals = (
        ledger.filter(all_not_null("revenue", "cogs"))
        .groupBy(*keys, last_day(date_col).alias("month_end"))
        .agg(money_total("revenue").alias("revenue"), money_total("cogs").alias("cogs"))
        .withColumn("gross_profit", (col("revenue") - col("cogs")).cast(MONEY_TOTAL))
        .withColumn("gross_margin", money_ratio("gross_profit", "revenue"))
    )
    group_window = Window.partitionBy(*keys)
    revenue = col("revenue").cast("double")
    margin = col("gross_margin")
    is_high_revenue = revenue > median(revenue).over(group_window)
    flag = is_high_revenue & (margin < median(margin).over(group_window))
    return monthly_totals.withColumn(
        "high_revenue_low_margin", coalesce(flag, lit(False))
    )


def order_kpis(
    items: DataFrame,
    orders: DataFrame,
    grain: Grain = MONTH,
    period_col: str = "month_end",
) -> DataFrame:
    """Compute order count, units, sales, average order value and discount rate per period."""
    sum_cols = ("units", "gross_sales", "discounts", "net_sales")
    return (
        line_totals(items, "order_id")
        .join(orders.filter(all_not_null("order_date")), "order_id")
        .groupBy(grain.label(col("order_date")).alias(period_col))
        .agg(
            count("*").alias("order_count"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .withColumn("average_order_value", safe_divide("net_sales", "order_count"))
        .withColumn("discount_rate", safe_divide("discounts", "gross_sales"))
    )


def _annual_category_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate totals by year and category, counting each order only under its first category."""
    order_category_totals = line_totals(lines, "order_id", "category")
    joined = order_category_totals.join(
        orders.filter(all_not_null("order_date")), "order_id"
    )
    is_first = (
        row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    return (
        joined.withColumn("is_first", is_first)
        .groupBy(year("order_date").alias("own_year"), "category")
        .agg(
            count_if("is_first").alias("orders"),
            F.sum("units").alias("units"),
            F.sum("gross_sales").alias("gross"),
            F.sum("net_sales").alias("net"),
        )
    )


def revenue_drivers(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Decompose the year-over-year change in net sales into five additive effects.

    Net sales = orders x units per order x mix-weighted price x (1 - discount rate). Starting from
    the prior year, current-year values are substituted in sequence for orders, basket size,
    category mix, prices and discounts. Each effect is the change in net sales at that step.
    """
    is_current_year = col("own_year") == col("sale_year")
    metrics = {
        f"{name}_{suffix}": when(condition, col(name))
        for name in ("orders", "units", "gross", "net")
        for suffix, condition in (
            ("now", is_current_year),
            ("before", ~is_current_year),
        )
    }
    hot_keys = hot_keys or HotKeys(items, ["order_id", "product_id"])
    lines = items_with_products(
        filter_positive_lines(items), product_categories(products), hot_keys
    )
    category_yoy = (
        _annual_category_totals(hot_keys.partition_if_even(lines, "order_id"), orders)
        .withColumn("sale_year", explode(array("own_year", col("own_year") + 1)))
        .groupBy("sale_year", "category")
        .agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
    )
    # A new category has no prior-year price, so the mix effect falls back to its current price.
    gross_at_prior_price = col("units_now") * safe_divide(
        "gross_before", "units_before"
    )
    annual_totals = category_yoy.groupBy("sale_year").agg(
        *[F.sum(name).alias(name) for name in metrics],
        F.sum(coalesce(gross_at_prior_price, col("gross_now").cast("double"))).alias(
            "gross_at_old"
        ),
    )
    prior_net = col("net_before").cast("double")
    prior_net_to_gross = safe_divide("net_before", "gross_before")
    net_by_step = {
        "start": prior_net,
        "orders": prior_net * safe_divide("orders_now", "orders_before"),
        "basket": prior_net * safe_divide("units_now", "units_before"),
        "mix": col("gross_at_old") * prior_net_to_gross,
        "price": col("gross_now") * prior_net_to_gross,
        "discount": col("net_now").cast("double"),
    }
    return annual_totals.filter(all_not_null("net_now", "net_before")).select(
        "sale_year",
        col("net_now").alias("net_sales"),
        (col("net_now") - col("net_before")).cast(MONEY_TOTAL).alias("net_change"),
        *[
            (net_by_step[step] - net_by_step[previous]).alias(f"{step}_effect")
            for previous, step in pairwise(net_by_step)
        ],
    )
