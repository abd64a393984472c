"""Demand imputation for stockout days, so that models don't mistake lost sales for zero demand.

Reported stockouts have exact dates. Otherwise, inventory only gives the number of stockout days in
the month, which is spread evenly over the days without orders. Demand is then estimated from
nearby days on which the product was in stock.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    dayofmonth,
    explode,
    getbit,
    greatest,
    least,
    lit,
    map_from_entries,
    map_keys,
    sequence,
    size,
    struct,
    trunc,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import month_index
from tillcast.functions.numbers import safe_divide
from tillcast.operators.inventory import has_valid_stockout_days
from tillcast.operators.star import items_with_dates
from tillcast.operators.timeseries import date_span
from tillcast.skew import HotKeys, repartition_by_row_count

# A day's demand is estimated from a window of this many days on either side.
NEARBY_DAYS = 30


def _month_day_bounds(start: Column, end: Column) -> tuple[Column, Column]:
    """Return the first and last day numbers of ``month_end``'s month, clipped to a date range."""
    first_date = greatest(start, trunc("month_end", "month"))
    last_date = least(end, "month_end")
    return dayofmonth(first_date), dayofmonth(last_date)


def _reported_day_masks(
    stockout_periods: DataFrame, min_date: Column, max_date: Column
) -> DataFrame:
    """Build a ``reported`` bitmask per product and month, with bit n set if a report covers day n.

    Reports are clipped to the order date range, and open-ended ones run to ``max_date``.
    """
    start = col("start_date")
    end = col("end_date")
    bounds = {"start_date": greatest(start, min_date), "end_date": least(end, max_date)}
    clipped = (
        stockout_periods.filter(start <= max_date)
        .withColumns(bounds)
        .filter(start <= end)
    )
    month_offsets = explode(sequence(lit(0), month_index(end) - month_index(start)))
    first_day, last_day = _month_day_bounds(start, end)
    day_mask = (F.pow(2, last_day + 1) - F.pow(2, first_day)).cast("long")
    return (
        clipped.withColumn("month", month_offsets)
        .withColumn("month_end", F.last_day(add_months(start, col("month"))))
        .groupBy("product_id", "month_end")
        .agg(bit_or(day_mask).alias("reported"))
    )


def _confirmed_stockout_months(
    inventory: DataFrame, min_date: Column, max_date: Column
) -> DataFrame:
    """Return the product-months in the date range where both flag and day count show a stockout."""
    has_stockout = (col("stockout_flag") == 1) & (col("stockout_days") > 0)
    in_range = month_index("month_end").between(
        month_index(min_date), month_index(max_date)
    )
    confirmed = inventory.filter(has_stockout & has_valid_stockout_days() & in_range)
    return confirmed.select("product_id", "month_end", "stockout_days")


def _days_with_certainty(
    facts: DataFrame, min_date: Column, max_date: Column
) -> DataFrame:
    """Combine daily ``units`` and monthly stockouts into days with orders or a possible stockout."""
    entry = when(all_not_null("sale_date"), struct(dayofmonth("sale_date"), "units"))
    month_end = F.last_day(coalesce("sale_date", "month_end")).alias("month_end")
    product_months = facts.groupBy("product_id", month_end).agg(
        map_from_entries(collect_list(entry)).alias("by_day"),
        F.max("stockout_days").alias("stockout_days"),
        F.max("reported").alias("reported"),
    )
    first_day, last_day = _month_day_bounds(min_date, max_date)
    has_stockout = all_not_null("reported") | all_not_null("stockout_days")
    days = when(has_stockout, sequence(first_day, last_day)).otherwise(
        map_keys("by_day")
    )
    units = zeroifnull(try_element_at("by_day", "day"))
    zero_sales_days = last_day - first_day + 1 - size("by_day")
    stockout_prob = least(
        safe_divide(zeroifnull("stockout_days"), zero_sales_days), lit(1.0)
    )
    certainty = coalesce(
        getbit("reported", "day"), when(units == 0, stockout_prob), lit(0.0)
    )
    return (
        product_months.withColumn("day", explode(days))
        .select(
            "product_id",
            date_add(trunc("month_end", "month"), col("day") - 1).alias("sale_date"),
            certainty.alias("certainty"),
            units.alias("recorded_units"),
        )
        .filter((col("certainty") > 0) | (col("recorded_units") > 0))
    )


def _with_demand(daily_sales: DataFrame) -> DataFrame:
    """Add ``estimated_demand`` and ``demand_units``.

    The input is sparse: a product's missing days count as in stock with zero sales.
    """
    product_window = Window.partitionBy("product_id")
    day = unix_date("sale_date")
    first_day = F.min(day).over(product_window)
    last_day = F.max(day).over(product_window)
    units = col("recorded_units")
    in_stock_prob = 1 - col("certainty")

    def mean_in_stock_units(window: WindowSpec, start: Column, end: Column) -> Column:
        missing_days = (
            least(last_day, end)
            - greatest(first_day, start)
            + 1
            - count("*").over(window)
        )
        total_weight = F.sum(in_stock_prob).over(window) + missing_days
        return safe_divide(F.sum(units * in_stock_prob).over(window), total_weight)

    rolling_window = product_window.orderBy(day).rangeBetween(-NEARBY_DAYS, NEARBY_DAYS)
    estimate = coalesce(
        mean_in_stock_units(rolling_window, day - NEARBY_DAYS, day + NEARBY_DAYS),
        mean_in_stock_units(product_window, first_day, last_day),
        lit(0.0),
    )
    lost_units = col("certainty") * greatest(col("estimated_demand") - units, lit(0.0))
    with_estimate = daily_sales.withColumn("estimated_demand", estimate)
    return with_estimate.withColumn("demand_units", units + lost_units)


def impute_stockout_days(
    inventory: DataFrame,
    stockout_periods: DataFrame,
    items: DataFrame,
    orders: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Impute demand for each product and ``sale_date`` with orders or a possible stockout.

    The output is limited to the order date range, and omitted days within it have zero demand.
    Reports with a null start date or a start after their end are ignored.

    ``certainty`` is the probability that the product was out of stock, and is 1 on a reported day.
    ``estimated_demand`` is the mean of the units within 30 days, weighted by each day's in-stock
    probability. If none of those days had stock, it falls back to the same mean from the product's
    first to its last row, then to 0. ``demand_units`` is ``recorded_units`` plus any shortfall
    against the estimate, weighted by ``certainty``.
    """
    date_range = date_span(orders, "order_date")
    hot_keys = hot_keys or HotKeys(items, ["order_id"])
    facts = (
        items.filter(all_not_null("product_id") & (col("quantity") > 0))
        .transform(items_with_dates, orders, hot_keys)
        .groupBy("product_id", col("order_date").alias("sale_date"))
        .agg(F.sum("quantity").alias("units"))
        .unionByName(
            _confirmed_stockout_months(inventory, *date_range), allowMissingColumns=True
        )
        .unionByName(
            _reported_day_masks(stockout_periods, *date_range), allowMissingColumns=True
        )
    )
    # Partition by product: each has at most a few rows per day, and all later steps are per product.
    by_product = repartition_by_row_count(facts, hot_keys.row_count(), "product_id")
    return _with_demand(_days_with_certainty(by_product, *date_range))
