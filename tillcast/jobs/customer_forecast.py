"""Forecast each customer's purchases and spend after evaluating the model on a holdout year."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, zeroifnull

from tillcast.business import BASE_YEAR
from tillcast.functions.numbers import safe_divide
from tillcast.models.repeat_buying import (
    daily_purchases,
    fit_repeat_buying,
    purchase_histories,
)
from tillcast.operators.reshape import stack_rows
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path, staged
from tillcast.sources.stored import StoredTable

log = logging.getLogger(__name__)

DAYS_AHEAD = 365


def holdout_errors(holdout_df: DataFrame) -> DataFrame:
    """Compute purchase-count error metrics for the model and a historical-rate baseline."""
    baseline = zeroifnull(safe_divide(col("frequency") * DAYS_AHEAD, "age_days"))
    expected = col("expected_purchases")
    forecasts = {"model": {"forecast": expected}, "past_pace": {"forecast": baseline}}
    error = col("forecast") - col("actual_purchases")
    return (
        holdout_df.select("actual_purchases", stack_rows("method", forecasts))
        .groupBy("method")
        .agg(
            count("*").alias("customers"),
            F.sum("actual_purchases").alias("actual"),
            F.sum("forecast").alias("expected"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def write_customer_forecast(
    spark: SparkSession, data_dir: str, output_dir: str, test_year: int = BASE_YEAR
) -> DataFrame:
    """Evaluate the repeat-buying model on a holdout year, then refit it and forecast the next year.

    Writes the tables ``customer_holdout`` (predictions and actuals for ``test_year``, trained on
    earlier years), ``holdout_errors`` and ``customer_forecast`` (trained on all purchases, covering
    the 365 days after the latest one). Returns ``customer_holdout``.
    """
    catalog = Catalog(spark, data_dir)
    items_df, orders_df = catalog.lines_and_orders()
    purchases_df = staged(daily_purchases(items_df, orders_df))

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return StoredTable(spark, child(output_dir, name)).replace(df).read()

    train_df = staged(
        purchase_histories(purchases_df, date(test_year - 1, 12, 31), DAYS_AHEAD)
    )
    model = fit_repeat_buying(train_df)
    predictions_df = model.predict(train_df, DAYS_AHEAD)
    forecast_cols = predictions_df.drop("actual_purchases").columns
    holdout_df = write_table(
        "customer_holdout", predictions_df.select(*forecast_cols, "actual_purchases")
    )
    for metrics in write_table("holdout_errors", holdout_errors(holdout_df)).collect():
        log.info("Purchases of %d, held out: %s", test_year, metrics.asDict())

    (last_order_date,) = purchases_df.agg(F.max("order_date")).first()
    history_df = staged(
        purchase_histories(purchases_df, last_order_date or date.min, DAYS_AHEAD)
    )
    final_model = fit_repeat_buying(history_df)
    write_table(
        "customer_forecast",
        final_model.predict(history_df, DAYS_AHEAD).select(forecast_cols),
    )
    log.info("Forecast the year after %s with %s", last_order_date, final_model)
    return holdout_df


def customer_future_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of being active and their holdout-year forecast."""
    return write_customer_forecast(
        spark, data_dir, new_scratch_path(spark, "customer-forecast")
    )
