"""Train the boosted models, evaluate them on a later holdout period, and log their error metrics."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.business import BASE_YEAR, HORIZON, LEDGER_MEASURES, PEAK_DAYS
from tillcast.concurrency import map_concurrently
from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import Period
from tillcast.models import boosted_revenue, evaluation
from tillcast.models.product_demand import product_demand_forecast
from tillcast.operators.cleaning import filter_range
from tillcast.operators.reshape import labelled_union
from tillcast.operators.timeseries import date_span
from tillcast.plans.inventory import load_inventory_and_products
from tillcast.plans.ledger import STORE_KEYS, clean_ledger
from tillcast.plans.promotions import campaigns_between
from tillcast.sources import csv_files
from tillcast.sources.catalog import Catalog
from tillcast.sources.scratch import new_scratch_path, materialize, staged

log = logging.getLogger(__name__)

TEST_START = date(BASE_YEAR, 1, 1)


def boosted_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-day revenue per store for the last year, training on earlier years."""
    ledger = clean_ledger(spark, data_dir)
    campaigns = campaigns_between(spark, data_dir, *date_span(ledger, "sale_date"))
    predictions = materialize(
        boosted_revenue.next_day_forecast(
            ledger, "sale_date", "revenue", campaigns, PEAK_DAYS, TEST_START, STORE_KEYS
        )
    )
    metrics = evaluation.mape(predictions, "actual", "predicted").first()
    log.info(
        "Test MAPE of next-day revenue: %s on %d days; skipped %d days with zero revenue",
        metrics.mape,
        metrics.scored_days,
        metrics.zero_days,
    )
    return predictions


def product_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict monthly units per product for the last year, training on earlier years."""
    inventory_df, products = load_inventory_and_products(Catalog(spark, data_dir))
    predictions = materialize(
        product_demand_forecast(inventory_df, products, TEST_START)
    )
    metrics = evaluation.compare_to_benchmark(
        predictions, "actual", "predicted", "naive"
    ).first()
    log.info(
        "Mean error on %d product months: %s, against %s for last month's sales",
        *metrics
    )
    return predictions


def write_boosted_forecast(
    spark: SparkSession, data_dir: str, output_dir: str, horizon: Period = HORIZON
) -> DataFrame:
    """Write revenue and cost forecasts per store to a new CSV directory in ``output_dir``.

    Stores with no value in the last year are written with empty fields. Also runs a backtest on a
    holdout period of equal length just before the horizon, using models trained without it.
    Returns the backtest rows for the stores that could be forecast, and logs the backtest MAPE.
    """
    ledger = staged(clean_ledger(spark, data_dir))
    first_day, _ = date_span(ledger, "sale_date")
    campaigns = staged(campaigns_between(spark, data_dir, first_day, lit(horizon.last)))
    holdout = Period(
        horizon.first - timedelta(horizon.length), horizon.first - timedelta(1)
    )

    def run_forecast(task: tuple[Period, str]) -> DataFrame:
        period, measure = task
        return boosted_revenue.horizon_forecast(
            ledger, "sale_date", measure, campaigns, PEAK_DAYS, period, STORE_KEYS
        )

    tasks = [
        (period, measure)
        for period in (holdout, horizon)
        for measure in LEDGER_MEASURES
    ]
    forecasts = map_concurrently(spark, run_forecast, tasks)

    horizon_df = labelled_union(
        {m: forecasts[horizon, m] for m in LEDGER_MEASURES}, "measure"
    )
    path = csv_files.new_export_path(output_dir, "boosted_forecast")
    export_df = horizon_df.select(*STORE_KEYS, "measure", "forecast_date", "predicted")
    csv_files.write_csv(csv_files.format_doubles(export_df), path)
    log.info("Wrote the boosted forecast to %s", path)

    actuals = filter_range(ledger, "sale_date", holdout.first, holdout.last)
    backtests = {
        m: boosted_revenue.with_actuals(
            forecasts[holdout, m], actuals, "sale_date", m, STORE_KEYS
        )
        for m in LEDGER_MEASURES
    }
    backtest_df = materialize(
        labelled_union(backtests, "measure").filter(all_not_null("flat"))
    )
    for metrics in evaluation.mape(
        backtest_df, "actual", "predicted", ["measure"]
    ).collect():
        log.info("Held-out MAPE of %s: %s", metrics.measure, metrics.mape)
    return backtest_df.select(
        *STORE_KEYS, "measure", "forecast_date", "actual", "flat", "predicted"
    )


def boosted_horizon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long-range boosted forecast and return its backtest on the last 548 days of data."""
    return write_boosted_forecast(
        spark, data_dir, new_scratch_path(spark, "boosted-forecast")
    )
