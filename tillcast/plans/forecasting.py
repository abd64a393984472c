"""Seasonal baseline reports: fitted components, error metrics and hierarchical forecasts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillcast.business import (
    BACKCAST_YEARS,
    BASE_YEAR,
    FIRST_FULL_YEAR,
    HOLDOUT_YEARS,
    HORIZON,
    LEDGER_MEASURES,
    PEAK_DAYS,
)
from tillcast.functions.dates import Period
from tillcast.functions.numbers import MONEY
from tillcast.models import baseline, evaluation, reconciliation
from tillcast.models.baseline import SeasonalBaseline
from tillcast.models.boosted_revenue import horizon_forecast
from tillcast.operators.reshape import stack_rows
from tillcast.operators.sales import daily_panel
from tillcast.operators.timeseries import date_span
from tillcast.plans.ledger import STORE_KEYS, clean_ledger
from tillcast.plans.promotions import campaigns_between
from tillcast.plans.sales import load_sales_master
from tillcast.sources.catalog import Catalog
from tillcast.sources.scratch import materialize, staged


def company_daily_totals(days: DataFrame) -> DataFrame:
    """Sum daily revenue and cost across stores, materialized because fitting rereads the result."""
    sums = [
        F.sum(col(measure).cast(MONEY)).alias(measure) for measure in LEDGER_MEASURES
    ]
    return materialize(days.groupBy("sale_date").agg(*sums))


def fit_store_baselines(days: DataFrame) -> SeasonalBaseline:
    """Fit a seasonal baseline to each store's revenue and cost."""
    return SeasonalBaseline.fit(
        days, "sale_date", LEDGER_MEASURES, FIRST_FULL_YEAR, BASE_YEAR, STORE_KEYS
    )


def growth_and_base_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's mean annual growth and the daily base level of its forecast."""
    metrics_by_measure = {
        measure: {
            "year_count": col(f"{measure}_years"),
            "growth": col(f"{measure}_growth"),
            "growth_pct": 100 * (col(f"{measure}_growth") - 1),
            "base_level": col(f"{measure}_base"),
        }
        for measure in LEDGER_MEASURES
    }
    model = fit_store_baselines(clean_ledger(spark, data_dir))
    return model.levels.select(*STORE_KEYS, stack_rows("measure", metrics_by_measure))


def normalized_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each store's daily values by its annual mean to make stores and years comparable."""
    ledger = clean_ledger(spark, data_dir)
    return baseline.normalize_by_year(ledger, "sale_date", LEDGER_MEASURES, STORE_KEYS)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's seasonal index per calendar day, relative to that year's daily mean."""
    return fit_store_baselines(clean_ledger(spark, data_dir)).profile


def baseline_backcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and fitted values for each store's last two years, to diagnose the fit."""
    ledger = clean_ledger(spark, data_dir)
    return baseline.backcast(
        fit_store_baselines(ledger), ledger, "sale_date", BACKCAST_YEARS
    )


def baseline_backcast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MAPE of ``baseline_backcast``. The error is in-sample, so it is optimistic."""
    errors = evaluation.mape_by_measure(
        baseline_backcast(spark, data_dir), LEDGER_MEASURES, STORE_KEYS
    )
    return errors.drop("mae")


def company_backcast_mape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-sample MAPE of the company-level baseline used for the submission."""
    daily_totals = company_daily_totals(clean_ledger(spark, data_dir))
    model = SeasonalBaseline.fit(
        daily_totals, "sale_date", LEDGER_MEASURES, FIRST_FULL_YEAR, BASE_YEAR
    )
    fitted = baseline.backcast(model, daily_totals, "sale_date", BACKCAST_YEARS)
    return evaluation.mape_by_measure(fitted, LEDGER_MEASURES)


def forecast_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each store's baseline on four holdout years, training only on earlier years."""
    ledger = clean_ledger(spark, data_dir)
    predictions = baseline.holdout_predictions(
        ledger, "sale_date", ["revenue"], FIRST_FULL_YEAR, HOLDOUT_YEARS, STORE_KEYS
    )
    errors = evaluation.mape(
        predictions, "revenue", "revenue_predicted", [*STORE_KEYS, "test_year"]
    )
    return errors.filter(col("scored_days") > 0).drop("zero_days")


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three models' holdout errors on the last year per store, for model selection.

    The models are the seasonal baseline, boosted trees, and the previous year's mean. ``is_best``
    marks the lowest mean absolute error (MAE); a model that can't be fitted has a null MAE.
    """
    ledger = clean_ledger(spark, data_dir).drop("cogs")
    holdout_period = Period.of_year(BASE_YEAR)
    seasonal = baseline.holdout_predictions(
        ledger, "sale_date", ["revenue"], FIRST_FULL_YEAR, [BASE_YEAR], STORE_KEYS
    )
    staged_ledger = staged(ledger)
    campaigns = staged(
        campaigns_between(spark, data_dir, *date_span(staged_ledger, "sale_date"))
    )
    boosted = horizon_forecast(
        staged_ledger,
        "sale_date",
        "revenue",
        campaigns,
        PEAK_DAYS,
        holdout_period,
        STORE_KEYS,
    )
    forecast_columns = {
        "seasonal": "revenue_predicted",
        "boosted": "predicted",
        "flat": "flat",
    }
    by_model = stack_rows(
        "model", {name: {"forecast": col(c)} for name, c in forecast_columns.items()}
    )
    forecasts = seasonal.join(
        boosted.withColumnRenamed("forecast_date", "sale_date"),
        [*STORE_KEYS, "sale_date"],
        "left",
    ).select(*STORE_KEYS, "revenue", by_model)
    errors = evaluation.mape(forecasts, "revenue", "forecast", [*STORE_KEYS, "model"])
    is_best = col("mae") == F.min("mae").over(Window.partitionBy(*STORE_KEYS))
    return errors.withColumn("is_best", coalesce(is_best, lit(False)))


def hierarchy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily net sales per region and category, with totals aggregated bottom-up."""
    keys = ("region", "category")
    panel = daily_panel(load_sales_master(Catalog(spark, data_dir)), *keys)
    model = SeasonalBaseline.fit(
        panel, "order_date", ["net_sales"], FIRST_FULL_YEAR, BASE_YEAR, keys
    )
    return baseline.bottom_up_forecast(model, HORIZON).withColumnRenamed(
        "net_sales", "forecast"
    )


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast net sales at every region and category level, then apply weighted reconciliation."""
    keys = ("region", "category")
    panel = daily_panel(load_sales_master(Catalog(spark, data_dir)), *keys)
    base_forecasts = reconciliation.forecast_every_level(
        panel, "order_date", keys, "net_sales", FIRST_FULL_YEAR, BASE_YEAR, HORIZON
    )
    return reconciliation.reconcile(
        base_forecasts, "forecast_date", keys, "base_forecast", "error_variance"
    )
