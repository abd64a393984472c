"""Four-week forecasts with prediction intervals for the full region and category hierarchy."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, date_add, greatest, least, when

from tillcast.business import PEAK_DAYS
from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import DAY, is_holiday
from tillcast.models import sequence
from tillcast.models.sequence import FUTURE_DAYS, FUTURE_WEEKS, SequenceModel
from tillcast.operators import campaigns, features, inventory, sales
from tillcast.operators.joins import attach
from tillcast.operators.timeseries import date_span, fill_gaps
from tillcast.plans.promotions import campaigns_between
from tillcast.plans.sales import load_sales_master
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path, materialize
from tillcast.sources.stored import StoredTable

log = logging.getLogger(__name__)

TEST_WEEKS = 52
LEARNING_RATES = [0.03 * (1 - step / 20) for step in range(20)]
# The backtest model is fine-tuned at these rates on data that includes the holdout weeks.
FINE_TUNING_RATES = [0.001] * 3

_KEYS = ("region", "category")
_DATE_COLUMN = "forecast_date"


def _build_hierarchy(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Column]:
    """Return each level's daily series, extended over the horizon, and the last order date."""
    catalog = Catalog(spark, data_dir)
    daily_sales = materialize(
        sales.daily_by_dimension(load_sales_master(catalog), *_KEYS)
    )
    first_day, last_day = date_span(daily_sales, "order_date")
    date_range = first_day, date_add(last_day, FUTURE_DAYS)
    campaigns_df = campaigns_between(spark, data_dir, *date_range)
    inventory_df = catalog.distinct("inventory")
    products = catalog.distinct("products")
    leaf_series = (
        daily_sales.withColumnRenamed("order_date", _DATE_COLUMN)
        .transform(fill_gaps, _DATE_COLUMN, DAY, _KEYS, *date_range)
        .transform(campaigns.promo_features, _DATE_COLUMN, campaigns_df, "category")
        .transform(
            inventory.previous_month_stockouts, _DATE_COLUMN, inventory_df, products
        )
    )
    hierarchy = sales.hierarchy_totals(
        leaf_series.withColumn(
            "actual", when(col(_DATE_COLUMN) <= last_day, col("net_sales"))
        ),
        _DATE_COLUMN,
        _KEYS,
        F.sum("actual").alias("actual"),
        avg(col("has_promo").cast("int")).alias("promoted"),
        avg(col("max_percent_discount") / 100).alias("discount"),
        avg("stockout_share").alias("stockouts"),
    )
    # Lag by the full horizon so values are known at the origin, even for the last forecast day.
    lagged = features.lag_features(
        hierarchy, _DATE_COLUMN, ["actual", "stockouts"], [FUTURE_DAYS], _KEYS
    )
    renames = {
        f"actual_lag_{FUTURE_DAYS}": "naive",
        f"stockouts_lag_{FUTURE_DAYS}": "known_stockouts",
    }
    return materialize(lagged.withColumnsRenamed(renames)), last_day


def _future_covariates() -> list[Column]:
    holiday_flags = [is_holiday(_DATE_COLUMN, [holiday]) for holiday in PEAK_DAYS]
    return [col("promoted"), col("discount"), col("known_stockouts"), *holiday_flags]


def _reconcile(predictions: DataFrame) -> DataFrame:
    """Clip negative predictions to zero and reconcile the point forecasts bottom-up.

    Quantiles are not additive, so each aggregate keeps its directly predicted interval, widened
    if needed to include the reconciled forecast.
    """
    clipped = predictions.withColumns(
        {c: when(col(c) < 0, 0.0).otherwise(col(c)) for c in ("mean", "lower", "upper")}
    )
    leaf_series = clipped.filter(all_not_null(*_KEYS))
    totals = sales.hierarchy_totals(
        leaf_series, _DATE_COLUMN, _KEYS, F.sum("mean").alias("forecast")
    )
    return attach(clipped, totals, [_DATE_COLUMN, *_KEYS]).withColumns(
        {"lower": least("lower", "forecast"), "upper": greatest("upper", "forecast")}
    )


def _log_accuracy(forecast: DataFrame) -> None:
    actual = col("actual").cast("double")
    metrics = forecast.filter(all_not_null("actual")).agg(
        avg(F.abs(actual - col("forecast"))),
        avg(F.abs(actual - col("naive"))),
        avg(actual.between(col("lower"), col("upper")).cast("int")),
    )
    log.info(
        "Held-out mean error %s, naive %s; share of days within the band %s",
        *metrics.first(),
    )


def write_deep_forecast(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the ``deep_forecast`` table and return its rows. Null keys mark rollup rows.

    The table holds daily net sales forecasts with an 80% prediction interval for the four weeks
    after the last order, plus a backtest of the preceding year, forecast four weeks at a time by
    a model trained without that year. ``naive`` is the actual from four weeks earlier. Forecasts
    are null for periods with too little prior history to train on.
    """
    daily_series, last_day = _build_hierarchy(spark, data_dir)
    covariates = _future_covariates()
    week = col("week")
    windows = materialize(
        sequence.build_windows(
            daily_series, _DATE_COLUMN, "actual", covariates, last_day, _KEYS
        )
    )

    def get_training_windows(last_week: int) -> DataFrame:
        return windows.filter(week + FUTURE_WEEKS <= last_week)

    backtest_model = SequenceModel.untrained(len(covariates)).train(
        get_training_windows(-TEST_WEEKS), LEARNING_RATES
    )
    final_model = backtest_model.train(
        get_training_windows(0),
        LEARNING_RATES if backtest_model.weights is None else FINE_TUNING_RATES,
    )
    for model, period_label in (
        (backtest_model, "held-out weeks"),
        (final_model, "coming weeks"),
    ):
        if model.weights is None:
            log.warning(
                "The history is too short to train on, so the %s get no forecast",
                period_label,
            )
    test_windows = windows.filter(week.isin(*range(-TEST_WEEKS, 0, FUTURE_WEEKS)))
    predictions = backtest_model.predict(test_windows, _KEYS).unionByName(
        final_model.predict(windows.filter(week == 0), _KEYS)
    )
    forecast = attach(
        _reconcile(materialize(predictions)), daily_series, [_DATE_COLUMN, *_KEYS]
    ).select(
        *_KEYS,
        "origin_date",
        _DATE_COLUMN,
        "actual",
        "naive",
        "forecast",
        "lower",
        "upper",
    )
    stored_forecast = (
        StoredTable(spark, child(output_dir, "deep_forecast")).replace(forecast).read()
    )
    _log_accuracy(stored_forecast)
    return stored_forecast


def deep_hierarchical_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return neural daily net sales forecasts and intervals: a holdout year and four weeks ahead."""
    return write_deep_forecast(
        spark, data_dir, new_scratch_path(spark, "deep-forecast")
    )
