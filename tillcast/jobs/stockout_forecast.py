"""Compare unit forecasts per category based on stockout-adjusted demand and on recorded sales."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillcast.business import BASE_YEAR, FIRST_FULL_YEAR, HORIZON
from tillcast.functions.dates import DAY, Period
from tillcast.functions.numbers import safe_divide
from tillcast.models.baseline import SeasonalBaseline
from tillcast.operators.star import product_categories
from tillcast.operators.timeseries import fill_panel, totals_by
from tillcast.plans.inventory import daily_stockout_imputation
from tillcast.sources import csv_files
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path, materialize

log = logging.getLogger(__name__)

_FORECAST_COLUMNS = {
    "recorded_units": "recorded_forecast",
    "demand_units": "adjusted_forecast",
}
_KEYS = ["category"]


def _forecast_recorded_and_adjusted(
    spark: SparkSession, data_dir: str, horizon: Period
) -> DataFrame:
    categories = product_categories(Catalog(spark, data_dir).distinct("products"))
    daily_units = daily_stockout_imputation(spark, data_dir).join(
        categories, "product_id"
    )
    # Cast to double so both series use identical arithmetic.
    daily_units = daily_units.withColumn(
        "recorded_units", col("recorded_units").cast("double")
    )
    totals = totals_by(
        daily_units, "sale_date", list(_FORECAST_COLUMNS), DAY, "sale_date", _KEYS
    )
    panel = fill_panel(totals, "sale_date", DAY, _KEYS)
    model = SeasonalBaseline.fit(
        panel, "sale_date", list(_FORECAST_COLUMNS), FIRST_FULL_YEAR, BASE_YEAR, _KEYS
    )
    forecasts = model.forecast(horizon).withColumnsRenamed(_FORECAST_COLUMNS)
    return forecasts.withColumn(
        "demand_ratio", safe_divide("adjusted_forecast", "recorded_forecast")
    )


def _export(df: DataFrame, path: str, key_columns: int) -> None:
    csv_files.write_forecast(
        csv_files.format_doubles(df, decimals=6), path, key_columns
    )
    log.info("Wrote %s", path)


def write_stockout_forecast(
    spark: SparkSession, data_dir: str, output_dir: str, horizon: Period = HORIZON
) -> DataFrame:
    """Forecast daily units per category from recorded sales and from stockout-imputed demand.

    Overwrites ``stockout_forecast.csv`` and ``stockout_totals.csv`` in ``output_dir``. The latter
    has both horizon totals per category and their difference, ``gap``. Returns the daily forecasts.
    """
    forecasts = materialize(_forecast_recorded_and_adjusted(spark, data_dir, horizon))
    recorded, adjusted = (
        F.sum(name).alias(name) for name in _FORECAST_COLUMNS.values()
    )
    totals = forecasts.groupBy(*_KEYS).agg(
        recorded, adjusted, (adjusted - recorded).alias("gap")
    )
    _export(forecasts, child(output_dir, "stockout_forecast.csv"), key_columns=2)
    _export(totals, child(output_dir, "stockout_totals.csv"), key_columns=1)
    return forecasts


def stockout_adjusted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units per category over the horizon, with and without unmet demand."""
    return write_stockout_forecast(
        spark, data_dir, new_scratch_path(spark, "stockout-forecast")
    )
