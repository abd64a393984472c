"""Export seasonal baseline forecasts at company and store level."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillcast.business import BASE_YEAR, FIRST_FULL_YEAR, HORIZON, LEDGER_MEASURES
from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import Period
from tillcast.functions.numbers import round_to_cents
from tillcast.models import baseline, evaluation
from tillcast.models.baseline import SeasonalBaseline
from tillcast.operators import cleaning
from tillcast.operators.reshape import labelled_union
from tillcast.plans.forecasting import company_daily_totals, fit_store_baselines
from tillcast.plans.ledger import clean_ledger
from tillcast.sources import csv_files
from tillcast.sources.catalog import Catalog, require_columns
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Maps internal column names to the submission header. History input may also use this header.
SUBMISSION_HEADER = {"forecast_date": "Date", "revenue": "Revenue", "cogs": "COGS"}


def _resolve_history_columns(columns: Sequence[str]) -> list[str]:
    """Return the history's date and measure column names, raising an error if any is missing."""
    required = (
        [*SUBMISSION_HEADER.values()]
        if "Date" in columns
        else ["sale_date", *LEDGER_MEASURES]
    )
    require_columns("the history", columns, required)
    return required


def _read_history(spark: SparkSession, path: str) -> DataFrame:
    if not path.rstrip("/").lower().endswith(".csv"):
        return spark.read.parquet(path)
    date_column, *_ = _resolve_history_columns(
        csv_files.read_text_columns(spark, path).columns
    )
    return csv_files.read_series(spark, path, date_column)


def load_company_history(spark: SparkSession, history: DataFrame | str) -> DataFrame:
    """Load and deduplicate a ledger, then sum revenue and cost by ``sale_date``.

    ``history`` is a DataFrame, a Parquet path or a path ending in ``.csv``. It must use either the
    ledger or the submission column names.
    """
    raw_df = (
        history
        if isinstance(history, DataFrame)
        else _read_history(spark, str(history))
    )
    renames = dict(
        zip(
            _resolve_history_columns(raw_df.columns),
            ("sale_date", *LEDGER_MEASURES),
            strict=True,
        )
    )
    ledger_df = cleaning.parse_dates(raw_df.withColumnsRenamed(renames), ["sale_date"])
    return company_daily_totals(
        cleaning.drop_duplicate_rows(ledger_df.filter(all_not_null("sale_date")))
    )


def read_horizon(spark: SparkSession, horizon: Period | str) -> DataFrame:
    """Return distinct ``forecast_date`` values from a period or a CSV file's ``Date`` column."""
    if isinstance(horizon, Period):
        return spark.range(1).select(horizon.each_day().alias("forecast_date"))
    require_columns(
        "the horizon", csv_files.read_text_columns(spark, horizon).columns, ["Date"]
    )
    dates_df = csv_files.read_series(spark, horizon, "Date").filter(
        all_not_null("Date")
    )
    return dates_df.select(col("Date").alias("forecast_date")).distinct()


def _log_model_summary(
    model: SeasonalBaseline, history_df: DataFrame, horizon: DataFrame
) -> None:
    date_dfs = {
        "History": history_df.select("sale_date").toDF("day"),
        "Horizon": horizon.toDF("day"),
    }
    grouped = labelled_union(date_dfs, "name").groupBy("name")
    for date_range in sorted(
        grouped.agg(count("*"), F.min("day"), F.max("day")).collect()
    ):
        log.info("%s: %d days from %s to %s", *date_range)
    years = (model.base_year - 1, model.base_year)
    fitted_df = baseline.backcast(model, history_df, "sale_date", years)
    for row in evaluation.mape_by_measure(fitted_df, LEDGER_MEASURES).collect():
        log.info("In-sample MAPE of %s in %d-%d: %s", row.measure, *years, row.mape)


def write_submission(
    spark: SparkSession,
    history: DataFrame | str,
    horizon: Period | str,
    output_path: str,
    first_year: int = FIRST_FULL_YEAR,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Write the company's revenue and cost forecast to a single CSV file and return its rows.

    ``horizon`` is a period or the path to a CSV file of arbitrary dates, which may be in the past.
    Logs the history and horizon date ranges and the in-sample MAPE for the last two training years.
    """
    horizon_df = read_horizon(spark, horizon)
    history_df = load_company_history(spark, history)
    model = SeasonalBaseline.fit(
        history_df, "sale_date", LEDGER_MEASURES, first_year, base_year
    )
    _log_model_summary(model, history_df, horizon_df)
    rounded_cols = {
        measure: round_to_cents(f"{measure}_predicted") for measure in LEDGER_MEASURES
    }
    forecast_df = model.predict(horizon_df, "forecast_date").withColumns(rounded_cols)
    submission_df = cleaning.select_rename(forecast_df, SUBMISSION_HEADER)
    csv_files.write_forecast(csv_files.format_doubles(submission_df), output_path)
    return csv_files.read_export(spark, output_path, submission_df.schema).toDF(
        *SUBMISSION_HEADER
    )


def write_store_forecasts(
    spark: SparkSession, data_dir: str, output_dir: str, horizon: Period = HORIZON
) -> DataFrame:
    """Write per-store forecasts as CSV to a new directory in ``output_dir`` and return the rows."""
    forecast_df = baseline.seasonal_forecast(
        fit_store_baselines(clean_ledger(spark, data_dir)), horizon
    )
    path = csv_files.new_export_path(output_dir, "store_forecast")
    csv_files.write_csv(csv_files.format_doubles(forecast_df), path)
    log.info("Wrote the stores' forecasts to %s", path)
    return csv_files.read_export(spark, path, forecast_df.schema)


def baseline_forecast_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company's daily revenue and cost forecast as written to the submission file."""
    path = child(new_scratch_path(spark, "submission"), "submission.csv")
    return write_submission(
        spark, Catalog(spark, data_dir).raw("daily_ledger"), HORIZON, path
    )


def store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue and cost per store, with nulls where the model can't be fitted."""
    return write_store_forecasts(
        spark, data_dir, new_scratch_path(spark, "store-forecast")
    )
