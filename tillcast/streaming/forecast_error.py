"""Streaming monitor of monthly forecast error per store, updated as actual revenue arrives."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day
from pyspark.sql.streaming import StreamingQuery

from tillcast.business import BASE_YEAR, FIRST_FULL_YEAR
from tillcast.models.baseline import SeasonalBaseline
from tillcast.models.evaluation import mape
from tillcast.plans.ledger import STORE_KEYS, clean_ledger
from tillcast.sources.catalog import Catalog
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path
from tillcast.streaming.replay import replay
from tillcast.streaming.runtime import (
    StreamOptions,
    first_arrivals,
    start_upsert_stream,
    output_table,
    read_inbox,
)

_KEYS = (*STORE_KEYS, "month_end")


def store_baseline(
    spark: SparkSession, data_dir: str, model_dir: str, base_year: int = BASE_YEAR - 1
) -> None:
    """Fit a per-store revenue baseline on data through the end of ``base_year`` and save it."""
    history = clean_ledger(spark, data_dir).filter(
        col("sale_date") <= date(base_year, 12, 31)
    )
    model = SeasonalBaseline.fit(
        history, "sale_date", ["revenue"], FIRST_FULL_YEAR, base_year, STORE_KEYS
    )
    model.save(model_dir)


def start_forecast_error_monitor(
    spark: SparkSession,
    inbox: str,
    model_dir: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Start a stream that upserts monthly MAPE for non-zero revenue after the model's base year."""
    model = SeasonalBaseline.load(spark, model_dir)
    actuals = (
        read_inbox(spark, inbox, "daily_ledger", options)
        .filter(
            (col("sale_date") > date(model.base_year, 12, 31)) & (col("revenue") != 0)
        )
        .select(*STORE_KEYS, "sale_date", "revenue")
        .transform(first_arrivals, [*STORE_KEYS, "sale_date"])
    )
    scored = model.predict(actuals, "sale_date").withColumn(
        "month_end", last_day("sale_date")
    )
    errors = mape(scored, "revenue", "revenue_predicted", _KEYS).drop(
        "zero_days", "mae"
    )
    return start_upsert_stream(errors, _KEYS, "month_end", output_dir, options)


def stream_forecast_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ledger and return the baseline's monthly error on the held-out final year."""
    scratch_dir = new_scratch_path(spark, "forecast-error")
    inbox = child(scratch_dir, "daily_ledger")
    model_dir = child(scratch_dir, "model")
    store_baseline(spark, data_dir, model_dir)
    options = replay(Catalog(spark, data_dir), ["daily_ledger"], scratch_dir)
    start_forecast_error_monitor(
        spark, inbox, model_dir, scratch_dir, options
    ).awaitTermination()
    return output_table(spark, scratch_dir).read()
