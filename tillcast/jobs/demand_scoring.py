"""Train the daily demand model on the stored features, and score later periods in separate runs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.business import BASE_YEAR
from tillcast.functions.dates import Period
from tillcast.jobs.feature_table import FEATURE_TABLE, build_feature_table
from tillcast.models.daily_demand import SERIES, DailyDemandModel
from tillcast.models.evaluation import compare_to_benchmark
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import new_scratch_path
from tillcast.sources.stored import MergedTable, StoredTable

log = logging.getLogger(__name__)

TEST_PERIOD = Period(date(BASE_YEAR, 1, 1), date.max)

_DATE_COLUMN = "feature_date"


def train_demand_model(
    spark: SparkSession,
    features_path: str,
    model_dir: str,
    last_year: int = BASE_YEAR - 1,
) -> None:
    """Fit the demand model on all stored features through ``last_year`` and save it."""
    train_df = StoredTable(spark, features_path).read(
        Period(date.min, date(last_year, 12, 31))
    )
    DailyDemandModel.fit(train_df).save(model_dir)


def score_demand(
    spark: SparkSession,
    features_path: str,
    model_dir: str,
    scores_path: str,
    period: Period = TEST_PERIOD,
) -> DataFrame:
    """Score a period's stored features with the saved model and upsert into the scores table.

    Returns the table's rows for the period and logs their error against the 30-day mean baseline.
    """
    features_df = StoredTable(spark, features_path).read(period)
    predictions = DailyDemandModel.load(spark, model_dir).predict(features_df)
    actual = col("net_sales").alias("actual")
    naive = col("mean_30").alias("naive")
    scores = predictions.select(*SERIES, _DATE_COLUMN, actual, naive, "predicted")
    table = MergedTable(spark, scores_path)
    table.create_if_missing(scores.schema, _DATE_COLUMN)
    table.upsert(scores, [*SERIES, _DATE_COLUMN])

    stored_scores = table.read(period)
    metrics = compare_to_benchmark(
        stored_scores, "actual", "predicted", "naive"
    ).first()
    log.info(
        "Mean error on %d scored days: %s, against %s for the 30-day mean", *metrics
    )
    return stored_scores


def demand_model_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on earlier years, then predict daily net sales from ``BASE_YEAR``."""
    scratch_dir = new_scratch_path(spark, "demand-model")
    features_path = child(scratch_dir, FEATURE_TABLE)
    model_dir = child(scratch_dir, "model")
    build_feature_table(spark, data_dir, scratch_dir)
    train_demand_model(spark, features_path, model_dir)
    return score_demand(spark, features_path, model_dir, child(scratch_dir, "scores"))
