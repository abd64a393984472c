"""Test the seasonal baseline model, its error metrics and its exports."""

import csv
import logging
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.awkward_tables import days
from tests.comparison import assert_rows_equal
from tillcast.business import HORIZON
from tillcast.functions.dates import Period
from tillcast.jobs.baseline_forecast import (
    read_horizon,
    write_store_forecasts,
    write_submission,
)
from tillcast.models import baseline, evaluation
from tillcast.models.baseline import SeasonalBaseline
from tillcast.sources.catalog import MissingInputError
from tillcast.sources.stored import StoredTable

TEN_PERCENT_GROWTH_ROWS = [
    (day, 100.0 if day.year == 2021 else 110.0)
    for day in days(date(2021, 1, 1), date(2022, 12, 31))
]


@pytest.mark.parametrize("keys", [[], ["store"]])
def test_extrapolates_growth_and_uses_factor_one_for_unseen_days(spark, keys):
    history_df = spark.createDataFrame(TEN_PERCENT_GROWTH_ROWS, "day date, y double")
    history_df = history_df.withColumn("store", lit(None).cast("string"))
    model = SeasonalBaseline.fit(history_df, "day", ["y"], 2021, 2022, keys)
    rows = baseline.seasonal_forecast(model, HORIZON).collect()
    forecast = {row.forecast_date: row.y for row in rows}
    assert len(forecast) == 548
    assert (forecast[date(2023, 1, 1)], forecast[date(2024, 2, 29)]) == (121.0, 133.1)
    backcast_df = baseline.backcast(model, history_df, "day", [2021, 2022])
    assert_rows_equal(
        evaluation.mape(backcast_df, "y", "y_predicted"), [(730, 0, 0.0, 0.0)]
    )


def test_load_preserves_forecasts_and_rejects_partially_saved_model(spark, tmp_path):
    history_df = spark.createDataFrame(TEN_PERCENT_GROWTH_ROWS, "day date, y double")
    model = SeasonalBaseline.fit(history_df, "day", ["y"], 2021, 2022)
    model.save(tmp_path)
    loaded_model = SeasonalBaseline.load(spark, tmp_path)
    assert_rows_equal(loaded_model.forecast(HORIZON), model.forecast(HORIZON).collect())
    StoredTable(spark, tmp_path / "levels").annotate(
        {"fit_id": "a later fit that stopped"}
    )
    with pytest.raises(FileNotFoundError, match="No complete model"):
        SeasonalBaseline.load(spark, tmp_path)


def test_mape_skips_zeros_and_preserves_sign_of_actual(spark):
    rows = [
        ("a", 100, 110),
        ("a", 200, 160),
        ("a", 0, 5),
        ("a", None, 1),
        ("b", -10, 0),
    ]
    predictions_df = spark.createDataFrame(rows, "g string, actual int, predicted int")
    expected = [("a", 2, 1, 15.0, 25.0), ("b", 1, 0, -100.0, 10.0)]
    assert_rows_equal(
        evaluation.mape(predictions_df, "actual", "predicted", ["g"]), expected
    )


def test_submission_is_single_csv_overwritten_on_rerun(spark, tmp_path, caplog):
    history_path = tmp_path / "history.csv"
    output_path = tmp_path / "submission.csv"
    lines = [
        f"{day.month}/{day.day}/{day.year},{y * 1e6},{y / 100}"
        for day, y in TEN_PERCENT_GROWTH_ROWS
    ]
    history_path.write_text("\n".join(["Date,Revenue,COGS", *lines, lines[0]]))
    with caplog.at_level(logging.INFO, "tillcast"):
        write_submission(spark, str(history_path), HORIZON, str(output_path))
    output_lines = output_path.read_text().splitlines()
    assert output_lines[:2] == ["Date,Revenue,COGS", "2023-01-01,121000000.00,1.21"]
    iso_dates = [day.isoformat() for day in days(HORIZON.first, HORIZON.last)]
    assert [line[:10] for line in output_lines[1:]] == iso_dates
    assert "History: 730 days from 2021-01-01 to 2022-12-31" in caplog.text
    assert "Horizon: 548 days from 2023-01-01 to 2024-07-01" in caplog.text
    assert (
        "MAPE of revenue in 2021-2022" in caplog.text and "MAPE of cogs" in caplog.text
    )

    leap_day = date(2024, 2, 29)
    submission_df = write_submission(
        spark, str(history_path), Period(leap_day, leap_day), str(output_path)
    )
    assert (
        output_path.read_text() == "Date,Revenue,COGS\n2024-02-29,133100000.00,1.33\n"
    )
    assert_rows_equal(submission_df, [(leap_day, 133100000.0, 1.33)])


def test_horizon_file_accepts_arbitrary_unordered_dates(spark, tmp_path):
    history_df = spark.createDataFrame(
        TEN_PERCENT_GROWTH_ROWS, "sale_date date, revenue double"
    )
    horizon_path = tmp_path / "horizon.csv"
    output_path = tmp_path / "out.csv"
    horizon_path.write_text(
        "Date,Note\n2024-01-03,\n6/1/2021,past\n,none\n2024-01-03,again\n"
    )
    write_submission(
        spark, history_df.withColumn("cogs", lit(0)), horizon_path, output_path
    )
    assert (
        output_path.read_text()
        == "Date,Revenue,COGS\n2021-06-01,100.00,\n2024-01-03,133.10,\n"
    )


def test_missing_column_fails_job_before_writing(spark, tmp_path):
    path = tmp_path / "input.csv"
    path.write_text("sale_date,revenue\n2022-01-01,1\n")
    with pytest.raises(MissingInputError, match="the history lacks cogs"):
        write_submission(spark, path, HORIZON, tmp_path / "out.csv")
    with pytest.raises(MissingInputError, match="the horizon lacks Date"):
        read_horizon(spark, path)
    assert list(tmp_path.iterdir()) == [path]


def test_store_that_cannot_be_fitted_is_exported_with_empty_fields(
    spark, awkward_dir, tmp_path
):
    write_store_forecasts(
        spark, awkward_dir, tmp_path, Period(HORIZON.first, HORIZON.first)
    )
    lines_per_file = [
        part.read_text().splitlines()
        for part in tmp_path.glob("store_forecast-*/*.csv")
    ]
    rows_by_store = {
        row["store_id"]: row
        for lines in lines_per_file
        for row in csv.DictReader(lines)
    }
    assert rows_by_store["6"] == {
        "store_id": "6",
        "forecast_date": "2023-01-01",
        "revenue": "",
        "cogs": "",
    }
    assert float(rows_by_store["1"]["cogs"]) > 0
