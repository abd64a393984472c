"""Tests for column expressions and row-level cleaning."""

import csv
import io
import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, transform

from tests.awkward_tables import INVALID_DATES
from tests.comparison import assert_rows_equal
from tillcast.business import BLACK_FRIDAY
from tillcast.functions import csv_text, numbers
from tillcast.functions.dates import Period, is_holiday, parse_date
from tillcast.operators import cleaning
from tillcast.plans.quality import shipment_date_parsing


def test_parses_only_valid_dates_in_supported_formats(spark):
    march_8 = date(2015, 3, 8)
    expected = {
        "2015-03-08": march_8,
        "3/8/2015": march_8,
        "03/08/2015": march_8,
        None: None,
    }
    # The session time zone skipped the first date; the Julian-Gregorian cutover skipped the second.
    expected |= {"12/30/2011": date(2011, 12, 30), "1582-10-10": date(1582, 10, 10)}
    expected |= dict.fromkeys(
        (*INVALID_DATES, "1500-02-29", "0000-01-01", "2015-03-08T00:00")
    )
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert_rows_equal(df.select("text", parse_date(col("text"))), expected.items())


def test_parse_dates_uses_first_matching_format(spark):
    df = spark.createDataFrame([("3/8/2015",), ("12/31/2020",)], "day string")
    parsed_df = cleaning.parse_dates(df, ["day"], ["d/M/yyyy", "M/d/yyyy"])
    assert_rows_equal(parsed_df, [(date(2015, 8, 3),), (date(2020, 12, 31),)])
    with pytest.raises(ValueError, match="Unknown date format"):
        cleaning.parse_dates(df, ["day"], ["yy.MM"])


def test_strict_parsing_error_includes_invalid_value(spark, awkward_dir):
    df = spark.createDataFrame([("2015-03-08",), (None,), ("12345",)], "day string")
    with pytest.raises(PySparkException, match="day holds '12345'"):
        cleaning.parse_dates(df, ["day"]).collect()
    with pytest.raises(PySparkException, match="is not a date"):
        shipment_date_parsing(spark, awkward_dir, strict=True).collect()


def test_period_is_inclusive_and_rejects_reversed_bounds():
    assert Period.of_year(2024).length == 366
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2024, 1, 2), date(2024, 1, 1))


def test_percent_rounds_half_to_even(spark):
    counts = spark.createDataFrame(
        [(1, 800), (3, 800), (1, 3), (5, 5), (0, 0)], "a long, b long"
    )
    expected = [(Decimal(text),) for text in ("0.12", "0.38", "33.33", "100.00")] + [
        (None,)
    ]
    assert_rows_equal(counts.select(numbers.percent("a", "b")), expected)


def test_round_to_cents_matches_numpy(spark):
    df = spark.range(-3000, 3000).select((col("id") / 1000).alias("x"))
    for x, rounded in df.select("x", numbers.round_to_cents("x")).collect():
        assert rounded == np.round(x, 2)


def test_equivalent_money_ratios_produce_identical_doubles(spark):
    df = spark.range(1, 500).select((col("id") * lit(Decimal("0.01"))).alias("part"))
    assert (
        df.select(numbers.money_ratio("part", col("part") * 3)).distinct().count() == 1
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(st.text(',"\\ a😀\n'), min_size=1), min_size=1, max_size=20))
def test_fields_round_trip_through_csv_writer(spark, records):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    lines = spark.createDataFrame(
        [(to_csv_line(fields),) for fields in records], "line string"
    )
    fields = transform(csv_text.split_fields(col("line")), csv_text.unquote)
    assert_rows_equal(lines.select(fields), [(fields,) for fields in records])


def test_cleaning_steps(spark):
    rows = [("a", None), ("a", None), ("b", "X"), (None, None)]
    raw_df = spark.createDataFrame(rows, "`an.id` string, category string")

    def clean(df):
        non_empty_df = cleaning.drop_empty_rows(cleaning.drop_duplicate_rows(df))
        return cleaning.fill_defaults(non_empty_df, {"category": "ALL"})

    assert_rows_equal(clean(raw_df), [("a", "ALL"), ("b", "X")])
    assert_rows_equal(clean(clean(raw_df)), [("a", "ALL"), ("b", "X")])
    assert cleaning.select_rename(raw_df, {"category": "c", "an.id": "i"}).columns == [
        "c",
        "i",
    ]


def test_column_is_sparse_only_above_null_threshold(spark):
    df = spark.range(200).selectExpr(
        "id", "if(id < 2, 1, null) at", "if(id < 1, 1, null) above"
    )
    assert cleaning.drop_sparse_columns(df, max_null_pct=99).columns == ["id", "at"]
    assert cleaning.drop_sparse_columns(df, ["at", "absent"]).columns == ["id", "above"]


def test_log_transform_is_null_outside_its_domain(spark):
    prices = spark.createDataFrame(
        [(-2.0,), (-1.0,), (math.e - 1,), (None,)], "price double"
    )
    log_prices = cleaning.log_transform(prices, "price").select("price_log")
    assert_rows_equal(log_prices, [(None,), (None,), (1.0,), (None,)])


def test_period_filters_use_inclusive_bounds(spark):
    start, end = date(2022, 1, 1), date(2022, 12, 31)
    intervals = [
        (1, start, end),
        (2, end, date(2023, 1, 2)),
        (3, date(2021, 12, 31), start),
    ]
    df = spark.createDataFrame(intervals, "id int, start date, end date")
    assert_rows_equal(
        cleaning.filter_range(df, "start", start, end).select("id"), [(1,), (2,)]
    )
    assert_rows_equal(
        cleaning.filter_years(df, "end", [2021, 2023]).select("id"), [(2,)]
    )
    assert_rows_equal(cleaning.filter_years(df, "end", []), [])
    assert_rows_equal(
        cleaning.filter_intervals_within(df, "start", "end", start, end).select("id"),
        [(1,)],
    )


def test_black_friday_follows_the_fourth_thursday_of_november(spark):
    period = Period(date(2018, 1, 2), date(2020, 12, 31))
    days = spark.range(1).select(period.each_day().alias("day"))
    black_fridays = [date(2018, 11, 23), date(2019, 11, 29), date(2020, 11, 27)]
    holidays = days.filter(is_holiday("day", [(1, 1), BLACK_FRIDAY]))
    assert_rows_equal(
        holidays, zip([date(2019, 1, 1), date(2020, 1, 1), *black_fridays])
    )
