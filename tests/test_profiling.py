"""Tests for column profiling and the error bounds of the approximate reports."""

import bisect
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.comparison import assert_rows_equal, connect_duckdb, query_duckdb
from tests.plans import record_reads
from tillcast.functions.dates import TIME_FORMATS
from tillcast.operators import joins, profiling
from tillcast.plans.customers import approx_active_customers
from tillcast.plans.pricing import approx_line_value_fences
from tillcast.plans.profiling import (
    LARGE_TABLES,
    approx_distinct_profile,
    table_schema_report,
)
from tillcast.sources.schemas import BUSINESS_TABLES, TABLES


def list_table_columns(tables):
    return sorted(
        (table, column) for table in tables for column in TABLES[table].schema.names
    )


def exact_counts(connection, row):
    counts_sql = f"count(*), count(*) - count({row.column_name}), count(DISTINCT {row.column_name})"
    return connection.sql(f"SELECT {counts_sql} FROM {row.table_name}").fetchall()[0]


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) and (estimate == 0) == (
        exact == 0
    )


def test_classifies_columns_at_threshold_boundaries(spark):
    expected_types = {
        "id": "Numerical",
        "id % 10": "Categorical (Numeric)",
        "id % 11": "Numerical",
        "id > 5": "Categorical (Numeric)",
        "repeat('é', 50)": "Categorical",
        "repeat('x', if(id = 0, 51, 50))": "Text/ID",
        "string(id % 1000)": "Categorical",
        "string(id)": "Text/ID",
        "if(id < 10, '3/8/2015', 'junk')": "Time",
        "if(id < 9, '3/8/2015', 'junk')": "Categorical",
        "if(id = 900, '2015-03-08', null)": "Time",
        "string(null)": "Categorical",
        "date '2015-03-08'": "Time",
        "array(id)": "array<bigint>",
    }
    df = spark.range(1001).selectExpr(
        *[f"{sql} AS `c.{i}`" for i, sql in enumerate(expected_types)]
    )
    result = profiling.classify_columns({"t": df}).select(
        "column_name", "inferred_type"
    )
    assert_rows_equal(
        result, [(f"c.{i}", label) for i, label in enumerate(expected_types.values())]
    )


def test_schema_report_counts_are_exact(spark, data_dir):
    report = {row[:2]: row for row in table_schema_report(spark, data_dir).collect()}
    connection = connect_duckdb(data_dir)
    assert sorted(report) == list_table_columns(BUSINESS_TABLES)
    for row in report.values():
        rows, nulls, distinct = exact_counts(connection, row)
        null_pct = (
            (Decimal(100 * nulls) / rows).quantize(Decimal("0.01")) if rows else None
        )
        assert (row.null_count, row.null_pct, row.distinct_count) == (
            nulls,
            null_pct,
            distinct,
        )
        samples_sql = f"SELECT DISTINCT left({row.column_name}::VARCHAR, 40) FROM {row.table_name}"
        samples = connection.sql(samples_sql).fetchall() if distinct else [("None",)]
        assert (row.sample_value,) in samples
    assert report["shop_orders", "loaded_at"].inferred_type == "Time"
    signup = report["shop_customers", "signup_date"]
    assert signup.inferred_type == ("Time" if signup.distinct_count else "Categorical")


def test_distinct_values_are_ordered_by_first_occurrence(spark):
    df = spark.createDataFrame(
        [(3, "a"), (1, "z"), (2, None), (4, "z")], "id int, v string"
    )
    assert_rows_equal(
        profiling.distinct_values(df, "v"), [(1, "z"), (2, None), (3, "a")]
    )


def test_join_cardinality_reports_expected_counts(spark):
    left = spark.createDataFrame([(1, 7), (2, 8), (3, 7), (4, None)], "id int, zip int")
    right = spark.createDataFrame([(7, "a"), (7, "b")], "zip int, region string")
    assert_rows_equal(joins.join_cardinality(left, right, "zip"), [(4, 4, 3, 2)])


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    report = approx_distinct_profile(spark, data_dir).collect()
    connection = connect_duckdb(data_dir)
    assert sorted(row[:2] for row in report) == list_table_columns(LARGE_TABLES)
    for row in report:
        rows, nulls, distinct = exact_counts(connection, row)
        assert (row.row_count, row.null_count) == (rows, nulls)
        assert is_close_count(row.distinct_estimate, distinct), row


def test_approx_active_customers_are_within_five_percent_at_every_cube_level(
    spark, data_dir
):
    expected = query_duckdb(
        data_dir,
        """SELECT last_day(order_date) AS month_end, region, count(*), count(DISTINCT customer_id)
        FROM (SELECT DISTINCT * FROM shop_orders) JOIN zip_areas USING (zip)
        WHERE order_date IS NOT NULL AND customer_id IS NOT NULL AND region IS NOT NULL
        GROUP BY CUBE (month_end, region) HAVING count(*) > 0""",
    )
    rows = approx_active_customers(spark, data_dir).collect()
    rows_by_key = {row[:2]: row for row in rows}
    assert len(rows) == len(expected)
    for month_end, region, order_count, customer_count in expected:
        assert rows_by_key[month_end, region].order_count == order_count
        assert is_close_count(
            rows_by_key[month_end, region].customer_estimate, customer_count
        )


def test_approx_quartiles_are_within_rank_error_and_outlier_counts_are_exact(
    spark, data_dir
):
    amounts_by_category = defaultdict(list)
    for category, net in query_duckdb(
        data_dir,
        """SELECT category, quantity * unit_price - discount_amount AS net
        FROM (SELECT DISTINCT * FROM order_items) JOIN products USING (product_id)
        WHERE net IS NOT NULL AND category IS NOT NULL ORDER BY net""",
    ):
        amounts_by_category[category].append(float(net))
    report = approx_line_value_fences(spark, data_dir).collect()
    assert sorted(row.category for row in report) == sorted(amounts_by_category)
    for row in report:
        amounts = amounts_by_category[row.category]
        n, iqr_margin = len(amounts), 1.5 * (row.q3 - row.q1)
        assert row.line_count == n
        for p, value in ((0.25, row.q1), (0.5, row.q2), (0.75, row.q3)):
            ranks = range(
                bisect.bisect_left(amounts, value) + 1,
                bisect.bisect(amounts, value) + 1,
            )
            assert any(abs(rank - p * n) <= 0.001 * n + 1 for rank in ranks)
        assert (row.lower_fence, row.upper_fence) == pytest.approx(
            (row.q1 - iqr_margin, row.q3 + iqr_margin)
        )
        assert row.outlier_count == sum(
            not row.lower_fence <= x <= row.upper_fence for x in amounts
        )


def test_timestamp_strings_are_detected_only_with_time_formats(spark):
    utc_row = ("2022-01-06T23:59Z",) * 3
    rows = [("2022-01-05 10:30:00", "1/5/2022 9:05", "2022-01-05 24:00"), utc_row]
    df = spark.createDataFrame(rows, "iso string, mixed string, broken string")
    assert profiling.detect_time_columns(df) == []
    assert profiling.detect_time_columns(df, formats=TIME_FORMATS) == ["iso", "mixed"]
    time_columns = profiling.classify_columns({"t": df}, TIME_FORMATS).filter(
        "inferred_type = 'Time'"
    )
    assert_rows_equal(time_columns.select("column_name"), [("iso",), ("mixed",)])


def test_mixed_columns_are_sampled_in_a_single_scan(spark, tmp_path, monkeypatch):
    exprs = [
        f"if(id = {n}, 'unknown', '2022-01-05') AS bad_at_{n}" for n in (0, 9, 10, 1500)
    ]
    spark.range(2000).selectExpr("id", *exprs).write.parquet(
        path := str(tmp_path / "parcels")
    )
    reads = record_reads(monkeypatch)
    column_types = profiling.classify_columns({"parcels": spark.read.parquet(path)})
    time_columns = column_types.filter("inferred_type = 'Time'").select("column_name")
    assert_rows_equal(time_columns, [("bad_at_10",), ("bad_at_1500",)])
    # One scan computes the profile and one samples the first values.
    assert reads.count("parcels") == 2


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [7],
        range(60),
        [0] * 40 + [1] * 20,
        [n // 8 for n in range(60)],
        [None] * 59 + [1],
    ],
    ids=["empty", "one row", "unique", "hot", "repeated", "null"],
)
def test_first_values_sample_is_exact_with_ties_nulls_and_sparse_columns(
    spark, monkeypatch, ids
):
    monkeypatch.setattr(profiling, "_ROWS_PER_VALUE", 4)
    valid_date = "2022-01-05"
    # "-" sorts before a date and "x" after it.
    columns = {
        "at": lambda n: valid_date if n < 30 else "x",
        "text": lambda n: "-" if n == 35 else valid_date,
        "name": lambda n: "x" if n == 1 else valid_date,
        "a.b": lambda n: {0: valid_date, 20: valid_date, 50: "x"}.get(n),
        "late": lambda n: None if n < 8 else "-" if n == 15 else valid_date,
        "none": lambda n: None,
    }
    rows = [
        (key, *[value_fn(n) for value_fn in columns.values()])
        for n, key in enumerate(ids)
    ]
    expected = []
    for index, name in enumerate(columns, 1):
        sample = sorted(
            (row[0] is None, row[0] or 0, row[index]) for row in rows if row[index]
        )[:3]
        if {value for *_, value in sample} == {valid_date}:
            expected.append(name)
    df = spark.createDataFrame(
        rows, "id int," + ",".join(f"`{c}` string" for c in columns)
    )
    assert profiling.detect_time_columns(df, sample=3) == expected
