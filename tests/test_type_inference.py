"""Test that CSV type inference picks candidates from the first rows and validates all rows."""

from tests.plans import plan_of, record_frames
from tillcast.sources.csv_files import infer_types


def test_inference_checks_all_rows_against_candidate_types_only(spark, monkeypatch):
    columns = {
        "whole": ("'7'", "'8'", "bigint"),
        "widened": ("'7'", "'0.5'", "double"),
        "narrower": ("'0.5'", "'7'", "double"),
        "broken_number": ("'7'", "'x'", "string"),
        "broken_day": ("'2020-01-01'", "'7'", "string"),
        "late_day": ("string(null)", "'1/2/2020'", "date"),
        "words": ("'x'", "'7'", "string"),
        "nothing": ("string(null)", "string(null)", "string"),
    }
    exprs = [
        f"if(id < 999, {initial}, {last}) AS {c}"
        for c, (initial, last, _) in columns.items()
    ]
    raw_df = spark.range(0, 1000, 1, 1).selectExpr(*exprs).checkpoint()
    inference_passes = record_frames(monkeypatch, "first")
    typed_df = infer_types(raw_df)
    assert typed_df.dtypes == [(name, dtype) for name, (*_, dtype) in columns.items()]
    assert "words" not in plan_of(inference_passes[-1]).partition("Scan")[0]
    assert "RLIKE" not in plan_of(typed_df.select("whole", "widened"))
