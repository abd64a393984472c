"""Forecast error metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import safe_divide
from tillcast.operators.reshape import stack_rows


def mape(
    df: DataFrame, actual_col: str, predicted_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean absolute percentage error and mean absolute error over non-zero actuals.

    Percentage error is undefined for a zero actual, so those days are excluded and counted
    separately. The denominator is signed, so a negative actual can lower the MAPE.
    """
    is_nonzero = col(actual_col) != 0
    abs_error = when(
        is_nonzero, F.abs(col(actual_col).cast("double") - col(predicted_col))
    )
    return (
        df.filter(all_not_null(actual_col))
        .groupBy(*keys)
        .agg(
            count_if(is_nonzero).alias("scored_days"),
            count_if(~is_nonzero).alias("zero_days"),
            (100 * avg(safe_divide(abs_error, actual_col))).alias("mape"),
            avg(abs_error).alias("mae"),
        )
    )


def mape_by_measure(
    df: DataFrame, value_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mape`` of each column against ``<column>_predicted``, per group and ``measure``."""
    pairs = {
        c: {"actual": col(c), "predicted": col(f"{c}_predicted")} for c in value_cols
    }
    stacked = df.select(*keys, stack_rows("measure", pairs))
    return mape(stacked, "actual", "predicted", [*keys, "measure"])


def compare_to_benchmark(
    df: DataFrame,
    actual_col: str,
    predicted_col: str,
    benchmark_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the mean absolute error of a model and a benchmark on rows where both are non-null."""
    actual = col(actual_col).cast("double")
    return (
        df.filter(all_not_null(actual_col, predicted_col, benchmark_col))
        .groupBy(*keys)
        .agg(
            count("*").alias("compared_rows"),
            avg(F.abs(actual - col(predicted_col))).alias("model_mae"),
            avg(F.abs(actual - col(benchmark_col))).alias("benchmark_mae"),
        )
    )
