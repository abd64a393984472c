"""Per-series least-squares regression of ln(value) on trend, weekday, month and a promotion flag.

All regressors except the trend are constant within a (weekday, month, flag) cell. Spark aggregates
each series to at most 168 such cells regardless of its length, so NumPy only has to solve a small
system built from the cell statistics.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    covar_pop,
    expm1,
    log,
    pandas_udf,
    sort_array,
    unix_date,
    var_pop,
)

# The flag is collinear with the other regressors if its residual norm is below this. Floating-point
# noise gives about 1e-13, while a flag that differs from them on a single day gives about 1.
_UNEXPLAINED_TOLERANCE = 1e-8


def _flag_coefficient_udf() -> Callable[[Column], Column]:
    """Build a UDF mapping an array of cells to the coefficient, nested so it is pickled by value."""

    def solve(cells: np.ndarray) -> float | None:
        weekday, month, flag, count, mean_day, mean_y, day_variance, covariance = (
            np.stack(cells).T
        )
        weight = np.sqrt(count)
        centred_day = mean_day - np.average(mean_day, weights=count)
        controls = np.column_stack(
            [
                weekday[:, None] == np.arange(7),
                month[:, None] == np.arange(1, 13),
                centred_day,
            ]
        )
        # One extra row accounts for all within-cell variation of the trend.
        within_norm = np.sqrt(count @ day_variance)
        within_row = np.append(np.zeros(controls.shape[1] - 1), within_norm)
        design = np.vstack([controls * weight[:, None], within_row])
        design /= np.maximum(np.linalg.norm(design, axis=0), 1)
        target = np.append(
            mean_y * weight, count @ covariance / within_norm if within_norm else 0
        )
        flag = np.append(flag * weight, 0)
        # Frisch-Waugh-Lovell: partial the controls out of the flag, then regress on its residual.
        flag_residual = flag - design @ np.linalg.lstsq(design, flag, rcond=1e-10)[0]
        if np.linalg.norm(flag_residual) < _UNEXPLAINED_TOLERANCE:
            return None
        return flag_residual @ target / (flag_residual @ flag_residual)

    @pandas_udf("double")
    def flag_coefficient(series_cells: pd.Series) -> pd.Series:
        return series_cells.map(solve).astype("float64")

    return flag_coefficient


def fit_promo_effect(
    series: DataFrame,
    date_col: str,
    value_col: str,
    flag_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Estimate the flag's coefficient and implied uplift from the days with a positive value.

    Both are null if the flag is collinear with the other regressors, for example if it is never
    set or only covers whole months.
    """
    day, y = unix_date(date_col), log(value_col)
    cell_keys = {
        "weekday": F.weekday(date_col),
        "month": F.month(date_col),
        "flag": col(flag_col).cast("int"),
    }
    moments = {
        "days": F.count("*"),
        "mean_day": avg(day),
        "mean_y": avg(y),
        "day_variance": var_pop(day),
        "covariance": covar_pop(day, y),
    }
    return (
        series.where(col(value_col) > 0)
        .groupBy(*keys, *[expr.alias(name) for name, expr in cell_keys.items()])
        .agg(*[moment.alias(name) for name, moment in moments.items()])
        .groupBy(*keys)
        .agg(
            F.sum("days").alias("day_count"),
            F.sum(col("days") * col("flag")).alias("promo_days"),
            sort_array(collect_list(array(*cell_keys, *moments))).alias("cells"),
        )
        .where(col("day_count") > 0)
        .withColumn("promo_coefficient", _flag_coefficient_udf()(col("cells")))
        .withColumn("uplift_pct", 100 * expm1("promo_coefficient"))
        .drop("cells")
    )
