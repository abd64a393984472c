"""Hierarchical forecast reconciliation that adjusts the most reliable forecasts the least.

Bottom-up aggregation discards the forecasts of the totals, which are often easier to forecast than
the leaves. Instead, every level is forecast independently. Each date's values are then projected
onto a coherent set by least squares, weighted by the inverse error variances.

A series is identified by its value in each dimension, where null means the total over all values.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import Period
from tillcast.models.baseline import SeasonalBaseline
from tillcast.operators.joins import attach
from tillcast.operators.sales import hierarchy_totals
from tillcast.sources.scratch import materialize

# Without a variance floor, a perfectly fitted series would have infinite weight.
MIN_VARIANCE = 1.0


def reconcile(
    forecasts: DataFrame,
    date_col: str,
    dims: Sequence[str],
    value_col: str,
    variance_col: str,
) -> DataFrame:
    """Add ``reconciled`` to forecasts with one row per date and series, at any hierarchy levels.

    Variances must be positive. Dates are solved in parallel with one equation per total, so leaf
    series can far outnumber the totals. A total with no leaf series is reconciled to 0.
    """

    def reconcile_date(table: pa.Table) -> pa.Table:
        encoded_dims = [
            table[dim].combine_chunks().dictionary_encode().indices for dim in dims
        ]
        series_keys = np.column_stack([codes.fill_null(-1) for codes in encoded_dims])
        is_leaf = (series_keys >= 0).all(axis=1)
        leaves = series_keys[is_leaf]
        totals = series_keys[~is_leaf]
        base, variances = (
            table[name].to_numpy().astype(float) for name in (value_col, variance_col)
        )

        # For each level, look up the index of each leaf's total, or -1 if it has no forecast.
        total_keys = pd.MultiIndex.from_arrays(totals.T)
        indexers = [
            total_keys.get_indexer(
                pd.MultiIndex.from_arrays(np.where(dim_mask, leaves, -1).T)
            )
            for dim_mask in np.unique(totals >= 0, axis=0)
        ]
        residuals = np.append(base[~is_leaf], 0)
        system = np.diag(np.append(variances[~is_leaf], 0))
        for idx in indexers:
            np.subtract.at(residuals, idx, base[is_leaf])
            for other_idx in indexers:
                np.add.at(system, (idx, other_idx), variances[is_leaf])
        multipliers = np.append(np.linalg.solve(system[:-1, :-1], residuals[:-1]), 0)

        adjusted_leaves = base[is_leaf] + variances[is_leaf] * sum(
            multipliers[idx] for idx in indexers
        )
        sums = np.zeros(len(multipliers))
        reconciled = np.empty(len(table))
        for idx in indexers:
            np.add.at(sums, idx, adjusted_leaves)
        reconciled[is_leaf], reconciled[~is_leaf] = adjusted_leaves, sums[:-1]
        return table.append_column("reconciled", pa.array(reconciled))

    schema = StructType([*forecasts.schema, StructField("reconciled", DoubleType())])
    return forecasts.groupBy(date_col).applyInArrow(reconcile_date, schema)


def forecast_every_level(
    panel: DataFrame,
    date_col: str,
    dims: Sequence[str],
    value_col: str,
    first_year: int,
    base_year: int,
    horizon: Period,
) -> DataFrame:
    """Fit a seasonal baseline per series and return its ``base_forecast`` and ``error_variance``.

    ``panel`` must contain every day of every leaf series. Leaves that can't be fitted are dropped
    and excluded from the totals. The variance is each series' in-sample mean squared error.
    """

    def fit_baseline(history: DataFrame) -> SeasonalBaseline:
        return SeasonalBaseline.fit(
            history, date_col, [value_col], first_year, base_year, dims
        )

    fitted = fit_baseline(panel).levels.where(
        all_not_null(f"{value_col}_growth", f"{value_col}_base")
    )
    leaves = panel.join(fitted, list(dims), "left_semi")
    series = materialize(
        hierarchy_totals(leaves, date_col, dims, F.sum(value_col).alias(value_col))
    )
    model = fit_baseline(series)
    squared_error = F.pow(col(value_col) - col(f"{value_col}_predicted"), 2)
    variance = greatest(avg(squared_error), lit(MIN_VARIANCE)).alias("error_variance")
    variances = model.predict(series, date_col).groupBy(*dims).agg(variance)
    return attach(model.forecast(horizon), variances, dims).select(
        "forecast_date", *dims, col(value_col).alias("base_forecast"), "error_variance"
    )
