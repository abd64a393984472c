"""Change point detection for level shifts in daily time series.

Each series is segmented to minimize the squared deviations from each segment's mean, plus a penalty
per change point. The search is exact and uses PELT (Killick, Fearnhead and Eckley, 2012), a dynamic
programming algorithm that prunes candidate endpoints once they can no longer be optimal. Series
are processed in parallel, and each is bounded in size by the number of calendar days.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag
from pyspark.sql.types import IntegerType, StructField, StructType

from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import exact_mean, money_ratio
from tillcast.session import shuffle_partitions
from tillcast.task_code import register_pickle_by_value

register_pickle_by_value(__name__)

# As in the Bayesian information criterion, a change point adds two parameters: date and new level.
PENALTY_FACTOR = 2.0


def find_change_points(values: np.ndarray, penalty: float) -> list[int]:
    """Return the indices where new segments start. Ties favor fewer, then earlier, changes."""
    n, centered = len(values), values - values.mean()
    cumsum, cumsum_sq = (
        np.append(0, np.cumsum(terms)) for terms in (centered, centered**2)
    )
    tolerance = 1e-13 * (cumsum_sq[-1] + penalty)
    # For each suffix of the series: optimal cost, segment count and end of the first segment.
    cost = np.zeros(n + 1)
    num_segments = np.zeros(n + 1, int)
    first_end = {}
    ends = np.array([n])
    for start in reversed(range(n)):
        mean_correction = (cumsum[ends] - cumsum[start]) ** 2 / (ends - start)
        candidate_costs = (
            cumsum_sq[ends] - cumsum_sq[start] - mean_correction + cost[ends]
        )
        min_cost = candidate_costs.min()
        tied_ends = ends[candidate_costs <= min_cost + tolerance]
        first_end[start] = int(tied_ends[num_segments[tied_ends].argmin()])
        cost[start], num_segments[start] = (
            min_cost + penalty,
            num_segments[first_end[start]] + 1,
        )
        ends = np.concatenate(
            [[start], ends[candidate_costs <= cost[start] + tolerance]]
        )
    change_points = [first_end[0]]
    while change_points[-1] < n:
        change_points.append(first_end[change_points[-1]])
    return change_points[:-1]


def assign_periods(
    df: DataFrame,
    date_col: str,
    value_col: str,
    keys: Sequence[str],
    penalty_factor: float = PENALTY_FACTOR,
) -> DataFrame:
    """Segment each series and add a 1-based ``period_no``, dropping rows with a null date or value.

    Expects one row per series and date. The penalty per change point is ``penalty_factor * ln(n)``
    times the noise variance, estimated as half the mean squared first difference, which is largely
    insensitive to level shifts. A constant series has a single period.
    """

    def segment_series(table: pa.Table) -> pa.Table:
        table = table.sort_by(date_col)
        values = table[value_col].to_numpy().astype(float)
        change_points = []
        if np.ptp(values) > 0:
            noise_var = np.mean(np.diff(values) ** 2) / 2
            change_points = find_change_points(
                values, penalty_factor * np.log(len(values)) * noise_var
            )
        period_numbers = 1 + np.searchsorted(
            change_points, np.arange(len(values)), "right"
        )
        return table.append_column("period_no", pa.array(period_numbers, pa.int32()))

    schema = StructType([*df.schema, StructField("period_no", IntegerType())])
    # The search is CPU-heavy relative to the data size, so small partitions must not be coalesced.
    partitioned = df.repartition(shuffle_partitions(df.sparkSession), *keys)
    return (
        partitioned.filter(all_not_null(date_col, value_col))
        .groupBy(*keys)
        .applyInArrow(segment_series, schema)
    )


def margin_periods(ledger: DataFrame, date_col: str, keys: Sequence[str]) -> DataFrame:
    """Summarize each series' periods between gross margin shifts, using positive-revenue days."""
    margin = money_ratio(col("revenue") - col("cogs"), "revenue").alias("margin")
    daily_margins = ledger.filter(col("revenue") > 0).select(
        *keys, date_col, "revenue", margin
    )
    previous_margin = lag("mean_margin").over(
        Window.partitionBy(*keys).orderBy("period_no")
    )
    return (
        assign_periods(daily_margins, date_col, "margin", keys)
        .groupBy(*keys, "period_no")
        .agg(
            F.min(date_col).alias("start_date"),
            F.max(date_col).alias("end_date"),
            count("*").alias("day_count"),
            exact_mean("revenue").alias("mean_revenue"),
            avg("margin").alias("mean_margin"),
        )
        .withColumn("margin_shift", col("mean_margin") - previous_margin)
    )
