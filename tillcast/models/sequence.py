"""A global neural sequence model for many daily series, with data-parallel training on Spark.

Spark splits every series into sliding windows. In each step, every task computes the gradient of
its partition and an aggregation sums these into the full-batch gradient. As a result, the model is
independent of the number of cores and partitions, only a few thousand values leave the executors,
and a failed task only recomputes its partition for one step.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    ceil,
    collect_list,
    date_add,
    datediff,
    flatten,
    lit,
    pandas_udf,
    posexplode_outer,
    size,
    sort_array,
    struct,
    unix_date,
    zeroifnull,
)

from tillcast.models import network
from tillcast.sources.scratch import materialize

# Pickle these modules by value so the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(network)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAST_WEEKS = 13
FUTURE_WEEKS = 4
PAST_DAYS = 7 * PAST_WEEKS
FUTURE_DAYS = 7 * FUTURE_WEEKS
INTERVAL_QUANTILES = (0.1, 0.9)

_YEARLY_HARMONICS = np.arange(1, 5)
_MIN_SPREAD = 0.1
_WINDOWS_PER_BATCH = 128


def build_windows(
    series: DataFrame,
    date_col: str,
    value_col: str,
    covariates: Sequence[Column],
    cutoff: Column,
    keys: Sequence[str],
) -> DataFrame:
    """Build one sliding window per series and week, with the last ``origin_date`` at ``cutoff``.

    ``series`` must have no gaps and extend ``FUTURE_DAYS`` past ``cutoff``. ``covariates`` are the
    daily inputs known in advance. A window's ``scale`` is the series' mean absolute value over the
    year up to its origin, which lets large and small series share the same weights.
    """
    daily_values = array(
        *[zeroifnull(col.cast("float")) for col in (F.col(value_col), *covariates)]
    )
    weeks = (
        series.withColumn("week", ceil(datediff(date_col, cutoff) / 7))
        .groupBy(*keys, "week")
        .agg(
            F.max(date_col).alias("origin_date"),
            avg(F.abs(value_col)).alias("size"),
            sort_array(
                collect_list(struct(date_col, daily_values.alias("figures")))
            ).alias("days"),
        )
        .where(size("days") == 7)
    )
    series_window = Window.partitionBy(*keys).orderBy("week")
    frame = series_window.rowsBetween(1 - PAST_WEEKS, FUTURE_WEEKS)
    windows = weeks.select(
        *keys,
        "week",
        "origin_date",
        avg("size")
        .over(series_window.rowsBetween(-51, 0))
        .cast("double")
        .alias("scale"),
        collect_list(flatten("days.figures")).over(frame).alias("figures"),
    )
    complete_windows = windows.where(size("figures") == PAST_WEEKS + FUTURE_WEEKS)
    flattened = complete_windows.withColumn("figures", flatten("figures"))
    return flattened.withColumn("origin", unix_date("origin_date"))


def _to_tensors(
    values: pd.Series, scale: pd.Series, origin: pd.Series
) -> list[np.ndarray]:
    """Convert a batch of windows to weekly inputs, daily inputs, targets and spreads.

    A target is a day's relative deviation from the scale divided by the spread, which is based on
    the RMS deviation of the past days. This lets stable totals and small, volatile series share
    the prediction interval weights as well.
    """
    batch_size = len(values)
    safe_scale = np.maximum(scale.to_numpy(), 1e-9)[:, None]
    daily = np.stack(values).reshape(batch_size, PAST_DAYS + FUTURE_DAYS, -1)
    deviation = daily[..., 0] / safe_scale - 1
    spread = (
        np.sqrt(np.mean(deviation[:, :PAST_DAYS] ** 2, axis=1, keepdims=True))
        + _MIN_SPREAD
    )
    past = np.dstack([np.arcsinh(deviation / spread), daily[..., 1:]])[:, :PAST_DAYS]
    day = origin.to_numpy()[:, None] + np.arange(1, FUTURE_DAYS + 1)
    angles = 2 * np.pi / 365.25 * day[..., None] * _YEARLY_HARMONICS
    calendar = [np.sin(angles), np.cos(angles), day[..., None] % 7 == np.arange(7)]
    static_features = [
        np.broadcast_to(x, day.shape)
        for x in (np.log1p(safe_scale) / 10, np.log(spread))
    ]
    future = np.dstack([daily[:, PAST_DAYS:, 1:], *calendar, *static_features])
    return [
        past.reshape(batch_size, PAST_WEEKS, -1),
        future,
        deviation[:, PAST_DAYS:] / spread,
        spread,
    ]


@dataclass(frozen=True)
class SequenceModel:
    """A network and its weights, which are ``None`` until it is trained on at least one window."""

    net: network.Network
    weights: np.ndarray | None = None

    @classmethod
    def untrained(cls, num_covariates: int) -> "SequenceModel":
        """Create an untrained model for windows with ``num_covariates`` known future inputs."""
        day_inputs = num_covariates + 2 * len(_YEARLY_HARMONICS) + 7 + 2
        return cls(
            network.Network(7 * (1 + num_covariates), day_inputs, INTERVAL_QUANTILES)
        )

    def train(
        self, windows: DataFrame, learning_rates: Sequence[float], seed: int = 7
    ) -> "SequenceModel":
        """Return the model after one step per learning rate, using windows with a positive scale."""
        valid_windows = windows.where(F.col("scale") > 0).select(
            "figures", "scale", "origin"
        )
        train_df = materialize(valid_windows.hint("rebalance"))
        num_windows = train_df.count()
        if not num_windows:
            return self
        initial_weights = (
            self.net.initial_weights(seed) if self.weights is None else self.weights
        )
        optimiser = network.Adam(initial_weights)
        for lr in learning_rates:
            optimiser.step(
                _aggregate_gradients(train_df, self.net, optimiser.weights)
                / num_windows,
                lr,
            )
        return replace(self, weights=optimiser.weights)

    def predict(self, windows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Predict ``mean``, ``lower`` and ``upper`` per window and day, all null if untrained."""
        net, weights = self.net, self.weights

        @pandas_udf("array<array<double>>")
        def predict_batch(
            values: pd.Series, scale: pd.Series, origin: pd.Series
        ) -> pd.Series:
            weeks, days, _, spread = _to_tensors(values, scale, origin)
            return pd.Series(
                (1 + spread[..., None] * net.predict(weights, weeks, days)).tolist()
            )

        if weights is None:
            predictions = array_repeat(lit(None).cast("array<double>"), FUTURE_DAYS)
        else:
            predictions = predict_batch("figures", "scale", "origin")
        scored = windows.withColumn("outputs", predictions)
        return scored.select(
            "*", posexplode_outer("outputs").alias("step", "output")
        ).select(
            *keys,
            "origin_date",
            date_add("origin_date", F.col("step") + 1).alias("forecast_date"),
            *[
                (F.col("output")[i] * F.col("scale")).alias(name)
                for i, name in enumerate(("mean", "lower", "upper"))
            ],
        )


def _aggregate_gradients(
    windows: DataFrame, net: network.Network, weights: np.ndarray
) -> np.ndarray:
    def compute_partition_gradient(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        grad_sum = np.zeros_like(weights)
        for batch in batches:
            for start in range(0, len(batch), _WINDOWS_PER_BATCH):
                chunk = batch.iloc[start : start + _WINDOWS_PER_BATCH]
                *tensors, _ = _to_tensors(
                    chunk["figures"], chunk["scale"], chunk["origin"]
                )
                grad_sum += len(chunk) * net.loss_and_gradient(weights, *tensors)[1]
        yield pd.DataFrame({"slope": grad_sum}).reset_index()

    partial_sums = windows.mapInPandas(
        compute_partition_gradient, "index long, slope double"
    )
    return np.array(
        [
            grad
            for _, grad in sorted(partial_sums.groupBy("index").sum("slope").collect())
        ]
    )
