"""Wrapper for Spark ML gradient-boosted trees that takes features as column expressions."""

import logging
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from tillcast.functions.numbers import exact_mean, to_fixed_point
from tillcast.operators.ranking import add_row_number

log = logging.getLogger(__name__)

# Maps feature names to numeric column expressions.
Features = Mapping[str, Column]

# Sentinel for missing features. It is below all real values, so a single split can isolate it.
MISSING = -1e30

_MAX_PARTITION_ROWS = 2_000_000


def one_hot_features(
    prefix: str, column: Column, categories: Iterable[int]
) -> Features:
    """One-hot encode a column over a small set of known categories."""
    return {f"{prefix}_{category}": column == category for category in categories}


def category_codes(train_df: DataFrame, column: str, label: Column) -> DataFrame:
    """Assign a unique ordinal ``<column>_code`` to each value of ``column``, including null.

    Codes are ordered by mean label, so a single tree split can separate low means from high ones.
    """
    label_means = train_df.groupBy(column).agg(
        exact_mean(to_fixed_point(label)).alias("_mean")
    )
    ranked = add_row_number(label_means, ["_mean", column])
    return ranked.select(column, col("place").alias(f"{column}_code"))


def _assemble_features(df: DataFrame, features: Features) -> DataFrame:
    """Add the ``features`` vector column."""
    inputs = {
        f"_{n}": coalesce(x.cast("double"), lit(MISSING)) for n, x in features.items()
    }
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    return assembler.transform(df.withColumns(inputs)).drop(*inputs)


def _repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by row hash, since Spark samples split candidates per partition.

    Training makes many passes, so both partition size and count grow with the input until
    partitions reach ``_MAX_PARTITION_ROWS``.
    """
    num_partitions = max(
        math.isqrt(row_count // 5000), math.ceil(row_count / _MAX_PARTITION_ROWS)
    )
    row_hash = xxhash64(*df.columns)
    return df.repartition(num_partitions, row_hash).sortWithinPartitions(row_hash)


@dataclass(frozen=True)
class BoostingConfig:
    """GBT hyperparameters. Spark's squared loss doubles ``step``, so 0.5 is a full step."""

    trees: int = 12
    depth: int = 5
    step: float = 0.3
    bins: int = 64
    min_leaf_share: float = 0.0005
    seed: int = 7


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted GBT model. With no training rows, ``ensemble`` is None and predictions are null."""

    features: Features
    ensemble: GBTRegressionModel | None

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Features,
        label: Column,
        config: BoostingConfig = BoostingConfig(),
        weight_col: str | None = None,
    ) -> "BoostedTrees":
        """Train on all labelled rows, with no minimum count, weighted by ``weight_col`` if set."""
        labelled = train_df.withColumn("label", label).filter(col("label").isNotNull())
        row_count = labelled.count()
        if not row_count:
            log.warning("There are no training rows, so no trees were fitted")
            return cls(features, None)
        regressor = GBTRegressor(
            maxIter=config.trees,
            maxDepth=config.depth,
            stepSize=config.step,
            maxBins=config.bins,
            minWeightFractionPerNode=config.min_leaf_share,
            seed=config.seed,
        )
        columns = ["features", "label"]
        if weight_col:
            regressor.setWeightCol(weight_col)
            columns.append(weight_col)
        examples = _assemble_features(labelled, features).select(columns)
        return cls(
            features, regressor.fit(_repartition_deterministically(examples, row_count))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        if self.ensemble is None:
            return df.withColumn("prediction", lit(None).cast("double"))
        return self.ensemble.transform(_assemble_features(df, self.features)).drop(
            "features"
        )
