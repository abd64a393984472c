"""A gradient-boosted tree model of daily net sales, trained once, saved, and scored in later runs.

Each prediction depends only on the row's stored features and the saved model, so periods can be
scored in one batch or separately.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, dayofmonth, dayofyear, sinh, zeroifnull

from tillcast.functions.numbers import exact_mean
from tillcast.models.boosting import (
    BoostedTrees,
    BoostingConfig,
    Features,
    category_codes,
)
from tillcast.operators.joins import join_stats
from tillcast.operators.reshape import labelled_union
from tillcast.sources.filesystem import child
from tillcast.sources.scratch import materialize
from tillcast.sources.stored import StoredTable

SERIES = ("region", "category")

# Fraction of mean absolute daily sales added to a series' rolling mean so its scale is never zero.
SCALE_FLOOR_SHARE = 0.01


def _scale(floor: float) -> Column:
    return F.abs(zeroifnull("mean_30")) + floor


def _build_features(floor: float) -> Features:
    scale = _scale(floor)
    scaled = {name: col(name) / scale for name in ("lag_7", "lag_14", "mean_7")}
    passthrough_cols = (
        "mean_30",
        "weekday_no",
        "month_no",
        "has_promo",
        "stockout_share",
    )
    calendar = {
        "day_no": dayofmonth("feature_date"),
        "day_of_year": dayofyear("feature_date"),
    }
    codes = {key: col(f"{key}_code") for key in SERIES}
    return scaled | {name: col(name) for name in passthrough_cols} | calendar | codes


def _with_category_codes(df: DataFrame, codes: Mapping[str, DataFrame]) -> DataFrame:
    for key in SERIES:
        df = join_stats(df, codes[key], [key])
    return df


@dataclass(frozen=True)
class DailyDemandModel:
    """A fitted tree ensemble with its region and category encodings and its scale floor."""

    trees: BoostedTrees
    codes: Mapping[str, DataFrame]
    floor: float

    @classmethod
    def fit(
        cls, train_df: DataFrame, config: BoostingConfig = BoostingConfig()
    ) -> "DailyDemandModel":
        """Fit on ``net_sales`` divided by the series' scale, using asinh to dampen outliers."""
        (mean_abs_sales,) = train_df.agg(exact_mean(F.abs("net_sales"))).first()
        floor = SCALE_FLOOR_SHARE * (mean_abs_sales or 1.0)
        label = asinh(col("net_sales") / _scale(floor))
        codes = {
            key: materialize(category_codes(train_df, key, label)) for key in SERIES
        }
        trees = BoostedTrees.fit(
            _with_category_codes(train_df, codes), _build_features(floor), label, config
        )
        return cls(trees, codes, floor)

    def save(self, model_dir: str) -> None:
        """Write the trees to a new directory, then commit the codes with metadata pointing to it."""
        trees_dir = f"trees-{uuid4().hex}" if self.trees.ensemble else None
        if trees_dir:
            self.trees.ensemble.save(child(model_dir, trees_dir))
        codes_df = labelled_union(
            {k: df.toDF("text", "code") for k, df in self.codes.items()}, "key"
        )
        table = StoredTable(codes_df.sparkSession, child(model_dir, "codes"))
        table.replace(codes_df, notes={"trees": trees_dir, "floor": self.floor})

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DailyDemandModel":
        """Load the model from the most recent completed ``save``."""
        table = StoredTable(spark, child(model_dir, "codes"))
        codes_df, metadata = table.read(), table.notes()
        codes = {
            k: codes_df.filter(col("key") == k).drop("key").toDF(k, f"{k}_code")
            for k in SERIES
        }
        ensemble = metadata["trees"] and GBTRegressionModel.load(
            child(model_dir, metadata["trees"])
        )
        return cls(
            BoostedTrees(_build_features(metadata["floor"]), ensemble),
            codes,
            metadata["floor"],
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column, which is null only if the model had no training rows."""
        predicted = (_scale(self.floor) * sinh("prediction")).alias("predicted")
        return self.trees.predict(_with_category_codes(df, self.codes)).select(
            *df.columns, predicted
        )
