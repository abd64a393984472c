"""Seasonal baseline model: daily level x annual growth x calendar-day seasonal factor.

Each series and measure is fitted independently and the parameters stay in DataFrames, so the same
job scales from a single company total to millions of stores. A series that cannot be fitted gets
null forecasts without failing the job.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    dayofmonth,
    explode,
    lit,
    max_by,
    min_by,
    month,
    when,
)

from tillcast.functions.columns import all_not_null
from tillcast.functions.dates import Period
from tillcast.functions.numbers import (
    exact_mean,
    money_ratio,
    safe_divide,
    round_to_cents,
)
from tillcast.operators.cleaning import filter_years
from tillcast.operators.joins import attach, attach_in_place
from tillcast.operators.sales import hierarchy_totals
from tillcast.operators.timeseries import annual_totals
from tillcast.sources.filesystem import child
from tillcast.sources.stored import StoredTable

# Fixed divisor for the base level, regardless of leap years or missing days.
DAYS_PER_YEAR = 365

# Join strategy that adds a lookup row's columns to every row with matching keys.
JoinFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]

_MODEL_TABLES = ("levels", "profile")


def _calendar_day(date_col: str) -> dict[str, Column]:
    return {"month_no": month(date_col), "day_no": dayofmonth(date_col)}


def growth_years(value_col: str, first_year: int, last_year: int | Column) -> Column:
    """Return the year of an ``annual_totals`` row if it is in range and has a total, else null."""
    year = F.col("sale_year")
    return when(year.between(first_year, last_year) & all_not_null(value_col), year)


def geometric_growth(
    value_col: str, first_year: int, last_year: int | Column
) -> Column:
    """Aggregate ``annual_totals`` into the geometric mean of the ratios of successive totals.

    The product of the ratios reduces to the last total divided by the first. Returns null if the
    range has fewer than two totals or any of them is not positive.
    """
    year = growth_years(value_col, first_year, last_year)
    all_positive = F.min(when(year.isNotNull(), F.col(value_col))) > 0
    total_growth = money_ratio(max_by(value_col, year), min_by(value_col, year))
    return when(all_positive, F.pow(total_growth, safe_divide(lit(1), count(year) - 1)))


def base_level(
    value_col: str, base_year: int | Column, days: int = DAYS_PER_YEAR
) -> Column:
    """Aggregate ``annual_totals`` into the base year's daily level; null if it has no total."""
    return safe_divide(
        F.max(when(F.col("sale_year") == base_year, F.col(value_col))), lit(days)
    )


def fit_levels(
    annual: DataFrame,
    value_cols: Sequence[str],
    first_year: int,
    base_year: int | Column,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series with ``<value>_years``, ``<value>_growth`` and ``<value>_base``."""
    agg_exprs = []
    for col in value_cols:
        agg_exprs += [
            count(growth_years(col, first_year, base_year))
            .cast("int")
            .alias(f"{col}_years"),
            geometric_growth(col, first_year, base_year).alias(f"{col}_growth"),
            base_level(col, base_year).alias(f"{col}_base"),
        ]
    return annual.groupBy(*keys).agg(*agg_exprs)


def normalize_by_year(
    history: DataFrame,
    date_col: str,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``<value>_norm``: the value divided by its series' annual mean, or null if that is 0."""
    # Keeping each series in one partition avoids another shuffle when averaging across years.
    # A window enforces this while reusing any existing partitioning by series.
    window = Window.partitionBy(*(keys or ["_year"])).orderBy("_year")
    year_window = window.rangeBetween(Window.currentRow, Window.currentRow)
    norm_exprs = {
        f"{col}_norm": safe_divide(col, exact_mean(col, year_window))
        for col in value_cols
    }
    return (
        history.withColumn("_year", F.year(date_col))
        .withColumns(norm_exprs)
        .drop("_year")
    )


def _mean_by_calendar_day(
    normalized: DataFrame, date_col: str, value_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    day_cols = _calendar_day(date_col)
    factors = [avg(f"{col}_norm").alias(f"{col}_factor") for col in value_cols]
    return normalized.withColumns(day_cols).groupBy(*keys, *day_cols).agg(*factors)


def seasonal_profile(
    history: DataFrame,
    date_col: str,
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Average normalized values across years into ``<value>_factor`` per series, month and day."""
    return _mean_by_calendar_day(
        normalize_by_year(history, date_col, value_cols, keys),
        date_col,
        value_cols,
        keys,
    )


def join_profile(
    df: DataFrame,
    date_col: str,
    profile: DataFrame,
    keys: Sequence[str] = (),
    join_fn: JoinFn = attach,
) -> DataFrame:
    """Join the seasonal factors for each row's calendar day, defaulting to 1 for unseen days."""
    day_cols = _calendar_day(date_col)
    factor_cols = [col for col in profile.columns if col not in (*keys, *day_cols)]
    return (
        join_fn(df.withColumns(day_cols), profile, [*keys, *day_cols])
        .fillna(1.0, factor_cols)
        .drop(*day_cols)
    )


@dataclass(frozen=True)
class SeasonalBaseline:
    """A fitted baseline model. ``levels`` has one row per series and ``profile`` has up to 366."""

    levels: DataFrame
    profile: DataFrame
    values: Sequence[str]
    base_year: int | Column
    keys: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        history: DataFrame,
        date_col: str,
        value_cols: Sequence[str],
        first_year: int,
        base_year: int,
        keys: Sequence[str] = (),
    ) -> "SeasonalBaseline":
        """Fit growth on ``first_year`` to ``base_year``, and the profile on all of ``history``."""
        annual = annual_totals(history, date_col, value_cols, keys)
        levels = fit_levels(annual, value_cols, first_year, base_year, keys)
        return cls(
            levels,
            seasonal_profile(history, date_col, value_cols, keys),
            value_cols,
            base_year,
            keys,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SeasonalBaseline":
        """Load a model written by ``save``, raising if it is missing or incomplete."""
        levels, profile = (
            StoredTable(spark, child(model_dir, table)) for table in _MODEL_TABLES
        )
        metadata = levels.notes()
        if not metadata or metadata != profile.notes():
            raise FileNotFoundError(f"No complete model in {model_dir}")
        value_cols = metadata["values"]
        base_year = metadata["base_year"]
        keys = metadata["keys"]
        return cls(levels.read(), profile.read(), value_cols, base_year, keys)

    def save(self, model_dir: str) -> None:
        """Save the model as two tables tagged with the same ``fit_id``."""
        metadata = {
            "fit_id": uuid4().hex,
            "values": list(self.values),
            "base_year": self.base_year,
            "keys": list(self.keys),
        }
        for table, df in zip(_MODEL_TABLES, (self.levels, self.profile), strict=True):
            StoredTable(df.sparkSession, child(model_dir, table)).replace(
                df, notes=metadata
            )

    def predict(
        self, df: DataFrame, date_col: str, join_fn: JoinFn = attach
    ) -> DataFrame:
        """Add ``<value>_predicted`` columns. Dates may fall before or after the base year."""
        predicted = self._apply(join_fn(df, self.levels, self.keys), date_col, join_fn)
        return predicted.select(
            *df.columns, *[f"{col}_predicted" for col in self.values]
        )

    def forecast(self, horizon: Period) -> DataFrame:
        """Return predictions for each series and each ``forecast_date`` in the horizon."""
        horizon_df = self.levels.withColumn("forecast_date", horizon.each_day())
        predictions = [F.col(f"{col}_predicted").alias(col) for col in self.values]
        return self._apply(horizon_df, "forecast_date").select(
            *self.keys, "forecast_date", *predictions
        )

    def _apply(
        self, df: DataFrame, date_col: str, join_fn: JoinFn = attach
    ) -> DataFrame:
        years_ahead = F.year(date_col) - self.base_year
        predictions = {}
        for col in self.values:
            level = F.col(f"{col}_base") * F.pow(f"{col}_growth", years_ahead)
            predictions[f"{col}_predicted"] = level * F.col(f"{col}_factor")
        return join_profile(df, date_col, self.profile, self.keys, join_fn).withColumns(
            predictions
        )


def seasonal_forecast(model: SeasonalBaseline, horizon: Period) -> DataFrame:
    """Forecast and round to cents. Measures are independent, so cost may exceed revenue."""
    return model.forecast(horizon).withColumns(
        {col: round_to_cents(col) for col in model.values}
    )


def backcast(
    model: SeasonalBaseline, history: DataFrame, date_col: str, years: Sequence[int]
) -> DataFrame:
    """Return actuals and in-sample predictions for the given years."""
    join_fn = attach_in_place if model.keys else attach
    return model.predict(filter_years(history, date_col, years), date_col, join_fn)


def holdout_predictions(
    history: DataFrame,
    date_col: str,
    value_cols: Sequence[str],
    first_year: int,
    test_years: Sequence[int],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return daily actuals and predictions for each ``test_year``, fitting on earlier years only.

    Annual totals and normalized values do not depend on the cutoff, so they are computed once and
    reused for every later test year.
    """
    test_year = F.col("test_year")
    fold_keys = [*keys, "test_year"]

    def expand_training_folds(df: DataFrame, year: Column) -> DataFrame:
        exploded = df.withColumn("test_year", explode(lit(list(test_years))))
        return exploded.filter(year < test_year)

    annual = expand_training_folds(
        annual_totals(history, date_col, value_cols, keys), F.col("sale_year")
    )
    normalized = expand_training_folds(
        normalize_by_year(history, date_col, value_cols, keys), F.year(date_col)
    )
    model = SeasonalBaseline(
        levels=fit_levels(annual, value_cols, first_year, test_year - 1, fold_keys),
        profile=_mean_by_calendar_day(normalized, date_col, value_cols, fold_keys),
        values=value_cols,
        base_year=test_year - 1,
        keys=fold_keys,
    )
    return backcast(
        model, history.withColumn("test_year", F.year(date_col)), date_col, test_years
    )


def bottom_up_forecast(model: SeasonalBaseline, horizon: Period) -> DataFrame:
    """Forecast the successfully fitted series and roll them up to every level of the hierarchy."""
    leaf_forecasts = model.forecast(horizon).filter(all_not_null(*model.values))
    agg_exprs = [F.sum(col).alias(col) for col in model.values]
    return hierarchy_totals(leaf_forecasts, "forecast_date", model.keys, *agg_exprs)
