"""Estimate the sales lift of single-category campaigns, using other categories as controls.

A simple pre/post comparison is confounded by seasonality and store-wide events. Since these also
affect other categories, lift is measured as the change in the ratio of the treated category to the
categories that no campaign targets. Confidence intervals come from a block bootstrap over whole
weeks, which preserves weekly seasonality and autocorrelation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    struct,
    when,
    year,
)

from tillcast.business import ALL_CATEGORIES
from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import total
from tillcast.operators.joins import join_intervals
from tillcast.operators.reshape import stack_rows
from tillcast.sources.scratch import materialize
from tillcast.task_code import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class BootstrapConfig:
    """Circular block bootstrap settings. ``level`` is the confidence level of the interval."""

    block_days: int = 7
    replicates: int = 20_000
    level: float = 0.95
    seed: int = 0

    def totals(
        self,
        day_offsets: np.ndarray,
        amounts: np.ndarray,
        length: int,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample a period of ``length`` days and return the column sums of each replicate.

        ``amounts`` has one row per zero-based offset in ``day_offsets``; all other days are zero.
        All-zero blocks are accounted for by a binomial draw instead of being sampled individually,
        so long gaps add no cost.
        """
        sums = np.zeros((self.replicates, amounts.shape[1]))
        full_blocks, remainder = divmod(length, self.block_days)
        for block_size, num_blocks in ((self.block_days, full_blocks), (remainder, 1)):
            covering_starts = (day_offsets[:, None] - np.arange(block_size)) % length
            starts, block_indices = np.unique(
                covering_starts.ravel(), return_inverse=True
            )
            block_sums = np.zeros((len(starts), amounts.shape[1]))
            np.add.at(block_sums, block_indices, amounts.repeat(block_size, axis=0))
            draw_counts = rng.binomial(
                num_blocks, len(starts) / length, self.replicates
            )
            for draw in range(draw_counts.max()):
                active = np.flatnonzero(draw_counts > draw)
                sums[active] += block_sums[rng.integers(len(starts), size=len(active))]
        return sums

    def interval(self, values: np.ndarray) -> dict[str, float | None]:
        """Return uninterpolated ``lower`` and ``upper`` percentiles; both None for empty input."""
        quantiles = {"lower": (1 - self.level) / 2, "upper": (1 + self.level) / 2}
        return {
            bound: (
                np.quantile(values, q, method="inverted_cdf") if len(values) else None
            )
            for bound, q in quantiles.items()
        }


def _compute_lifts(baseline: np.ndarray, campaign: np.ndarray) -> np.ndarray:
    """Compute lift per row of (treated, control) totals, keeping rows with all four positive."""
    is_valid = (baseline > 0).all(axis=1) & (campaign > 0).all(axis=1)
    return np.divide(*campaign[is_valid].T) / np.divide(*baseline[is_valid].T)


def _estimate_lift(
    pdf: pd.DataFrame, baseline_days: int, bootstrap: BootstrapConfig
) -> pd.DataFrame:
    """Estimate lift for one campaign and measure. Baseline days have negative ``day`` offsets."""
    promo_id, measure, length = pdf[["promo_id", "measure", "length"]].iloc[0]
    sales = pdf.dropna(subset="day").sort_values("day")
    offsets = sales["day"].to_numpy(int)
    amounts = sales[["own", "controls"]].to_numpy(float)
    periods = [
        (offsets[offsets < 0] + baseline_days, amounts[offsets < 0], baseline_days),
        (offsets[offsets >= 0], amounts[offsets >= 0], length),
    ]
    estimates = dict.fromkeys(["lift", "lower", "upper"])
    observed = _compute_lifts(
        *(rows.sum(axis=0, keepdims=True) for _, rows, _ in periods)
    )
    if len(observed):
        rng = np.random.default_rng([bootstrap.seed, crc32(promo_id.encode())])
        lifts = _compute_lifts(*(bootstrap.totals(*period, rng) for period in periods))
        estimates = {"lift": observed[0], **bootstrap.interval(lifts)}
    return pd.DataFrame([{"promo_id": promo_id, "measure": measure, **estimates}])


def _with_targeted_categories(campaigns: DataFrame) -> DataFrame:
    """Add ``targeted``: categories with a campaign overlapping ``first_day`` to ``end_date``."""

    def explode_years(start_col: str) -> Column:
        return explode(sequence(year(start_col), year("end_date"))).alias("year")

    period = struct("applicable_category", "start_date", "end_date").alias("other")
    campaign_years = campaigns.select(period, explode_years("start_date"))
    other = col("other")
    overlaps = (other.start_date <= col("end_date")) & (
        other.end_date >= col("first_day")
    )
    return (
        campaigns.select("*", explode_years("first_day"))
        .join(campaign_years.distinct(), "year")
        .where(overlaps)
        .groupBy(*campaigns.columns)
        .agg(collect_set("other.applicable_category").alias("targeted"))
    )


def controlled_lift(
    sales: DataFrame,
    date_col: str,
    measures: Sequence[str],
    campaigns: DataFrame,
    baseline_days: int = 28,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Estimate ``lift`` and its ``lower`` and ``upper`` bounds per ``promo_id`` and ``measure``.

    ``sales`` must have one row per date and ``category``, with measures of at most two decimal
    places. ``campaigns`` must already be cleaned; only those with a ``promo_id``, a valid date
    range and a single category are evaluated. Each is compared with its preceding
    ``baseline_days``, and a lift of 1 means no effect. Estimates are null unless the category and
    its controls have positive totals in both periods. Intervals are deterministic.
    """
    is_single_category = col("applicable_category") != ALL_CATEGORIES
    eligible = campaigns.where(all_not_null("promo_id") & is_single_category).where(
        "start_date <= end_date"
    )
    eligible = eligible.select(
        *("promo_id", "applicable_category", "start_date", "end_date"),
        date_sub("start_date", baseline_days).alias("first_day"),
    )
    eligible = materialize(_with_targeted_categories(eligible))
    category = col("category")

    def sum_hundredths(measure: str, condition: Column) -> Column:
        # Whole numbers sum exactly, so floating-point error cannot make a zero total look positive.
        return (total(when(condition, col(measure))) * 100).cast("double")

    filters = {
        "own": category == col("applicable_category"),
        "controls": ~array_contains("targeted", category),
    }
    amounts = {
        m: {group: sum_hundredths(m, cond) for group, cond in filters.items()}
        for m in measures
    }
    daily_totals = (
        join_intervals(sales, date_col, eligible, "first_day", "end_date")
        .groupBy("promo_id", datediff(date_col, "start_date").alias("day"))
        .agg(stack_rows("measure", amounts))
    )
    promo_measures = eligible.select(
        "promo_id",
        explode(lit(list(measures))).alias("measure"),
        (datediff("end_date", "start_date") + 1).alias("length"),
    )

    def estimate(pdf: pd.DataFrame) -> pd.DataFrame:
        return _estimate_lift(pdf, baseline_days, bootstrap)

    schema = "promo_id string, measure string, lift double, lower double, upper double"
    keys = ["promo_id", "measure"]
    return (
        promo_measures.join(daily_totals, keys, "left")
        .groupBy(*keys)
        .applyInPandas(estimate, schema)
    )
