"""Survival analysis of the time between a customer's orders.

The mean gap between orders is biased low because it excludes customers who never reorder. Here,
an interval that is still open at the end of the data is treated as right-censored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    exp,
    greatest,
    lag,
    lead,
    lit,
    log,
    product,
    row_number,
    sqrt,
    when,
    zeroifnull,
)

from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import safe_divide
from tillcast.operators.customers import purchase_days
from tillcast.operators.joins import scalar
from tillcast.operators.reshape import stack_rows

OVERALL_SEGMENT = "all"

# Standard normal critical value for a two-sided 95% confidence interval.
_Z_95 = 1.959964
# Relative tolerance for floating-point error when comparing two sums.
_ROUNDING_TOLERANCE = 1e-12


def reorder_durations(orders: DataFrame) -> DataFrame:
    """Return ``wait_days`` and a ``reordered`` flag for each customer and order date.

    A duration ends on the customer's next order date, or is censored at the latest order date
    across all customers. ``is_first`` flags the duration after a customer's first order.
    """
    censor_date = scalar(
        orders.filter(all_not_null("customer_id")), F.max("order_date")
    )
    # Window partitions stay small: even a reseller has at most one row per day.
    window = Window.partitionBy("customer_id").orderBy("order_date")
    next_date = lead("order_date").over(window)
    is_first = row_number().over(window) == 1
    return (
        purchase_days(orders)
        .withColumns({"following": next_date, "is_first": is_first})
        .select(
            "customer_id",
            datediff(coalesce("following", censor_date), "order_date").alias(
                "wait_days"
            ),
            col("following").isNotNull().alias("reordered"),
            "is_first",
        )
    )


def expand_by_segment(
    df: DataFrame, customers: DataFrame, dims: Sequence[str]
) -> DataFrame:
    """Emit each row once for ``all`` and once per ``dimension`` with a known customer segment."""
    segments = {OVERALL_SEGMENT: lit(OVERALL_SEGMENT)} | {dim: col(dim) for dim in dims}
    joined = df.join(customers.select("customer_id", *dims), "customer_id", "left")
    stacked = stack_rows(
        "dimension", {dim: {"segment": value} for dim, value in segments.items()}
    )
    return joined.select(*df.columns, stacked).filter(all_not_null("segment"))


def kaplan_meier(
    df: DataFrame, duration: str, event: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve, with one row per group and distinct duration.

    ``event`` is false for censored observations. Returns ``at_risk`` (observations with at least
    this duration), ``events`` and ``censored`` (those with exactly this duration), ``survival``,
    and its pointwise 95% confidence bounds ``lower`` and ``upper``. The bounds use Greenwood's
    formula on the log-log scale, so they stay within [0, 1], and are null where survival is 0 or 1.
    Rows are aggregated by duration before any window runs, so use whole days or a coarser unit.
    """
    counts = df.groupBy(*keys, duration).agg(
        count_if(event).alias("events"), count_if(~col(event)).alias("censored")
    )
    window = Window.partitionBy(*keys)
    events = col("events")
    at_risk = col("at_risk")
    cumulative_window = window.orderBy(duration)
    survival = col("survival")
    survival_estimate = product(1 - events / at_risk).over(cumulative_window)
    variance = F.sum(safe_divide(events / at_risk, at_risk - events)).over(
        cumulative_window
    )
    ci_half_width = safe_divide(_Z_95 * sqrt("variance"), -log(survival))
    at_risk_count = F.sum(events + col("censored")).over(window.orderBy(desc(duration)))
    return (
        counts.withColumn("at_risk", at_risk_count)
        .withColumns({"survival": survival_estimate, "variance": variance})
        .select(
            *(*keys, duration, "at_risk", "events", "censored", "survival"),
            F.pow(survival, exp(ci_half_width)).alias("lower"),
            F.pow(survival, exp(-ci_half_width)).alias("upper"),
        )
    )


def summarize_curves(
    curves: DataFrame, duration: str, horizon: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each ``kaplan_meier`` curve's counts, median and restricted mean up to ``horizon``.

    The median is the first duration at which survival is 0.5 or less, or null if there is none.
    Its confidence bounds are the durations at which ``lower`` and ``upper`` reach that threshold.
    """

    def median_duration(curve_col: str) -> Column:
        probability = coalesce(curve_col, "survival")
        return F.min(when(probability <= 0.5 + 1e-12, col(duration)))

    previous = lag("survival", default=1.0).over(
        Window.partitionBy(*keys).orderBy(duration)
    )
    area_above_curve = col("drop") * greatest(horizon - col(duration), lit(0))
    return (
        curves.withColumn("drop", previous - col("survival"))
        .groupBy(*keys)
        .agg(
            F.max("at_risk").alias("waits"),
            F.sum("events").alias("events"),
            median_duration("survival").alias("median"),
            median_duration("lower").alias("median_lower"),
            median_duration("upper").alias("median_upper"),
            (horizon - F.sum(area_above_curve)).alias("restricted_mean"),
        )
    )


def log_rank(
    curves: DataFrame, duration: str, group: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Run a one-vs-rest log-rank test per ``group`` on ``kaplan_meier`` curves with the same keys.

    Returns ``waits``, ``events``, the events ``expected`` under the null hypothesis, the
    observed-to-expected ratio ``pace``, and ``z_score``, which is positive if the group's events
    occur sooner. ``differs`` flags significance at the 5% level, with no multiple-testing
    correction. A group that is never at risk together with another at an event time has a null
    score and is not flagged. Observations must be independent.

    The test sums over the durations of all groups, but a group's at-risk count changes only at its
    own. Cumulative sums of the pooled terms therefore avoid expanding each group to all durations.
    """
    window = Window.partitionBy(*keys)
    exits = col("events") + col("censored")
    pooled_counts = {
        "waiting": F.sum(exits).over(window.orderBy(desc(duration))),
        "ending": F.sum("events").over(Window.partitionBy(*keys, duration)),
    }
    n_at_risk = col("waiting")
    n_events = col("ending")
    by_duration = window.orderBy(duration)
    hazard = col("events") / n_at_risk
    variance_term = hazard * zeroifnull(
        safe_divide(n_at_risk - n_events, n_at_risk - 1)
    )
    cumulative_terms = {
        "hazard": F.sum(hazard).over(by_duration),
        "linear": F.sum(variance_term).over(by_duration),
        "square": F.sum(variance_term / n_at_risk).over(by_duration),
    }
    at_risk_squared_decrement = exits * (2.0 * col("at_risk") - exits)
    sums = (
        curves.withColumns(pooled_counts)
        .withColumns(cumulative_terms)
        .groupBy(*keys, group)
        .agg(
            F.max("at_risk").alias("waits"),
            F.sum("events").alias("events"),
            F.sum(exits * col("hazard")).alias("expected"),
            F.sum(exits * col("linear")).alias("linear"),
            F.sum(at_risk_squared_decrement * col("square")).alias("square"),
        )
    )
    variance = col("linear") - col("square")
    stddev = when(variance > _ROUNDING_TOLERANCE * col("linear"), sqrt(variance))
    z_score = (col("events") - col("expected")) / stddev
    return sums.select(
        *(*keys, group, "waits", "events", "expected"),
        safe_divide("events", "expected").alias("pace"),
        z_score.alias("z_score"),
        coalesce(F.abs(z_score) > _Z_95, lit(False)).alias("differs"),
    )
