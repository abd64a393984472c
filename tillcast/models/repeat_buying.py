"""The BG/NBD model of customer churn and repeat purchases (Fader, Hardie and Lee, 2005).

Each active customer buys at their own constant rate and may churn permanently after any repeat
purchase. Purchase rates are gamma distributed with shape ``r`` and rate ``alpha``, and churn
probabilities are beta distributed with parameters ``a`` and ``b``. Time is in days.

The likelihood depends on three statistics per customer, so customers are first grouped and counted
by them. Each optimisation step is one Spark job over those counts that collects only a few sums.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, datediff, lit, when

from tillcast.functions.columns import all_not_null
from tillcast.functions.numbers import safe_divide, total
from tillcast.operators.sales import line_totals
from tillcast.sources.scratch import staged
from tillcast.task_code import register_pickle_by_value

register_pickle_by_value(__name__)
log = logging.getLogger(__name__)

HISTORY_COLUMNS = ("frequency", "recency_days", "age_days")

MAX_STEPS = 100
# An optimiser has converged when a step's predicted gain in mean log-likelihood is below this.
TOLERANCE = 1e-7

# Parameter bound and maximum step size. The optimisation runs on log-parameters.
_BOUND, _LONGEST_STEP = 16.0, 2.0
# Step size for approximating the Hessian by finite differences of the gradient.
_FINITE_DIFF_STEP = 1e-4
_TERMS_PER_CHUNK = 32


def daily_purchases(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate ``spend`` per customer and ``order_date``. It is 0 if there are no line items."""
    return (
        orders.filter(all_not_null("customer_id", "order_date"))
        .join(line_totals(items, "order_id"), "order_id", "left")
        .groupBy("customer_id", "order_date")
        .agg(total("net_sales").alias("spend"))
    )


def purchase_histories(
    purchases: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Summarise the history of each customer with ``daily_purchases`` on or before the cutoff.

    ``frequency`` counts repeat purchases. ``recency_days`` and ``age_days`` are the days from the
    first purchase to the last purchase and to the cutoff, respectively. ``actual_purchases`` counts
    purchases in the next ``horizon_days`` and is the only column that uses rows after the cutoff.
    """
    offset = datediff("order_date", lit(cutoff.isoformat()).cast("date"))
    past_offset, past_spend = (
        when(offset <= 0, value) for value in (offset, col("spend"))
    )
    return (
        purchases.groupBy("customer_id")
        .agg(
            (count(past_offset) - 1).alias("frequency"),
            (F.max(past_offset) - F.min(past_offset)).alias("recency_days"),
            (-F.min(past_offset)).alias("age_days"),
            safe_divide(F.sum(past_spend), count(past_offset)).alias("mean_spend"),
            count_if(offset.between(1, horizon_days)).alias("actual_purchases"),
        )
        .filter(col("frequency") >= 0)
    )


@dataclass(frozen=True)
class RepeatBuyingModel:
    """A BG/NBD model with its four parameters. Array arguments correspond to ``HISTORY_COLUMNS``."""

    r: float
    alpha: float
    a: float
    b: float

    def _log_odds_gone(
        self, x: np.ndarray, recency: np.ndarray, age: np.ndarray
    ) -> np.ndarray:
        inactivity = (self.r + x) * np.log1p((age - recency) / (self.alpha + recency))
        return np.where(
            x > 0,
            np.log(self.a / (self.b + np.maximum(x - 1, 0))) + inactivity,
            -np.inf,
        )

    def p_alive(
        self, x: np.ndarray, recency: np.ndarray, age: np.ndarray
    ) -> np.ndarray:
        """Return the probability that a customer is still active: 1 before any repeat purchase."""
        return np.exp(-np.logaddexp(0, self._log_odds_gone(x, recency, age)))

    def log_likelihood(
        self, x: np.ndarray, recency: np.ndarray, age: np.ndarray
    ) -> np.ndarray:
        """Return five rows: the log-likelihoods and their derivatives w.r.t. each log-parameter."""
        (r, alpha, a, b), k = astuple(self), np.arange(x.max(initial=0))

        def sum_over_purchases(terms: np.ndarray) -> np.ndarray:
            return np.append(0, np.cumsum(terms))[x]

        neg_log_alive = np.logaddexp(0, self._log_odds_gone(x, recency, age))
        p_churned = -np.expm1(-neg_log_alive)
        exposure = np.log1p(age / alpha)
        purchase_term = sum_over_purchases(np.log(r + k) - np.log1p(a / (b + k)))
        inactivity = np.log1p((age - recency) / (alpha + recency))
        inv_sum = 1 / (a + b + k)
        rows = [
            purchase_term - r * exposure - x * np.log(alpha + age) + neg_log_alive,
            r * (sum_over_purchases(1 / (r + k)) - exposure + p_churned * inactivity),
            r
            - alpha
            * (r + x)
            * ((1 - p_churned) / (alpha + age) + p_churned / (alpha + recency)),
            p_churned - a * sum_over_purchases(inv_sum),
            b
            * (
                sum_over_purchases(a * inv_sum / (b + k))
                - p_churned / (b + np.maximum(x - 1, 0))
            ),
        ]
        return np.stack(rows)

    def purchases_if_alive(
        self, x: np.ndarray, age: np.ndarray, horizon_days: int
    ) -> np.ndarray:
        """Return an active customer's expected number of purchases over ``horizon_days``.

        The number of purchase opportunities is negative binomial, and each becomes a purchase
        unless the customer has already churned. Unlike the closed form, this series of positive
        terms is valid for any ``a`` and doesn't overflow for frequent buyers.
        """
        shape = self.r + x
        p = horizon_days / (self.alpha + age + horizon_days)
        log_pmf = shape * np.log1p(-p)
        log_survival = np.zeros(len(x))
        purchases = np.zeros(len(x))
        expected = np.zeros(len(x))
        idx = np.arange(len(x))
        k = np.arange(_TERMS_PER_CHUNK)[:, None]
        while len(idx):
            hazard = np.log1p(self.a / (self.b + x[idx] + k))
            log_survival_k = log_survival[idx] - np.cumsum(hazard, axis=0)
            purchases_k = purchases[idx] + np.cumsum(
                np.exp(log_survival_k + hazard), axis=0
            )
            pmf_ratio = (shape[idx] + k) * p[idx] / (k + 1)
            log_pmf_k = log_pmf[idx] + np.cumsum(np.log(pmf_ratio), axis=0)
            terms = np.exp(log_pmf_k) * purchases_k
            expected[idx] += terms.sum(axis=0)
            log_pmf[idx], log_survival[idx], purchases[idx] = (
                log_pmf_k[-1],
                log_survival_k[-1],
                purchases_k[-1],
            )
            idx = idx[terms[-1] > 1e-12 * (1 - pmf_ratio[-1])]
            k = k + _TERMS_PER_CHUNK
        return expected

    def predict(self, histories: DataFrame, horizon_days: int) -> DataFrame:
        """Add the parameters, ``p_alive``, and expected purchases and spend over the horizon."""

        @arrow_udf("p_alive double, expected_purchases double")
        def predict_batch(x: pa.Array, recency: pa.Array, age: pa.Array) -> pa.Array:
            x, recency, age = (column.to_numpy() for column in (x, recency, age))
            p_alive = self.p_alive(x, recency, age)
            predictions = [
                p_alive,
                p_alive * self.purchases_if_alive(x, age, horizon_days),
            ]
            return pa.StructArray.from_arrays(
                predictions, ["p_alive", "expected_purchases"]
            )

        parameters = [lit(value).alias(name) for name, value in asdict(self).items()]
        return (
            histories.withColumn("_outlook", predict_batch(*HISTORY_COLUMNS))
            .select(*histories.columns, *parameters, "_outlook.*")
            .withColumn("expected_spend", col("expected_purchases") * col("mean_spend"))
        )


def _mean_log_likelihoods(
    counts: DataFrame, num_customers: int, points: np.ndarray
) -> np.ndarray:
    """Average ``log_likelihood`` over all customers for each row of log-parameters."""
    models = [RepeatBuyingModel(*np.exp(point)) for point in points]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(models), 5))
        for batch in batches:
            *history, weights = (
                batch[name].to_numpy() for name in (*HISTORY_COLUMNS, "count")
            )
            sums += [model.log_likelihood(*history) @ weights for model in models]
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    sums = (
        counts.mapInArrow(sum_partition, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    return (
        np.array([value for _, value in sorted(sums.collect())]).reshape(-1, 5)
        / num_customers
    )


class _NewtonOptimizer:
    """Newton's method from one starting point, shrinking the step when it fails to improve."""

    def __init__(self, start: RepeatBuyingModel) -> None:
        self.point = self._trial = np.log(astuple(start))
        self.height = -np.inf
        self.is_done = False
        self._reach = _LONGEST_STEP / 4
        self._slope = np.zeros(4)
        self._curvature = np.eye(4)

    def probes(self) -> np.ndarray:
        """Return the next trial point and its four finite-difference perturbations."""
        return self._trial + _FINITE_DIFF_STEP * np.eye(5, 4, k=-1)

    def advance(self, results: np.ndarray) -> None:
        """Choose the next trial point from the log-likelihoods and gradients at the ``probes``."""
        if results[0, 0] > self.height:
            self.point, self.height, self._slope = (
                self._trial,
                results[0, 0],
                results[0, 1:],
            )
            hessian = (results[1:, 1:] - self._slope) / _FINITE_DIFF_STEP
            self._curvature = (hessian + hessian.T) / 2
            self._reach = min(2 * self._reach, _LONGEST_STEP)
        else:
            self._reach /= 4
        eigenvalues, eigenvectors = np.linalg.eigh(self._curvature)
        step_sizes = eigenvectors.T @ self._slope / (np.abs(eigenvalues) + 1e-9)
        step = eigenvectors @ np.clip(step_sizes, -self._reach, self._reach)
        self._trial = np.clip(self.point + step, -_BOUND, _BOUND)
        self.is_done = self._slope @ step < TOLERANCE


def fit_repeat_buying(
    histories: DataFrame, starts: Sequence[RepeatBuyingModel] = ()
) -> RepeatBuyingModel:
    """Fit the model to all ``purchase_histories`` by maximum likelihood.

    The likelihood can have several local maxima, so multiple ``starts`` are optimised together in
    the same Spark jobs. The defaults represent low-churn, high-churn and heterogeneous customers.
    """
    counts = staged(histories.groupBy(*HISTORY_COLUMNS).count())
    sums = [
        total(col("count") * factor)
        for factor in (1, col("frequency"), col("age_days"))
    ]
    num_customers, num_repeats, total_days = counts.agg(*sums).first()
    mean_interval = (total_days + 1) / (num_repeats + 1)
    defaults = [
        (1, mean_interval, 0.3, 10),
        (2, mean_interval / 2, 2, 2),
        (0.3, mean_interval / 10, 0.2, 0.5),
    ]
    optimisers = [
        _NewtonOptimizer(start)
        for start in starts or [RepeatBuyingModel(*p) for p in defaults]
    ]
    for _ in range(MAX_STEPS):
        unconverged = [opt for opt in optimisers if num_customers and not opt.is_done]
        if not unconverged:
            break
        points = np.concatenate([opt.probes() for opt in unconverged])
        results = np.split(
            _mean_log_likelihoods(counts, num_customers, points), len(unconverged)
        )
        for opt, result in zip(unconverged, results, strict=True):
            opt.advance(result)
    else:
        log.warning(
            "The model of repeat buying was still improving after %d steps", MAX_STEPS
        )
    return RepeatBuyingModel(
        *np.exp(max(optimisers, key=lambda opt: opt.height).point).tolist()
    )
