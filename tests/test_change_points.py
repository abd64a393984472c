"""Test change point detection against exhaustive search and on synthetic level shifts."""

import math
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import awkward_tables
from tests.awkward_tables import money
from tests.comparison import assert_rows_equal, query_duckdb
from tillcast.models.change_points import find_change_points
from tillcast.plans.ledger import margin_change_points


def brute_force_change_points(values, penalty):
    def compute_cost(change_points):
        segments = [
            values[start:end]
            for start, end in pairwise([0, *change_points, len(values)])
        ]
        sse = sum(
            sum(v * v for v in s) - Fraction(sum(s) ** 2, len(s)) for s in segments
        )
        return sse + penalty * len(change_points)

    candidates = range(1, len(values))
    return list(
        min(
            (c for n in range(len(values)) for c in combinations(candidates, n)),
            key=compute_cost,
        )
    )


def unpruned_change_points(values):
    """Find change points by O(n^2) forward dynamic programming without pruning. Assumes no ties."""
    if not np.ptp(values):
        return []
    penalty = math.log(len(values)) * np.mean(np.diff(values) ** 2)
    costs = np.full(len(values) + 1, -penalty)
    segment_starts = [[]]
    for end in range(1, len(values) + 1):
        reversed_deltas = values[:end][::-1] - values[end - 1]
        sse = np.cumsum(reversed_deltas**2) - np.cumsum(
            reversed_deltas
        ) ** 2 / np.arange(1, end + 1)
        candidate_costs = costs[:end] + penalty + sse[::-1]
        costs[end], start = candidate_costs.min(), int(candidate_costs.argmin())
        segment_starts.append([*segment_starts[start], start])
    return segment_starts[-1][1:]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=8), st.integers(0, 12))
def test_change_points_match_brute_force_including_ties(values, penalty_sixths):
    actual = find_change_points(np.array(values, float), penalty_sixths / 6)
    assert actual == brute_force_change_points(values, Fraction(penalty_sixths, 6))


def test_detects_injected_shift_dates_and_none_for_constant_margin(spark, tmp_path):
    start_date, noise = date(2021, 1, 1), [0, 1, -1]
    costs = [60] * 99 + [70] * 150 + [55] * 51
    shifting_margin_rows = [
        (1, n, 100, cost + noise[n % 3]) for n, cost in enumerate(costs)
    ]
    constant_margin_rows = [(2, n, 3 * n, n) for n in range(50)]
    rows = [
        *shifting_margin_rows,
        *constant_margin_rows,
        (3, 0, 10, 4),
        (3, 1, 10, None),
        (4, 0, -5, 1),
    ]
    ledger = [
        (store, start_date + timedelta(n), *map(money, amounts))
        for store, n, *amounts in rows
    ]
    data_dir = awkward_tables.write(tmp_path, {"daily_ledger": ledger})
    expected = [
        (1, 1, 0, 98, 99, 100.0, 0.4, None),
        (1, 2, 99, 248, 150, 100.0, 0.3, -0.1),
        (1, 3, 249, 299, 51, 100.0, 0.45, 0.15),
        (2, 1, 1, 49, 49, 75.0, 2 / 3, None),
        (3, 1, 0, 0, 1, 10.0, 0.6, None),
    ]
    expected_with_dates = [
        (*row[:2], *(start_date + timedelta(n) for n in row[2:4]), *row[4:])
        for row in expected
    ]
    assert_rows_equal(margin_change_points(spark, data_dir), expected_with_dates)


def test_segments_match_unpruned_search_for_every_store(spark, data_dir):
    margins_sql = """SELECT store_id, list(sale_date ORDER BY sale_date),
            list((100 * (revenue - cogs::DECIMAL(30, 2))) / (100 * revenue::DECIMAL(30, 2))
                ORDER BY sale_date)
        FROM (SELECT DISTINCT * FROM daily_ledger)
        WHERE revenue > 0 AND cogs IS NOT NULL GROUP BY ALL"""
    expected = [
        (store, days[start], days[end - 1], float(np.mean(margins[start:end])))
        for store, days, margins in query_duckdb(data_dir, margins_sql)
        for start, end in pairwise(
            [0, *unpruned_change_points(np.array(margins)), len(days)]
        )
    ]
    segments_df = margin_change_points(spark, data_dir)
    assert_rows_equal(
        segments_df.select("store_id", "start_date", "end_date", "mean_margin"),
        expected,
    )
