"""Tests comparing window operators and exact quartiles to brute force on multi-partition groups."""

from decimal import Decimal
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests.comparison import assert_rows_equal
from tests.plans import record_checkpoints
from tillcast.operators import distributions, ordering, quantiles, ranking

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def rows():
    """Return (group, id, score, weight) rows skewed toward one group and one score within it."""
    rng = Random(3)
    groups = ("hot",) * 6 + (None, None, "a", "z")
    return [
        (
            rng.choice(groups),
            i,
            rng.choice((5, 5, 5, None, i % 40)),
            rng.randrange(1, 9),
        )
        for i in range(600)
    ] + [("alone", 600, 1, 1)]


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame(rows, "g string, id int, score int, weight long")


def get_partition_rows(rows, row, keys):
    return [other for other in rows if not keys or other[0] == row[0]]


@pytest.mark.parametrize("keys", [["g"], []])
def test_running_total(table, rows, keys):
    def build_expected_row(row):
        group = get_partition_rows(rows, row, keys)
        return *row, sum(o[3] for o in group if o[1] < row[1]), sum(o[3] for o in group)

    assert_rows_equal(
        ranking.running_total(table, "weight", ["id"], keys),
        map(build_expected_row, rows),
    )


def test_add_previous_row_crosses_partition_boundaries(table, rows):
    def build_expected_row(row):
        preceding_ids = [
            other[1]
            for other in get_partition_rows(rows, row, ["g"])
            if other[1] < row[1]
        ]
        return row[1], len(preceding_ids) + 1, max(preceding_ids, default=None)

    lagged_df = ranking.add_previous_row(table, ["id"], ["g"]).select(
        "id", "place", "previous.id"
    )
    assert_rows_equal(lagged_df, map(build_expected_row, rows))


@pytest.mark.parametrize("keys", [["g"], []])
def test_ties_share_a_rank_across_partitions(table, rows, keys):
    def rank(row, index):
        values = [
            other[index]
            for other in get_partition_rows(rows, row, keys)
            if other[index] is not None
        ]
        return (
            None
            if row[index] is None
            else 1 + sum(value > row[index] for value in values)
        )

    ranked_df = ranking.rank_rows(
        table, {"by_score": "score", "by_weight": "weight"}, "id", keys
    )
    assert_rows_equal(ranked_df, [(*row, rank(row, 2), rank(row, 3)) for row in rows])


def test_single_group_with_tied_scores_is_partitioned_evenly(spark, monkeypatch):
    checkpoints = record_checkpoints(monkeypatch)
    tied_df = spark.range(8000).withColumns({"g": lit("hot"), "score": col("id") * 0})
    assert_rows_equal(
        ranking.rank_rows(tied_df, {"r": "score"}, "id", ["g"]).select("r").distinct(),
        [(1,)],
    )
    sizes = [size for _, size in checkpoints[0].groupBy("_slice").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1500


def test_hot_key_is_distributed_evenly_across_tasks(spark):
    lagged_df = ranking.add_previous_row(
        spark.range(8000).withColumn("g", lit("hot")), ["id"], ["g"]
    )
    partition_sizes = (
        lagged_df.groupBy(spark_partition_id()).agg(count("previous")).collect()
    )
    assert len(partition_sizes) == 8 and max(rows for _, rows in partition_sizes) < 1500


@pytest.mark.parametrize("keys", [["g"], []])
def test_quartiles_match_numpy(table, rows, keys):
    scores_by_group = {}
    for g, _, score, _ in rows:
        if score is not None:
            scores_by_group.setdefault((g,) if keys else (), []).append(score)
    expected = [
        (*key, len(scores), *map(float, np.quantile(scores, [0.25, 0.5, 0.75])))
        for key, scores in scores_by_group.items()
    ]
    scores_df = table.withColumn("score", col("score").cast("double"))
    assert_rows_equal(quantiles.quartiles(scores_df, "score", keys), expected)


def test_iqr_bounds_outliers_and_box_stats_on_known_sample(spark):
    sample = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    quartiles = [Decimal(text) for text in ("1.75", "2.5", "4.75")]
    bounds = [Decimal("-2.75"), Decimal("9.25")]
    assert_rows_equal(quantiles.iqr_bounds(sample, "x"), [(4, *quartiles, *bounds)])
    assert_rows_equal(quantiles.iqr_outliers(sample, "x"), [(10, *bounds)])
    assert_rows_equal(quantiles.iqr_outliers(sample, "x", k=1.75), [])
    assert_rows_equal(quantiles.box_stats(sample, "x"), [(4, *quartiles, 1, 3, 1)])


def test_histogram_includes_max_in_last_bin_and_uses_one_bin_for_constants(spark):
    values = [("spread", float(x)) for x in range(5)] + [("constant", 7.0)] * 2
    df = spark.createDataFrame(values, "g string, x double")
    expected = [
        ("spread", 1, 0.0, 2.0, 2),
        ("spread", 2, 2.0, 4.0, 3),
        ("constant", 1, 7.0, 7.0, 2),
    ]
    assert_rows_equal(distributions.histogram(df, "x", 2, ["g"]), expected)
    curves = distributions.density_curve(df, "x", keys=["g"])
    assert_rows_equal(curves.groupBy("g").count(), [("spread", 200)])


def test_sort_rows_top_k_and_preview(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 9), (4, 5)], "id int, x int")
    assert [row.x for row in ordering.sort_rows(df, ["x"]).collect()] == [5, 5, 9, None]
    assert [row.x for row in ordering.sort_rows(df, ["x"], True).collect()] == [
        9,
        5,
        5,
        None,
    ]
    assert_rows_equal(ordering.top_k(df, "x", 2, "id"), [(3, 9, 1), (1, 5, 2)])
    assert_rows_equal(ordering.preview(df, 1, ["id"], last=True), [(4, 5, 1)])
