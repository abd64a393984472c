"""Test cleanup of intermediate files and validation of the shared scratch directory."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tests.stops import SimulatedJobFailure
from tillcast.concurrency import map_concurrently
from tillcast.sources import scratch
from tillcast.sources.scratch import scratch_scope, staged, run_staged_steps


@pytest.fixture
def held(spark):
    """Return a function that counts the tables staged during the test that still exist."""
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(root.glob("stage-*"))
    return lambda: len(set(root.glob("stage-*")) - existing_paths)


def test_scope_removes_only_its_own_files(spark, held):
    unscoped_df = staged(spark.range(5))
    with scratch_scope():
        outer_df = staged(unscoped_df.filter("id > 0"))
        with scratch_scope():
            assert staged(outer_df.filter("id > 1")).count() == 3 and held() == 3
        assert outer_df.count() == 4 and held() == 2
    assert unscoped_df.count() == 5 and held() == 1


def test_scope_cleans_up_on_failure(spark, held):
    with pytest.raises(SimulatedJobFailure), scratch_scope():
        staged(spark.range(5))
        raise SimulatedJobFailure
    assert held() == 0


def test_scope_propagates_to_its_workers_but_not_unrelated_threads(spark, held):
    with scratch_scope(), ThreadPoolExecutor(1) as unrelated_pool:
        map_concurrently(
            spark, lambda num_rows: staged(spark.range(num_rows)), [1, 2, 3]
        )
        unrelated_df = unrelated_pool.submit(staged, spark.range(7)).result()
        assert held() == 4
    assert unrelated_df.count() == 7 and held() == 1


def test_staged_steps_retain_only_the_latest_result(spark, held):
    staged_counts = []

    def double_ids(df):
        staged_counts.append(held())
        return staged(staged(df).select((col("id") * 2).alias("id")))

    input_df = staged(spark.range(3))
    with scratch_scope():
        result = run_staged_steps(input_df, [double_ids] * 4)
        assert sorted(row.id for row in result.collect()) == [0, 16, 32]
        assert [*staged_counts, held()] == [1, 2, 2, 2, 2]
    assert input_df.count() == 3 and held() == 1
    assert run_staged_steps(input_df, [double_ids]).count() == 3 and held() == 2
    assert run_staged_steps(input_df, []) is input_df


def test_staged_steps_clean_up_on_failure(spark, held):
    def stage_and_fail(df):
        staged(df)
        raise SimulatedJobFailure

    with pytest.raises(SimulatedJobFailure):
        run_staged_steps(spark.range(3), [staged, stage_and_fail])
    assert held() == 0


@pytest.fixture
def as_cluster(monkeypatch):
    monkeypatch.setattr(scratch, "_is_one_machine", lambda spark: False)
    monkeypatch.setattr(scratch, "_trusted", set())


def test_cluster_accepts_shared_mount(spark, as_cluster, held):
    assert staged(spark.range(4)).count() == 4 and held() == 1


def test_cluster_rejects_node_local_storage(spark, as_cluster, monkeypatch, tmp_path):
    write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path, mode: write(writer, str(tmp_path), mode),
    )
    with pytest.raises(RuntimeError, match="Only 0 of .* spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)
