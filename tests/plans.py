"""Helpers for inspecting physical plans, including those truncated by a checkpoint."""

import io
import re
from contextlib import redirect_stdout
from pathlib import PurePosixPath

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame


def plan_of(df: DataFrame) -> str:
    """Return the output of ``df.explain()`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def record_frames(monkeypatch: pytest.MonkeyPatch, method_name: str) -> list[DataFrame]:
    """Return a list that records each DataFrame ``method_name`` is called on during the test."""
    recorded_dfs = []
    original_method = getattr(ClassicDataFrame, method_name)

    def record_call(df: DataFrame, *args):
        recorded_dfs.append(df)
        return original_method(df, *args)

    monkeypatch.setattr(ClassicDataFrame, method_name, record_call)
    return recorded_dfs


def record_checkpoints(monkeypatch: pytest.MonkeyPatch) -> list[DataFrame]:
    """Return a list that records each DataFrame checkpointed during the test."""
    return record_frames(monkeypatch, "checkpoint")


def record_repartitions(monkeypatch: pytest.MonkeyPatch) -> list[tuple]:
    """Return a list that records the arguments of each ``repartition`` by column name."""
    repartition_calls = []
    original_repartition = ClassicDataFrame.repartition

    def record_call(df: DataFrame, *args):
        if isinstance(args[-1], str):
            repartition_calls.append(args)
        return original_repartition(df, *args)

    monkeypatch.setattr(ClassicDataFrame, "repartition", record_call)
    return repartition_calls


def _get_table_folder(file: str) -> str:
    return next(
        folder.name for folder in PurePosixPath(file).parents if "=" not in folder.name
    )


def record_reads(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that records a table's folder name for each action or write that scans it."""
    scanned_folders = []

    def wrap_method(original_method):
        def record_call(df: DataFrame, *args):
            scanned_folders.extend(set(map(_get_table_folder, df.inputFiles())))
            return original_method(df, *args)

        return record_call

    for name in ("checkpoint", "collect", "count"):
        monkeypatch.setattr(
            ClassicDataFrame, name, wrap_method(getattr(ClassicDataFrame, name))
        )
    monkeypatch.setattr(
        ClassicDataFrame, "write", property(wrap_method(ClassicDataFrame.write.fget))
    )
    return scanned_folders


def find_unscalable_operators(plan: str) -> list[str]:
    """Find Cartesian and nested loop joins, row-wise Python UDFs and single-partition windows."""
    sort_pattern = r"(?:.*(?:Sort|ShuffleQueryStage).*\n)*"
    single_partition_window = rf"Window .*\n{sort_pattern}.*Exchange SinglePartition"
    return re.findall(
        f"CartesianProduct|NestedLoopJoin|BatchEvalPython|{single_partition_window}",
        plan,
    )
