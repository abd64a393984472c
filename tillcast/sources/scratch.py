"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from threading import Lock
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillcast.session import temporary_settings
from tillcast.sources.filesystem import TemporaryFolder, child, find, qualify_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHARED_FOLDER_HINT = f"Set {CHECKPOINT_SETTING} to a folder that all executors share"

_checkpoint_dir_lock = Lock()
# (application ID, folder) pairs that have already passed the shared folder check.
_trusted: set[tuple[str, str]] = set()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _is_one_machine(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def require_shared_folder(
    spark: SparkSession,
    folder: str,
    advice: str = "Choose a folder that all executors share",
) -> None:
    """Raise unless files that executors write to ``folder`` are visible to the driver.

    A ``file:`` path may be a network mount or each node's local disk. On local disks, Spark reports
    every write as successful, but the table silently lacks the rows written on other nodes.
    """
    if _is_one_machine(spark) or not qualify_path(spark, folder).startswith("file:"):
        return
    probe = TemporaryFolder(spark, folder)
    n_tasks = spark.sparkContext.defaultParallelism
    spark.range(0, n_tasks, 1, n_tasks).write.parquet(probe.path, mode="append")
    n_files = len(find(spark, probe.path, "part-*"))
    probe.remove()
    if n_files < n_tasks:
        raise RuntimeError(
            f"Only {n_files} of {n_tasks} tasks' files arrived in {folder}. {advice}"
        )


def _resolve_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    registered = sc.getCheckpointDir()
    if configured:
        if not registered or urlsplit(configured).path.strip("./") not in registered:
            sc.setCheckpointDir(configured)
        return configured
    if not registered:
        if not _is_one_machine(spark):
            raise RuntimeError(_SHARED_FOLDER_HINT)
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder shared by all executors and register it as Spark's checkpoint directory.

    On a cluster it must be configured, and a ``file:`` path is validated before first use. Only
    local mode, where everything runs on one machine, falls back to a temporary folder.
    """
    with _checkpoint_dir_lock:
        folder = _resolve_checkpoint_dir(spark)
        if (cache_key := (spark.sparkContext.applicationId, folder)) not in _trusted:
            require_shared_folder(spark, folder, _SHARED_FOLDER_HINT)
            _trusted.add(cache_key)
        return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return child(get_shared_folder(spark), f"{purpose}-{uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that its rows and partitioning survive executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, release_shuffles: bool = True) -> DataFrame:
    """Materialize ``df`` as Parquet files that survive executor loss.

    Unlike a checkpoint, the files are compact, support column pruning and give Spark size
    statistics. Upstream shuffle files are cleaned up immediately. The staged files are deleted when
    the innermost ``scratch_scope`` exits, or on application exit if there is no scope.

    Shuffle cleanup is a session-wide setting. Pass ``release_shuffles=False`` if another thread is
    training a model, since training rereads shuffle files after the query that wrote them ends.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    if removals := _scope.get():
        removals.callback(folder.remove)
    with temporary_settings(
        spark, {_SHUFFLE_CLEANUP_SETTING: "true"} if release_shuffles else {}
    ):
        df.write.parquet(folder.path, mode="append", compression="zstd")
    return spark.read.schema(df.schema).parquet(folder.path)


@contextmanager
def _staging_scope(removals: ExitStack) -> Iterator[None]:
    token = _scope.set(removals)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all files ``staged`` in a ``with`` block when it exits, even on error.

    A session that runs many jobs should wrap each in a scope. DataFrames staged in the block can't
    be read after it, so write or collect results inside. Files staged by other threads are
    unaffected, unless the block started that work through ``map_concurrently``.
    """
    with ExitStack() as removals, _staging_scope(removals):
        yield


def run_staged_steps(
    df: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply ``steps`` to ``df`` in order, staging each result, and return the last one.

    Once a step's result is staged, its intermediates and the previous result are deleted. Peak
    storage is therefore that of the largest step rather than the sum of all steps.
    """
    with ExitStack() as result_cleanup:
        for step in steps:
            with result_cleanup.pop_all(), scratch_scope():
                result = step(df)
                with _staging_scope(result_cleanup):
                    df = staged(result)
        final_cleanup = result_cleanup.pop_all()
    if removals := _scope.get():
        removals.enter_context(final_cleanup)
    return df
