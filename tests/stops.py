"""Fault injection helpers that simulate job failures at commit time and executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from tillcast.sources import filesystem


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_commit(path_end: str, after: bool = False, skip: int = 0) -> Iterator[None]:
    """Raise ``SimulatedJobFailure`` when publishing to a path that ends with ``path_end``.

    The first ``skip`` matching commits succeed. If ``after`` is true, publish before raising.
    """
    original_publish = filesystem.publish
    match_counter = count()

    def publish_with_failure(spark, staging_path: str, path: str) -> None:
        should_fail = path.endswith(path_end) and next(match_counter) >= skip
        if after or not should_fail:
            original_publish(spark, staging_path, path)
        if should_fail:
            raise SimulatedJobFailure(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(filesystem, "publish", publish_with_failure)
        yield


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering all shuffle output once, partway through each job.

    Yields the IDs of the affected jobs.
    """
    spark_env = spark._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    stop_event, affected_job_ids = Event(), set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.01):
            for job in filter(
                None,
                map(
                    tracker.getJobInfo,
                    set(tracker.getActiveJobsIds()) - affected_job_ids,
                ),
            ):
                stage = tracker.getStageInfo(max(job.stageIds))
                if (
                    stage
                    and 0
                    < stage.numCompletedTasks
                    < stage.numTasks - stage.numActiveTasks
                ):
                    affected_job_ids.add(job.jobId)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    injector_thread = Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()
