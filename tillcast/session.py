"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark averages shuffle block sizes above 2000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def single_machine_settings(cores: int, memory: str = "8g") -> dict[str, str]:
    """Return extra settings for megabyte-scale local runs, where fixed overhead dominates."""
    return {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": (
            f"-Xms{memory} -XX:+UseParallelGC"
            " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        ),
        "spark.sql.shuffle.partitions": str(cores),
        # Allow the row groups of a small file to be read in parallel.
        "spark.sql.files.openCostInBytes": "256k",
        # Compile generated code once and reuse it from the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("tillcast").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block.

    Only settings changed by this block are restored, so overlapping blocks don't leak overrides.
    """
    original = {name: spark.conf.get(name, None) for name in settings}
    changed = [name for name in settings if settings[name] != original[name]]
    try:
        for name in changed:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in changed:
            if original[name] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original[name])
