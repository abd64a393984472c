"""Detect hot keys and mitigate data skew in joins and repartitioning.

Adaptive query execution (AQE) splits a skewed partition only if it exceeds a size threshold, the
join reads directly from two shuffles, and the shuffle statistics are accurate enough to detect it.
This module therefore handles every key with more rows than an average partition, regardless of
session settings. There are fewer such keys than partitions, which bounds the amount of data
collected and broadcast.
"""

from collections.abc import Sequence
from functools import cache
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from tillcast.functions.columns import named
from tillcast.session import shuffle_partitions
from tillcast.sources.literals import literal_frame

# Column names that make up a join key.
Key = tuple[str, ...]

SALT = "_salt"

# Inverse of the sampling fraction.
SAMPLE_STEP = 100
# Keys with fewer sampled rows than this are not worth salting.
MIN_SAMPLED_ROWS = 100
# Salt buckets hash to arbitrary partitions, so several must fit in a single partition.
SALT_BUCKETS_PER_PARTITION = 4
# A task can sort or aggregate this many narrow rows in tens of megabytes of memory.
ROWS_PER_TASK = 250_000


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the approximate ``row_count``.

    By default, Spark never exceeds the session's shuffle partition count and coalesces partitions
    by compressed size, which is far below their in-memory size. That only suits small inputs.
    """
    num_partitions = ceil(row_count / ROWS_PER_TASK)
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def _salt_counts(
    sample: DataFrame, keys: Sequence[Key]
) -> dict[Key, list[tuple[int, int]]]:
    """Map each join key to the (hash, salt bucket count) pairs of its hot values."""
    num_partitions = shuffle_partitions(sample.sparkSession)
    row_count = col("count")
    hashes = posexplode(array(*[xxhash64(*key) for key in keys])).alias("key", "hash")
    counts = sample.select(hashes).groupBy("key", "hash").count()
    avg_rows = counts.agg(F.sum(row_count) / (num_partitions * len(keys))).scalar()
    loads = counts.filter(row_count >= MIN_SAMPLED_ROWS).withColumn(
        "load", row_count / avg_rows
    )
    salt_counts = {key: [] for key in keys}
    for row in loads.filter(col("load") > 1).collect():
        salt_counts[keys[row.key]].append(
            (row.hash, ceil(row.load * SALT_BUCKETS_PER_PARTITION))
        )
    return salt_counts


def _can_be_broadcast(lookup: DataFrame) -> bool:
    """Check whether the total size of the lookup's sources is within the broadcast threshold.

    Spark's own estimate is unreliable after a join because it multiplies the sizes of both sides.
    """
    limit = (
        lookup.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    sources = lookup._jdf.queryExecution().analyzed().collectLeaves()
    return (
        sum(int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
        <= limit
    )


class HotKeys:
    """Skew-aware joins of a large table to lookups, sharing one scan of its key ``columns``.

    ``table`` only needs to approximate the key distribution of the joined rows, so a stored table
    can be sampled instead of an expensive DataFrame derived from it. A ``sample_step`` of 1
    disables sampling.
    """

    def __init__(
        self, table: DataFrame, columns: Sequence[str], sample_step: int = SAMPLE_STEP
    ) -> None:
        self.row_count = cache(table.count)
        self._sample = table.select(*columns)
        if sample_step > 1:
            self._sample = self._sample.sample(1 / sample_step, seed=0)
        self._found: dict[Key, list[tuple[int, int]]] = {}

    def _hot_values(self, key: Key) -> list[tuple[int, int]]:
        if key not in self._found:
            single_col_keys = [(column,) for column in self._sample.columns]
            self._found |= _salt_counts(
                self._sample, single_col_keys if len(key) == 1 else [key]
            )
        return self._found[key]

    def has_hot_value(self, key: str) -> bool:
        """Check whether any value of ``key`` has more rows than an average partition."""
        return bool(self._hot_values((key,)))

    def partition_if_even(
        self, df: DataFrame, key: str, row_count: int | None = None
    ) -> DataFrame:
        """Repartition by ``key`` into partitions of bounded size, unless the key is skewed.

        DataFrames repartitioned with the same ``row_count`` are co-partitioned.
        """
        if self.has_hot_value(key):
            return df
        return repartition_by_row_count(df, row_count or self.row_count(), key)

    def balance(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the left side, right side and join keys of an equivalent join without skew.

        A small lookup is broadcast. Otherwise, rows with a hot key are salted and the matching
        lookup rows are replicated to every salt bucket. The salt is a hash of the row, so it is
        deterministic across task retries.
        """
        if _can_be_broadcast(lookup):
            return df, broadcast(lookup), list(keys)
        salt_counts = self._hot_values(tuple(keys))
        if not salt_counts:
            return df, lookup, list(keys)
        hot_df = broadcast(
            literal_frame(df.sparkSession, salt_counts, _hot="long", _salts="int")
        )
        key_hash = xxhash64(
            *[col(k).try_cast(self._sample.schema[k].dataType) for k in keys]
        )
        num_salts = col("_salts")
        hashable_cols = [
            named(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        row_salt = when(
            num_salts > 1, pmod(F.hash(*hashable_cols), num_salts)
        ).otherwise(0)
        lookup_salts = explode(sequence(lit(0), coalesce(num_salts - 1, lit(0))))
        left, right = (
            side.join(hot_df, key_hash == col("_hot"), "left").withColumn(SALT, salt)
            for side, salt in ((df, row_salt), (lookup, lookup_salts))
        )
        return left.drop(*hot_df.columns), right.drop(*hot_df.columns), [*keys, SALT]

    def join(
        self, df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to ``lookup`` (inner, left, semi or anti), salting hot keys as needed."""
        left, right, join_keys = self.balance(df, lookup, keys)
        return left.join(right, join_keys, how).drop(SALT)


def partition_if_even(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key``, unless a scan of that column detects skew."""
    return HotKeys(df, [key]).partition_if_even(df, key)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    *keys: str,
    how: str = "inner",
    hot_keys: HotKeys | None = None,
    sample_step: int = SAMPLE_STEP,
) -> DataFrame:
    """Join via ``HotKeys.join``, sampling ``facts`` unless given a stored table's ``hot_keys``."""
    return (hot_keys or HotKeys(facts, keys, sample_step)).join(
        facts, lookup, keys, how
    )
