"""Helpers for keying documents in narrow tables and joining results back to their rows."""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    lit,
    make_valid_utf8,
    min_by,
    nullif,
    pmod,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import DatetimeType, NumericType

from tillcast.skew import HotKeys
from tillcast.sources.scratch import staged


def doc_id_as_long() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(F.col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 bytes replaced, so that Python can decode it."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Build a compact ``document`` join key. A 64-bit text hash disambiguates null or reused ids."""
    # Make the hash nullable to match Parquet reads. A join would otherwise cast it and reshuffle.
    text_hash = nullif(xxhash64("text"), lit(0)).alias("text_hash")
    return struct(doc_id_as_long(), text_hash).alias("document")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even inside an array loop."""
    return transform(array(value), lambda x: func(x))[0]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return the ``document`` key with all columns nested in ``row`` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def first_row(docs: DataFrame) -> Column:
    """Build an aggregate over ``to_keyed_rows`` that selects each document's first row.

    Rows are ordered by every column except ``text``, in schema order with nulls first. Columns
    that are neither numeric nor datetime are compared as strings.
    """
    sortable = [
        f.name
        for f in docs.schema
        if isinstance(f.dataType, NumericType | DatetimeType)
    ]
    columns = {name: F.col("row")[name] for name in docs.columns if name != "text"}
    sort_keys = [
        col if name in sortable else col.cast("string") for name, col in columns.items()
    ]
    return min_by("row", struct(*sort_keys)).alias("row")


def select_unique_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the ``first_row`` per ``document`` in ``doc_keys``, deduplicating before the shuffle."""
    deduplicated = to_keyed_rows(docs).groupBy("document").agg(first_row(docs))
    return deduplicated.join(
        doc_keys.select("document"), "document", "left_semi"
    ).select("row.*")


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    *keys: str,
    how: str = "inner",
    sample_step: int = 1
) -> DataFrame:
    """Join a staged DataFrame to a lookup, salting keys with more rows than an average partition.

    Hot keys are detected by sampling one row in ``sample_step``. All rows are joined.
    """
    # The salt is a hash of the row, so add the partition id to distinguish duplicate rows.
    tagged_df = df.withColumn("_origin", spark_partition_id())
    return (
        HotKeys(df, keys, sample_step)
        .join(tagged_df, lookup, keys, how)
        .drop("_origin")
    )


def join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join a narrow DataFrame to ``findings`` on ``document``."""
    return skew_join(staged(df), staged(findings), "document", how="left")


def split_for_broadcast(df: DataFrame, hash_col: str, max_rows: int) -> list[DataFrame]:
    """Count a staged DataFrame and split it by hash into broadcast chunks of about ``max_rows``."""
    n_chunks = max(1, ceil(df.count() / max_rows))
    return [
        broadcast(df.filter(pmod(hash_col, lit(n_chunks)) == i))
        for i in range(n_chunks)
    ]
