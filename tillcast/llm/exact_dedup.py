"""Exact deduplication of each new batch against a persistent index of digests.

The index is a Parquet table, bucketed and sorted by digest. Each batch is reduced to one row per
digest and merge-joined with the index, which is read once and never shuffled. A sort-merge
anti-join against the matching entries yields the new digests, which are appended as one sorted
file per bucket. Texts are read once and never shuffled.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillcast.llm.documents import (
    document_key,
    skew_join,
    select_unique_documents,
    text_or_empty,
)
from tillcast.session import shuffle_partitions, temporary_settings
from tillcast.sources import filesystem
from tillcast.sources.scratch import staged

_INDEX_SCHEMA = "digest BINARY, keep_id BIGINT, batch STRING"
# Lets a sort-merge join skip the sort when each bucket is a single sorted file.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 of ``text`` after removing spaces and ASCII codes 9 to 13."""
    return unhex(sha2(regexp_replace(text, r"\s", ""), 256))


def _content_fingerprint(df: DataFrame) -> str:
    """Return a batch name derived only from the documents, independent of row order."""
    hashes = xxhash64("document", "digest").cast("decimal(20,0)")
    return "{}-rows-{}".format(*df.agg(count("*"), F.sum(hashes)).first())


class DigestIndex:
    """An index of all text digests seen so far, with the document and batch that added each.

    The index is stored in ``folder`` and can be reopened by later sessions. ``buckets`` applies
    only at creation and defaults to the session's shuffle partitions. Concurrent writers are not
    supported.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        buckets_path = filesystem.child(folder, "_buckets")
        if not filesystem.exists(spark, buckets_path):
            filesystem.write_text(
                spark, buckets_path, str(buckets or shuffle_partitions(spark))
            )
        self.buckets = int(filesystem.read_text(spark, buckets_path))
        location = filesystem.qualify_path(spark, folder)
        self._spark, self._location = spark, location
        self._table = f"digest_index_{sha256(location.encode()).hexdigest()[:24]}"
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({_INDEX_SCHEMA})"
            f" USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS"
            f" LOCATION '{escaped_location}'"
        )

    def entries(self) -> DataFrame:
        """Return ``digest``, ``keep_id`` and ``batch``, with one row per distinct text."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def _in_buckets(self, digests: DataFrame) -> DataFrame:
        return digests.repartition(self.buckets, "digest").hint("merge")

    def lookup(self, digests: DataFrame) -> DataFrame:
        """Return the index entries matching a DataFrame of distinct ``digest`` values."""
        return self._in_buckets(digests.select("digest")).join(self.entries(), "digest")

    def compacted(self, folder: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new folder with one file per bucket, so lookups can skip the sort.

        Each batch adds a file to every bucket, so compact periodically, increasing ``buckets`` if
        they have grown large. This index is not modified.
        """
        if filesystem.find(self._spark, folder):
            raise FileExistsError(f"{folder} is not empty")
        new_index = DigestIndex(self._spark, folder, buckets or self.buckets)
        # Read the files directly. With a table scan, Spark would skip the shuffle and not compact.
        entries = self._spark.read.schema(_INDEX_SCHEMA).parquet(self._location)
        new_index._in_buckets(entries).write.insertInto(new_index._table)
        return new_index

    def add(self, docs: DataFrame, batch: str | None = None) -> DataFrame:
        """Add a batch to the index and return the deduplication result for each row.

        Texts are duplicates if they differ only in ASCII whitespace, so null, empty and blank
        texts form one group. An already indexed text keeps its existing document. Otherwise the
        row with the most code points is kept, with ties broken by smallest id, nulls last. Among
        identical rows, exactly one is kept.

        A row is kept only in the ``batch`` that first added its text, regardless of its id. Adding
        a batch again under the same name, e.g. after a crash, is idempotent: nothing is appended
        twice and the result is the same. The name defaults to a content fingerprint, so adding
        identical rows again counts as a retry.

        Returns ``document``, ``doc_id``, ``keep_id``, ``group_size`` (the number of rows in the
        batch with this text), ``kept`` and ``text_sha256``.
        """
        digests = staged(
            docs.select(
                document_key(),
                text_digest(text_or_empty()).alias("digest"),
                length(text_or_empty()).alias("length"),
                monotonically_increasing_id().alias("row"),
            )
        )
        doc_id = col("document.doc_id")
        precedence = struct(-col("length"), doc_id.isNull(), "document", "row")
        groups = staged(
            digests.groupBy("digest")
            .agg(count("*").alias("group_size"), F.min(precedence).alias("best"))
            .select("digest", "group_size", "best.document.doc_id", "best.row")
            .toDF("digest", "group_size", "best_id", "best_row")
        )
        batch = _content_fingerprint(digests) if batch is None else batch
        with temporary_settings(self._spark, _SORTED_BUCKET_SCAN_CONF):
            existing = staged(self.lookup(groups))
        incoming = self._in_buckets(groups.select("digest", "best_id", lit(batch)))
        incoming.join(
            self._in_buckets(existing), "digest", "left_anti"
        ).write.insertInto(self._table)

        is_new = col("is_known").isNull()
        resolved = groups.join(
            existing.withColumn("is_known", lit(True)), "digest", "left"
        ).select(
            "digest",
            "group_size",
            when(is_new, col("best_id")).otherwise(col("keep_id")).alias("keep_id"),
            when(is_new | (col("batch") == batch), col("best_row")).alias("kept_row"),
        )
        joined = skew_join(digests, staged(resolved), "digest")
        is_kept = col("row").eqNullSafe(col("kept_row")) & doc_id.eqNullSafe(
            col("keep_id")
        )
        return joined.select(
            "document",
            doc_id,
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
        )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, batch: str | None = None
) -> DataFrame:
    """Add ``docs`` to the index and return the rows kept by ``DigestIndex.add``."""
    return select_unique_documents(docs, index.add(docs, batch).filter("kept"))
