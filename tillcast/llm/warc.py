"""Write web pages to byte-for-byte reproducible WARC archives and read them back.

Pages are range-partitioned into shards and sorted by id, in the only shuffle that includes
payloads. Range boundaries come from a hash-based sample that is independent of the input
partitioning, so they are the same on any cluster. Rows with the same id may span shards; only
exact duplicates are guaranteed to share one. Each task streams its shard into files that roll over
by compressed size.

Each file is written under a temporary name and renamed on completion. The final name includes a
content digest, which makes task retries idempotent. The manifest is committed last, also by
rename, and readers only see the files it lists.
"""

import hashlib
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain, count, groupby
from math import ceil
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get,
    lit,
    lpad,
    make_valid_utf8,
    pmod,
    sha2,
    split,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.llm import warc_records as records
from tillcast.llm.documents import skew_join
from tillcast.session import shuffle_partitions
from tillcast.sources import filesystem
from tillcast.sources.scratch import require_shared_folder, staged

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, records long, bytes long, sha256 string, first_page_id long, last_page_id long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload binary, payload_bytes long,"
    " payload_digest string, refers_to long, file string"
)

_IDENTITY_COLUMNS = ("page_id", "digest", "url")
_SAMPLES_PER_SHARD = 20
_HEADER_BYTES = 500


@dataclass(frozen=True)
class ArchiveConfig:
    """Sharding, file size and deduplication settings, plus the date written to each record.

    The archive has one shard per ``shard_bytes`` of uncompressed data, clamped to ``min_shards``
    and ``max_shards``. Only a single-page file can exceed ``max_file_bytes``. Identical payloads of
    at least ``min_revisit_bytes`` are deduplicated.
    """

    max_file_bytes: int = 100_000_000
    shard_bytes: int = 512 << 20
    min_shards: int = 48
    max_shards: int = 50_000
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to a PyArrow filesystem and path, for use on executors."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{path}"
    )


def _sort_key() -> Column:
    """Build a short string key that sorts by ``page_id``, nulls first, with a hash tiebreaker."""
    unsigned_hex = lpad(F.hex(col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    return concat(coalesce(unsigned_hex, lit("-")), F.hex(F.hash("digest", "url")))


def _range_boundaries(sizes: DataFrame, config: ArchiveConfig) -> list[str]:
    """Return the starting sort key of each shard after the first, from a size-weighted sample."""
    weight = col("size") + _HEADER_BYTES
    (total_bytes,) = sizes.agg(zeroifnull(F.sum(weight))).first()
    shards = min(
        max(ceil(total_bytes / config.shard_bytes), config.min_shards),
        config.max_shards,
    )
    step = max(total_bytes // (shards * _SAMPLES_PER_SHARD), 1)
    sampled = sizes.where(pmod(xxhash64(_sort_key()), lit(step)) < weight).select(
        _sort_key()
    )
    keys = sorted(sampled.distinct().toArrow()[0].to_pylist())
    return sorted(
        {keys[len(keys) * shard // shards] for shard in range(1, shards) if keys}
    )


def _shard_id(boundaries: list[str]) -> Column:
    """Count the boundaries at or below a page's sort key, using binary search."""
    if not boundaries:
        return lit(0)
    boundary_array = split(lit(",".join(boundaries)), ",")
    strides = lit(
        [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(boundary_array, index + stride - 1) <= _sort_key()
        return when(can_advance, index + stride).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _encode_page(
    page: dict, occurrence: int, original: dict | None, date: str
) -> bytes:
    """Encode a response record, or a headers-only revisit record if ``original`` is given."""
    payload = page["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    header_bytes = b"HTTP/1.1 200 OK\r\n" + records.encode_headers(http_headers)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": records.record_id(
            page["page_id"], page["url"], page["digest"], occurrence
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": records.labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return records.encode_record(fields, header_bytes + payload)
    page_id = original["page_id"]
    url = original["url"]
    revisit_fields = {
        "WARC-Profile": records.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": records.record_id(page_id, url, page["digest"], 0),
        "WARC-Refers-To-Target-URI": _target_uri(url),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": page_id,
    }
    return records.encode_record(fields | revisit_fields, header_bytes)


def _encode_pages(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Encode sorted pages. A marker row (null payload) identifies the original for its group."""
    for _, group in groupby(rows, itemgetter(*_IDENTITY_COLUMNS)):
        original, counter = None, count()
        for row in group:
            if row["payload"] is None:
                original = row["original"]
                continue
            index = next(counter)
            is_original = not index and original == {
                "page_id": row["page_id"],
                "url": row["url"],
            }
            yield row["page_id"], _encode_page(
                row, index, None if is_original else original, date
            )


def _write_shard(
    uri: str, shard: int, rows: Iterable[dict], config: ArchiveConfig
) -> Iterator[dict]:
    """Write a shard's files sequentially, yielding a manifest entry for each."""
    fs, archive_dir = _resolve_filesystem(uri)
    pages = _encode_pages(rows, config.date)
    page_id, record = next(pages)
    for part in count():
        stem = f"{shard:05d}-{part:05d}"
        fields = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": records.record_id(stem, record),
        }
        fields |= {"WARC-Date": config.date, "Content-Type": "application/warc-fields"}
        warcinfo = records.encode_record(fields, b"format: WARC File Format 1.1\r\n")
        entry = {"records": 0, "first_page_id": page_id}
        digest = hashlib.sha256(warcinfo)
        temp_path = f"{archive_dir}/_{stem}-{uuid4().hex}.open"
        with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
            size = file.write(warcinfo)
            while record and (
                not entry["records"] or size + len(record) <= config.max_file_bytes
            ):
                size += file.write(record)
                digest.update(record)
                entry |= {"records": entry["records"] + 1, "last_page_id": page_id}
                page_id, record = next(pages, (None, None))
        filename = f"{stem}-{digest.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{archive_dir}/{filename}")
        yield entry | {"file": filename, "bytes": size, "sha256": digest.hexdigest()}
        if not record:
            return


def _partition_and_sort(pages: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Partition pages by shard and sort them, with a marker row before each duplicated payload.

    The marker identifies the original page. Sorting markers together with the pages avoids the
    second payload shuffle that a join would require.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    content = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        unhex(sha2(payload, 256)).alias("digest"),
        payload.alias("payload"),
    )
    sizes = staged(
        content.withColumn("size", F.length("payload").cast("long")).drop("payload")
    )
    originals = staged(
        sizes.where(col("size") >= config.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where(col("pages") > 1)
    )
    markers = skew_join(sizes, originals, "digest").select(
        *_IDENTITY_COLUMNS, "original"
    )
    boundaries = _range_boundaries(sizes, config)
    return (
        content.unionByName(staged(markers), allowMissingColumns=True)
        .withColumn("shard", _shard_id(boundaries))
        .repartitionById(len(boundaries) + 1, col("shard"))
        .sortWithinPartitions(*_IDENTITY_COLUMNS, col("original").isNull())
    )


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed archive's manifest: one row per file, with schema ``MANIFEST_SCHEMA``."""
    return spark.read.json(
        filesystem.child(path, MANIFEST), MANIFEST_SCHEMA, mode="FAILFAST"
    )


def write_warc(
    pages: DataFrame, path: str, config: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the manifest.

    Among rows with identical payloads, the one with the largest id, then URL, becomes the response
    record. The rest, including its exact duplicates, become revisit records. Null html is written
    as an empty payload, a null or empty URL as ``about:blank``, and null ids sort first. Other
    columns are ignored. Empty input produces an archive with no WARC files.

    A committed archive is never overwritten, but an interrupted write can be retried. ``path`` must
    be accessible through PyArrow from every executor. On a cluster, a ``file:`` path is checked
    first and rejected if it is not on shared storage.
    """
    spark = pages.sparkSession
    manifest_path = filesystem.child(path, MANIFEST)
    if filesystem.exists(spark, manifest_path):
        raise FileExistsError(f"{path} already holds an archive")
    require_shared_folder(spark, path)
    uri = filesystem.qualify_path(spark, path)
    schema = StructType.fromDDL(MANIFEST_SCHEMA)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for shard, shard_rows in groupby(rows, itemgetter("shard")):
            entries = list(_write_shard(uri, shard, shard_rows, config))
            yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(schema))

    temp_path = filesystem.child(path, f"_{MANIFEST}-{uuid4().hex}")
    _partition_and_sort(pages, config).mapInArrow(write_shards, schema).write.json(
        temp_path
    )
    filesystem.publish(spark, temp_path, manifest_path)
    return read_manifest(spark, path)


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    fs, archive_dir = _resolve_filesystem(uri)
    record_count = 0
    with fs.open_input_stream(
        f"{archive_dir}/{entry['file']}", compression="gzip"
    ) as file:
        for fields, block in records.decode_records(io.BufferedReader(file, 1 << 20)):
            if fields["WARC-Type"] == "warcinfo":
                continue
            message = io.BytesIO(block)
            message.readline()
            http_headers = records.read_headers(message)
            page_id, refers_to = fields.get("WARC-Page-ID"), fields.get(
                "WARC-Refers-To-Page-ID"
            )
            payload = message.read() if fields["WARC-Type"] == "response" else None
            length, digest = (
                int(http_headers["Content-Length"]),
                fields["WARC-Payload-Digest"],
            )
            if payload is not None:
                records.validate_payload(payload, length, digest)
            record_count += 1
            yield {
                "page_id": page_id and int(page_id),
                "url": fields["WARC-Target-URI"],
                "record_type": fields["WARC-Type"],
                "payload": payload,
                "payload_bytes": length,
                "payload_digest": digest.removeprefix("sha1:"),
                "refers_to": refers_to and int(refers_to),
                "file": entry["file"],
            }
    if record_count != entry["records"]:
        error_message = (
            f"{entry['file']} has {record_count} of {entry['records']} pages"
        )
        raise records.DamagedArchiveError(error_message)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by ``write_warc`` into a DataFrame with schema ``RECORD_SCHEMA``.

    Revisit records have a null ``payload`` but retain the original's length and digest. Files are
    streamed, and the read fails on any digest, payload length or record count mismatch.
    """
    uri = filesystem.qualify_path(spark, path)
    schema = StructType.fromDDL(RECORD_SCHEMA)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for pages in batched(_read_file(uri, entry), 256):
                yield pa.RecordBatch.from_pylist(pages, to_arrow_schema(schema))

    manifest = read_manifest(spark, path)
    num_partitions = max(1, min(manifest.count(), shuffle_partitions(spark)))
    return manifest.repartition(num_partitions).mapInArrow(read_files, schema)
