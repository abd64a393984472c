"""Test WARC round trips, raw file contents and recovery from job failures on synthetic pages."""

import base64
import gzip
import hashlib
import re

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_rows_equal, query_duckdb
from tests.llm.corpus import documents, generate_text
from tests.stops import SimulatedJobFailure
from tillcast.llm.queries import warc_round_trip
from tillcast.llm.warc import ArchiveConfig, read_manifest, read_warc, write_warc
from tillcast.llm.warc_records import (
    DamagedArchiveError,
    validate_payload,
    labelled_digest,
)
from tillcast.sources import filesystem, scratch

SCHEMA = "page_id long, url string, html string"
LAYOUT = ArchiveConfig(max_file_bytes=20_000, min_shards=4)
PAGES = [
    *[
        (n, f"http://example.com/{n}", generate_text(80, n if n % 3 else "copy"))
        for n in range(360)
    ],
    (400, None, None),
    (401, "", ""),
    (402, "http://example.com/é a\r\nWARC-Type: forged", "WARC/1.1\r\n\r\n\x00😀"),
    (403, "http://example.com/twice", "a repeated row"),
    (403, "http://example.com/twice", "a repeated row"),
    (None, "http://example.com/no-id", "no id"),
    (-(2**63), "http://example.com/long", generate_text(100_000, "long")),
]


def expected_records():
    responses = {
        html or "": (index, page_id) for index, (page_id, _, html) in enumerate(PAGES)
    }
    for index, (page_id, _, html) in enumerate(PAGES):
        payload, (response_index, response_id) = (html or "").encode(), responses[
            html or ""
        ]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response = ("response", html or "", None)
        revisit = ("revisit", None, response_id)
        record_fields = response if index == response_index else revisit
        yield page_id, len(payload), digest, *record_fields


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archive"
    write_warc(documents(spark, PAGES, SCHEMA), archive_dir, LAYOUT)
    return archive_dir


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, archive):
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "string(payload)",
    )
    assert_rows_equal(
        read_warc(spark, archive).selectExpr(*columns, "refers_to"), expected_records()
    )


def test_files_are_sorted_size_limited_and_listed_in_manifest(spark, archive):
    files = read_warc_files(archive)
    manifest = sorted(read_manifest(spark, archive).collect())
    assert [(e.file, e.bytes, e.sha256) for e in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert len(files) > len({name[:5] for name in files}) > 1
    assert all(
        entry.bytes <= LAYOUT.max_file_bytes or entry.records == 1 for entry in manifest
    )
    assert not list(archive.glob("_*"))

    text = gzip.decompress(b"".join(files.values())).decode()
    page_ids = list(map(int, re.findall(r"\nWARC-Page-ID: (\S+)", text)))
    assert page_ids == sorted(page_id for page_id, *_ in PAGES if page_id is not None)
    records = re.findall(r"\nWARC-Type: (\w+)\r\nWARC-Record-ID: (\S+)", text)
    assert len({record_id for _, record_id in records}) == len(PAGES) + len(files)
    assert text.count("\nWARC-Type") == len(records)
    referenced_ids = set(re.findall(r"\nWARC-Refers-To: (\S+)", text))
    assert len(referenced_ids) == 3 and all(
        ("response", record_id) in records for record_id in referenced_ids
    )


def test_failed_write_publishes_no_manifest_and_rerun_is_byte_identical(
    spark, archive, tmp_path, configure
):
    def fail_publish(*_):
        raise SimulatedJobFailure

    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    pages_df = documents(spark, PAGES[::-1], SCHEMA).repartition(7)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(filesystem, "publish", fail_publish)
        write_warc(pages_df, tmp_path, LAYOUT)
    assert read_warc_files(tmp_path) and not (tmp_path / "manifest").exists()
    write_warc(pages_df, tmp_path, LAYOUT)
    assert read_warc_files(tmp_path) == read_warc_files(archive)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, tmp_path, LAYOUT)


def test_cluster_write_requires_shared_storage(spark, monkeypatch, tmp_path):
    pages_df = documents(spark, PAGES[:3], SCHEMA)
    archive_dir = tmp_path / "archive"
    write_parquet = DataFrameWriter.parquet
    local_dir = str(tmp_path / "own-disk")
    monkeypatch.setattr(scratch, "_is_one_machine", lambda spark: False)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="Only 0 .*/archive"
    ):
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda writer, path, mode: write_parquet(writer, local_dir, mode),
        )
        write_warc(pages_df, archive_dir, LAYOUT)
    assert not list(archive_dir.iterdir())
    write_warc(pages_df, archive_dir, LAYOUT)
    assert read_warc(spark, archive_dir).count() == 3


def test_small_payloads_can_skip_deduplication_and_corruption_is_detected(
    spark, tmp_path
):
    pages_df = documents(
        spark, [(n, None, ("tiny", "larger")[n % 2]) for n in range(4)], SCHEMA
    )
    write_warc(pages_df, tmp_path, ArchiveConfig(min_shards=1, min_revisit_bytes=6))
    references_df = read_warc(spark, tmp_path).select("page_id", "refers_to")
    assert_rows_equal(references_df, enumerate([None, 3, None, None]))

    # Simulate corruption by altering payloads or truncating the file.
    (file,) = tmp_path.glob("*.warc.gz")
    original = gzip.decompress(file.read_bytes())
    altered = original.replace(b"tiny", b"tidy")
    truncated = original.rpartition(b"WARC/")[0]
    corruption_cases = {"is damaged": altered, "3 of 4": truncated}
    for error_pattern, corrupted in corruption_cases.items():
        file.write_bytes(gzip.compress(corrupted))
        with pytest.raises(PythonException, match=error_pattern):
            read_warc(spark, tmp_path).collect()


@pytest.mark.parametrize("page_id", ["bigint(null)", "7"])
def test_pages_with_same_id_are_distributed_across_shards(spark, tmp_path, page_id):
    columns = (
        f"{page_id} AS page_id",
        "concat('urn:page:', id) AS url",
        "string(id % 2) AS html",
    )
    manifest_df = write_warc(
        spark.range(2000).selectExpr(*columns), tmp_path, ArchiveConfig(min_shards=10)
    )
    record_counts = [entry.records for entry in manifest_df.collect()]
    assert sum(record_counts) == 2000 and max(record_counts) < 400
    type_counts_df = read_warc(spark, tmp_path).groupBy("record_type").count()
    assert dict(type_counts_df.collect()) == {"response": 2, "revisit": 1998}


def test_report_matches_reference_on_realistic_pages(spark, corpus_dir):
    pages_sql = """SELECT page_id, encode(coalesce(html, '')) AS payload,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id) FROM pages"""
    expected = []
    for page_id, payload, response_id in query_duckdb(corpus_dir, pages_sql):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "response" if response_id is None else "revisit"
        expected.append((page_id, len(payload), digest, record_type, response_id))
    assert_rows_equal(warc_round_trip(spark, corpus_dir).drop("file"), expected)


@pytest.mark.parametrize(("length", "digested"), [(5, b"page"), (4, b"other")])
def test_rejects_payload_length_or_digest_mismatch(length, digested):
    with pytest.raises(DamagedArchiveError):
        validate_payload(b"page", length, labelled_digest(digested))
