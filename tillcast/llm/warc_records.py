"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION_LINE = b"WARC/1.1\r\n"
END_OF_RECORD = b"\r\n\r\n"
# Standard profile URI for a revisit record whose payload is identical to another record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class DamagedArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest in WARC header format: ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def validate_payload(payload: bytes, length: int, digest: str) -> None:
    """Raise ``DamagedArchiveError`` unless the payload has the expected length and digest."""
    if (len(payload), labelled_digest(payload)) != (length, digest):
        raise DamagedArchiveError(
            f"A payload is not the {length} bytes with the digest {digest}"
        )


def record_id(*key_parts: object) -> str:
    """Return a deterministic record id (a UUIDv5 URN) derived from ``key_parts``."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def encode_headers(fields: Mapping[str, object]) -> bytes:
    """Serialize header fields and the terminating blank line, skipping None values."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return lines.encode() + b"\r\n"


def read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to the next blank line."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
    return fields


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize and gzip a record, recomputing the block's length and digest."""
    headers = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    record = b"".join([VERSION_LINE, encode_headers(headers), block, END_OF_RECORD])
    return gzip.compress(record, compresslevel=6, mtime=0)


def decode_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and verified block of each record in an uncompressed stream."""
    while version := stream.readline():
        if version != VERSION_LINE:
            raise DamagedArchiveError(f"expected a WARC record, found {version[:40]!r}")
        fields = read_headers(stream)
        block = stream.read(int(fields["Content-Length"]))
        has_terminator = stream.read(len(END_OF_RECORD)) == END_OF_RECORD
        if not has_terminator or labelled_digest(block) != fields["WARC-Block-Digest"]:
            raise DamagedArchiveError(f"record {fields['WARC-Record-ID']} is damaged")
        yield fields, block
