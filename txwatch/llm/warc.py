"""Read and write web archives (WARC 1.1, ISO 28500) with segmented and chunked responses.

I/O uses Spark's built-in text source and sink, so archives can be stored on any file system that
Spark supports, task retries leave no duplicates, and files of any size are read as streams.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    sha1,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from txwatch.llm.frames import (
    BLOCK_BYTES,
    split_into_blocks,
    salted_lookup_join,
    deduplicate_by_id,
    settle,
)
from txwatch.storage.files import HadoopFileSystem

_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Last byte of a gzip member under 16 MiB uncompressed: the most significant byte of its size field.
_MEMBER_END = b"\0"

_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_IS_CHUNKED = re.compile(rb"(?im)^transfer-encoding:.*\bchunked\s*$")
_CHUNK_HEADER = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")

_SEGMENT_SCHEMA = pa.schema({"origin_id": pa.string(), "segment": pa.binary()})
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "segments": pa.int32(),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    revisit_from_bytes: int = 0,
    segment_bytes: int = 16_384,
    chunk_bytes: int = 4096,
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each `page_id`, `url` and binary `payload` to `*.warc.gz` files.

    Each record is a separate gzip member, so indexers and replay tools can seek to it. The output
    directory must not exist, and is committed only after all files are written.

    Identical payloads of at least `revisit_from_bytes` are deduplicated: the page with the largest
    id is stored as a response and the others as revisits of it. Payloads over `chunk_bytes` use
    chunked transfer encoding, and responses over `segment_bytes` use continuation records.

    Null payloads default to empty and null URLs to `about:blank`. Spaces and control characters in
    URLs are percent-encoded. Rows with a null id are dropped, and the rest are deduplicated by id,
    keeping the greatest payload.
    """
    fs = HadoopFileSystem(pages.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(f"{output_dir} already exists")
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "coalesce(make_valid_utf8(url), 'about:blank') AS url",
        "coalesce(binary(payload), X'') AS payload",
    )
    pages = deduplicate_by_id(pages, "page_id", "payload")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _WarcWriter(uuid.uuid4(), date, segment_bytes, chunk_bytes)
    with_original_ids = pages.join(
        _find_revisits(pages, revisit_from_bytes), "page_id", "left"
    )
    staging_dir = f"{output_dir.rstrip('/')}.{writer.namespace.hex}.draft"
    members = with_original_ids.mapInArrow(writer.write, "member binary").selectExpr(
        "string(member)"
    )
    members.write.text(staging_dir, compression="none", lineSep=_MEMBER_END.decode())
    for part_file in fs.glob(f"{staging_dir}/part-*.txt"):
        fs.commit(part_file, f"{part_file.removesuffix('.txt')}.warc.gz")
    fs.commit(staging_dir, output_dir)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of archives into one row per logical record, reassembling segments.

    Files named `*.gz` are streamed. Other files are treated as uncompressed and must fit in memory.
    Segments may span files in any order and are deduplicated. The `payload` is the HTTP body with
    chunked encoding removed, or the entire content block if it is not an HTTP message.

    Corrupt records have a null payload and a `problem` code: truncated, missing_segment,
    conflicting_segments, length_mismatch, bad_chunking or digest_mismatch. Bytes between records
    are skipped.
    """
    blank_line = lit(_BLANK_LINE)
    path = col("_metadata.file_path").alias("file")
    streamed = spark.read.text(
        input_dir, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.gz"
    )
    whole_files = (
        spark.read.format("binaryFile").load(input_dir).where(~path.endswith(".gz"))
    )
    parts = whole_files.select(path, "content").union(
        streamed.select(path, concat(col("value").cast("binary"), blank_line))
    )
    # Scanning twice is cheaper than shuffling or persisting the many unsegmented records.
    schema = from_arrow_schema(_RECORD_SCHEMA)
    unsegmented = parts.mapInArrow(_read_unsegmented_records, schema)
    segments = parts.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    grouped_segments = segments.groupBy("origin_id").agg(
        collect_set("segment").alias("segments")
    )
    return unsegmented.union(grouped_segments.mapInArrow(_reassemble_records, schema))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given `columns` of the record each revisit refers to.

    The struct is null for other record types and when the original is missing from the input.
    `records` is scanned more than once, so persist it first.
    """
    originals = records.where("record_type != 'revisit'").select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = salted_lookup_join(
        records.drop("original").where(is_revisit),
        originals.dropDuplicates(["refers_to"]),
        "refers_to",
        "left",
        by="record_id",
    )
    non_revisits = records.drop("original").where(~is_revisit)
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def base32_sha1(payload: Column | str) -> Column:
    """Return the SHA-1 digest in the format used by WARC files: 32 uppercase Base32 characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        # Ten hex digits (40 bits) map to eight Base32 digits.
        hex_groups = (substring(hex_digest, start, 10) for start in range(1, 40, 10))
        parts = (lpad(conv(group, 16, 32), 8, "0") for group in hex_groups)
        return translate(concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)

    return transform(array(sha1(payload)), hex_to_base32)[0]


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    digests = settle(
        pages.where(length("payload") >= min_bytes).select(
            "page_id", unhex(sha2("payload", 256)).alias("digest")
        )
    )
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicate_pages = salted_lookup_join(
        digests, duplicate_digests, "digest", by="page_id"
    )
    return settle(
        duplicate_pages.where("page_id != original_id").select("page_id", "original_id")
    )


@dataclass(frozen=True)
class _WarcWriter:
    """Serialises pages. Record ids are derived from page ids, so they are stable across retries."""

    namespace: uuid.UUID
    date: str
    segment_bytes: int
    chunk_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            records = (
                record for page in block.to_pylist() for record in self._records(**page)
            )
            yield pa.record_batch(
                {"member": pa.array(map(_gzip_without_last_byte, records), pa.binary())}
            )

    def _records(
        self, page_id: int, url: str, payload: bytes, original_id: int | None
    ) -> Iterator[bytes]:
        common_fields = {
            "WARC-Date": self.date,
            "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url),
        }
        origin_fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(page_id),
            **common_fields,
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": _labelled_digest(payload),
            "Content-Type": "application/http;msgtype=response",
        }
        header, body = self._http_response(payload)
        if original_id is not None:
            origin_fields["WARC-Type"], origin_fields["WARC-Profile"] = (
                "revisit",
                _IDENTICAL_PAYLOAD_PROFILE,
            )
            yield _serialise_record(
                origin_fields | {"WARC-Refers-To": self._record_id(original_id)}, header
            )
            return
        segments = _split_bytes(header + body, self.segment_bytes)
        yield _serialise_record(
            origin_fields | ({"WARC-Segment-Number": 1} if segments[1:] else {}),
            segments[0],
        )
        for segment_number, segment in enumerate(segments[1:], 2):
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": self._record_id(page_id, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": origin_fields["WARC-Record-ID"],
                "WARC-Segment-Number": segment_number,
            }
            if segment_number == len(segments):
                fields["WARC-Segment-Total-Length"] = len(header) + len(body)
            yield _serialise_record(fields, segment)

    def _http_response(self, payload: bytes) -> tuple[bytes, bytes]:
        header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        if len(payload) <= self.chunk_bytes:
            return header + b"Content-Length: %d" % len(payload) + _BLANK_LINE, payload
        chunks = [*_split_bytes(payload, self.chunk_bytes), b""]
        chunked_body = b"".join(
            b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks
        )
        return header + b"Transfer-Encoding: chunked" + _BLANK_LINE, chunked_body

    def _record_id(self, page_id: int, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(self.namespace, f'{page_id}/{segment_number}').urn}>"


def _gzip_without_last_byte(record: bytes) -> bytes:
    """Gzip a record and strip the last byte, which the text sink restores as its line separator."""
    member = gzip.compress(record + _BLANK_LINE, compresslevel=6, mtime=0)
    if not member.endswith(_MEMBER_END):
        member += gzip.compress(b"", mtime=0)
    return member.removesuffix(_MEMBER_END)


def _split_bytes(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]


def _labelled_digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def _serialise_record(fields: dict, block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + _BLANK_LINE
        + block
    )


@dataclass(frozen=True)
class _PhysicalRecord:
    """A physical WARC record: raw header, fields keyed by lowercase name, and content block."""

    head: bytes
    fields: dict[str, str]
    block: bytes

    def number(self, name: str) -> int | None:
        return _parse_long(self.fields.get(name, ""))

    @property
    def origin_id(self) -> str | None:
        """The id of the logical record this segment belongs to, or None if unsegmented."""
        if "warc-segment-number" not in self.fields:
            return None
        return self.fields.get("warc-segment-origin-id") or self.fields.get(
            "warc-record-id"
        )


def _parse_long(text: str) -> int | None:
    is_long = re.fullmatch("-?[0-9]{1,19}", text) and -(2**63) <= int(text) < 2**63
    return int(text) if is_long else None


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.strip().lower(): value.strip(" \t\r") for name, _, value in pairs}


class _ConcatenatedStream(io.RawIOBase):
    """Exposes consecutive parts of a file as a single readable stream."""

    def __init__(self, parts: Iterable[bytes]) -> None:
        self._parts = filter(None, parts)
        self._part = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        if bytes_read := self._part.readinto(buffer):
            return bytes_read
        self._part = io.BytesIO(next(self._parts, b""))
        return self._part.readinto(buffer)


def _read_physical_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[_PhysicalRecord]:
    rows = (row for block in split_into_blocks(batches) for row in block.to_pylist())
    for _, file_rows in groupby(rows, key=lambda row: row["file"]):
        stream = io.BufferedReader(
            _ConcatenatedStream(row["content"] for row in file_rows), 1 << 16
        )
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)


def _read_record(stream: BinaryIO) -> _PhysicalRecord:
    lines = []
    while (line := stream.readline()).rstrip(b"\r\n"):
        lines.append(line)
    header = b"".join(lines)
    fields = _parse_fields(header)
    # Read incrementally so that a corrupt Content-Length cannot trigger a huge allocation.
    parts = []
    remaining = _parse_long(fields.get("content-length", "")) or 0
    while remaining > 0 and (part := stream.read(min(remaining, BLOCK_BYTES))):
        parts.append(part)
        remaining -= len(part)
    return _PhysicalRecord(header, fields, b"".join(parts))


def _read_unsegmented_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    unsegmented = (
        record for record in _read_physical_records(batches) if not record.origin_id
    )
    return _to_record_batches(
        (_build_logical_record([record]) for record in unsegmented),
        _RECORD_SCHEMA,
        "payload",
    )


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        {"origin_id": record.origin_id, "segment": record.head + b"\r\n" + record.block}
        for record in _read_physical_records(batches)
        if record.origin_id
    )
    return _to_record_batches(rows, _SEGMENT_SCHEMA, "segment")


def _reassemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def reassemble(segments: list[bytes]) -> dict:
        parsed = (_read_record(io.BytesIO(segment)) for segment in segments)
        return _build_logical_record(
            sorted(parsed, key=lambda s: s.number("warc-segment-number") or 0)
        )

    groups = (
        group
        for block in split_into_blocks(batches)
        for group in block["segments"].to_pylist()
    )
    return _to_record_batches(map(reassemble, groups), _RECORD_SCHEMA, "payload")


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema, content_column: str
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[content_column] or b"") + 512
        if batch_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


class _CorruptRecordError(Exception):
    """Raised when a record's payload cannot be extracted. The argument is the `problem` code."""


def _build_logical_record(segments: list[_PhysicalRecord]) -> dict:
    first = segments[0]
    row = {
        "record_id": first.origin_id or first.fields.get("warc-record-id"),
        "record_type": first.fields.get("warc-type"),
        "page_id": first.number("warc-page-id"),
        "url": first.fields.get("warc-target-uri"),
        "date": first.fields.get("warc-date"),
        "refers_to": first.fields.get("warc-refers-to"),
        "segments": len(segments),
    }
    try:
        http_header, payload = _split_headers_and_payload(
            first.fields, _reassemble_block(segments)
        )
    except _CorruptRecordError as error:
        return row | {"payload": None, "problem": error.args[0]}
    return row | {"http_head": http_header, "payload": payload}


def _reassemble_block(segments: list[_PhysicalRecord]) -> bytes:
    if any(
        len(segment.block) != segment.number("content-length") for segment in segments
    ):
        raise _CorruptRecordError("truncated")
    block = b"".join(segment.block for segment in segments)
    if "warc-segment-number" in segments[0].fields:
        segment_numbers = [
            segment.number("warc-segment-number") for segment in segments
        ]
        total_length = segments[-1].number("warc-segment-total-length")
        if len(set(segment_numbers)) < len(segment_numbers):
            raise _CorruptRecordError("conflicting_segments")
        if segment_numbers != list(range(1, len(segments) + 1)) or total_length is None:
            raise _CorruptRecordError("missing_segment")
        if total_length != len(block):
            raise _CorruptRecordError("length_mismatch")
    return block


def _split_headers_and_payload(
    fields: dict[str, str], block: bytes
) -> tuple[str | None, bytes | None]:
    header, body = None, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        header, body, *_ = *_HTTP_HEADER_END.split(block, maxsplit=1), b""
    header_text = None if header is None else header.decode("latin-1")
    if fields.get("warc-type") == "revisit":
        return header_text, None
    payload = (
        _decode_chunked_body(body)
        if header and body and _IS_CHUNKED.search(header)
        else body
    )
    expected_digest = fields.get("warc-payload-digest", "")
    # Some crawlers compute the digest over the chunk-encoded body, so accept either form.
    if re.fullmatch("sha1:[A-Z2-7]{32}", expected_digest):
        if expected_digest not in map(_labelled_digest, (payload, body)):
            raise _CorruptRecordError("digest_mismatch")
    return header_text, payload


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        end = min(chunk_header.end() + size, len(body))
        if not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[chunk_header.end() : end])
        offset = line_end.end()
    raise _CorruptRecordError("bad_chunking")
