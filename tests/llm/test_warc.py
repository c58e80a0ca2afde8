"""All pages and archives in this module, including the corrupt ones, are synthetic test data."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from tests.builders import create_dataframe
from tests.comparison import sort_rows, collect_records, rows
from tests.llm.corpora import read_column_by_key
from txwatch.llm import queries
from txwatch.llm.warc import read_archives, resolve_revisits, write_archives

PAGES_SCHEMA = "page_id long, url string, payload binary"
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"5;name=value\r\nHello\r\nA\r\n, archive!\r\n0\r\nTrailer: x\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(block: bytes, **fields) -> bytes:
    headers = {"Content-Type": "application/http", "Content-Length": len(block)}
    headers |= {
        f"WARC-{name.replace('_', '-')}": value for name, value in fields.items()
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.0\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def segments(name: str, total: int = len(CHUNKED_RESPONSE)) -> list[bytes]:
    continuation_fields = {"Type": "continuation", "Segment_Origin_ID": name}
    return [
        make_warc_record(
            CHUNKED_RESPONSE[:20], Type="response", Record_ID=name, Segment_Number=1
        ),
        make_warc_record(
            CHUNKED_RESPONSE[20:62], **continuation_fields, Segment_Number=2
        ),
        make_warc_record(
            CHUNKED_RESPONSE[62:],
            **continuation_fields,
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


def test_round_trip_preserves_arbitrary_bytes(spark, tmp_path):
    payloads = [
        b"",
        b"\r\n",
        b"\r\n\r\n\r",
        b"0\r\n\r\n",
        make_warc_record(CHUNKED_RESPONSE, Type="response") * 3,
        bytes(range(256)),
        random.Random(1).randbytes(200_000),
        *(b"\r\n" * length for length in range(20, 70)),
    ]
    pages_df = create_dataframe(
        spark,
        [(i, f"http://a.test/{i}", p) for i, p in enumerate(payloads)],
        PAGES_SCHEMA,
    )
    write_archives(pages_df, f"{tmp_path}/out", segment_bytes=101, chunk_bytes=33)
    result_df = read_archives(spark, f"{tmp_path}/out")
    assert rows(result_df, "page_id", "payload") == sort_rows(enumerate(payloads))
    assert result_df.filter("segments > 2000").count() == 1


def test_writes_standard_gzipped_warc_files(spark, tmp_path):
    pages_df = create_dataframe(
        spark, [(7, "http://a.test/a b\r\nX: y", b"Hello")], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, f"{tmp_path}/out", chunk_bytes=3)
    (archive,) = (
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*.warc.gz")
    )
    header, block = archive.split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"WARC-Target-URI: http://a.test/a%20b%0D%0AX:%20y\r\n" in header
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.endswith(b"chunked\r\n\r\n3\r\nHel\r\n2\r\nlo\r\n0\r\n\r\n\r\n\r\n")
    with pytest.raises(FileExistsError, match="already exists"):
        write_archives(pages_df, f"{tmp_path}/out")


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    pages_df = create_dataframe(
        spark, [(1, "u", b"a"), (2, "u", b"a"), (3, "u", b"b" * 250)], PAGES_SCHEMA
    )
    write_archives(pages_df, f"{tmp_path}/out", segment_bytes=200)
    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("out/*.warc.gz"))
    members = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    record_types = sorted(member.split()[2].decode() for member in members)
    assert record_types == ["continuation", "response", "response", "revisit"]
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_round_trip_preserves_record_over_16_mib(spark, tmp_path):
    pages_df = create_dataframe(
        spark, [(1, "u", b"x" * (17 << 20)), (2, "u", b"y")], PAGES_SCHEMA
    ).coalesce(1)
    write_archives(pages_df, f"{tmp_path}/out", segment_bytes=32 << 20)
    result_df = read_archives(spark, f"{tmp_path}/out").selectExpr(
        "segments", "length(payload)"
    )
    assert rows(result_df) == [(1, 1), (1, 17 << 20)]


def test_duplicate_payloads_become_revisits_of_max_id_unless_below_size_threshold(
    spark, tmp_path, as_if_large
):
    input_rows = [(i, None, b"same") for i in range(30)] + [
        (40, "u", b"x"),
        (41, "u", b"x"),
    ]
    pages_df = create_dataframe(
        spark, [*input_rows, input_rows[0], (None, "u", b"lost")], PAGES_SCHEMA
    )
    write_archives(
        pages_df.selectExpr("*", "1 AS original_id"),
        f"{tmp_path}/a",
        revisit_from_bytes=2,
    )
    resolved_df = resolve_revisits(
        read_archives(spark, f"{tmp_path}/a"), "page_id", "payload"
    )
    original = {"page_id": 29, "payload": b"same"}
    revisits = [(page_id, "revisit", original) for page_id in range(29)]
    responses = [(page_id, "response", None) for page_id in (29, 40, 41)]
    assert rows(resolved_df, "page_id", "record_type", "original") == sort_rows(
        revisits + responses
    )


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    complete, with_gap, unfinished, conflicting = map(
        segments, ["whole", "gap", "unfinished", "twice"]
    )
    first_file_records = [
        complete[2],
        with_gap[0],
        with_gap[2],
        *unfinished[:2],
        b"junk\r\n",
        *segments("long", 5),
        complete[1],
    ]
    second_file_records = [
        *(
            complete[1],
            complete[0],
            *conflicting,
            conflicting[1].replace(b"Chunked", b"CHUNKED"),
        ),
        make_warc_record(
            CHUNKED_HEADERS + b"FFFFFFFFFFFFFFFFFF\r\nshort\r\n", Record_ID="framing"
        ),
        make_warc_record(
            CHUNKED_RESPONSE,
            Record_ID="altered",
            Payload_Digest=f"sha1:{digest(b'other')}",
        ),
        make_warc_record(CHUNKED_RESPONSE, Record_ID="cut")[:-20],
    ]
    (tmp_path / "first.warc.gz").write_bytes(
        b"".join(map(gzip.compress, first_file_records))
    )
    (tmp_path / "second.warc").write_bytes(b"".join(second_file_records))
    assert rows(
        read_archives(spark, str(tmp_path)), "record_id", "payload", "problem"
    ) == [
        ("altered", None, "digest_mismatch"),
        ("cut", None, "truncated"),
        ("framing", None, "bad_chunking"),
        ("gap", None, "missing_segment"),
        ("long", None, "length_mismatch"),
        ("twice", None, "conflicting_segments"),
        ("unfinished", None, "missing_segment"),
        ("whole", b"Hello, archive!", None),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    write_archives(create_dataframe(spark, [], PAGES_SCHEMA), f"{tmp_path}/out")
    assert rows(read_archives(spark, f"{tmp_path}/out")) == []


def test_job_treats_null_html_as_empty(spark, tmp_path):
    input_rows = [(1, None, None), (2, "u", ""), (3, "u", "é")]
    pages_df = create_dataframe(
        spark, input_rows, "page_id long, url string, html string"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert rows(
        queries.archived_pages(spark, str(tmp_path)).drop("segments", "problem")
    ) == [
        (1, 0, digest(b""), "revisit", 2),
        (2, 0, digest(b""), "response", None),
        (3, 2, digest("é".encode()), "response", None),
    ]


def test_job_round_trips_every_page(spark, sample_data):
    html_by_id = read_column_by_key(sample_data, "pages", "page_id", "html")
    records = collect_records(queries.archived_pages(spark, sample_data))
    assert len(records) == len(html_by_id)
    for row in records:
        payload = html_by_id[row["page_id"]].encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            digest(payload),
        )
