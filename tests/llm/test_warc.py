"""The archives and pages in these tests are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType
from pyspark.sql.datasource import EqualTo, GreaterThan

from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.samples import generate_prose, write_corpus
from yearbook.llm.queries import archive_and_read_pages
from yearbook.llm.warc.pages import archive_pages, read_pages
from yearbook.llm.warc.records import MAX_INFLATED_BYTES, WarcRecord, read_records
from yearbook.llm.warc.source import WarcReader, read_warc, write_warc


def make_warc_record(record_type, block, *headers):
    lines = [
        b"WARC/1.0",
        b"warc-type: " + record_type,
        *headers,
        b"Content-Length: %d" % len(block),
    ]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_warc_response(uri, http_head, body):
    return make_warc_record(
        b"response",
        http_head + b"\r\n\r\n" + body,
        b"WARC-Target-URI: " + uri,
        b"Content-Type: application/http",
    )


GZIPPED_PAYLOAD = gzip.compress(b"unpacked")
EMBEDDED_RECORD = make_warc_record(b"resource", b"not a record of its own")
RECORDS = [
    make_warc_record(
        b"warcinfo", b"software: none", b"Note: folded", b"\tover two lines"
    ),
    make_warc_response(b"http://a.example/", b"HTTP/1.1 200 OK", EMBEDDED_RECORD),
    make_warc_response(
        b"https://b.example/x",
        b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip",
        b"4\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n"
        % (GZIPPED_PAYLOAD[:4], len(GZIPPED_PAYLOAD) - 4, GZIPPED_PAYLOAD[4:]),
    ),
    make_warc_response(
        b"https://c.example/",
        b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip",
        b"already unpacked",
    ),
    make_warc_record(b"metadata", b""),
]


@pytest.fixture
def archives(tmp_path):
    (tmp_path / "below").mkdir()
    (tmp_path / "plain.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "below" / "zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, RECORDS))
    )
    (tmp_path / "_unfinished.warc").write_bytes(RECORDS[0][:20])
    (tmp_path / "_temporary").mkdir()
    (tmp_path / "_temporary" / "attempt.warc").write_bytes(RECORDS[0])
    return str(tmp_path)


def test_reads_and_decodes_external_archives(spark, archives):
    expected = [
        ("warcinfo", "folded over two lines", None, b"software: none"),
        ("response", None, 200, EMBEDDED_RECORD),
        ("response", None, 404, b"unpacked"),
        ("response", None, 200, b"already unpacked"),
        ("metadata", None, None, b""),
    ]
    records_df = read_warc(spark, f"file://{archives}", {"Note": "note"})
    assert_rows(
        records_df.select("record_type", "note", "http_status", "payload"), 2 * expected
    )


def test_filter_pushdown_matches_spark_semantics_and_does_not_leak_between_queries(
    spark, archives
):
    records_df = read_warc(spark, f"{archives}/plain.warc").drop(
        "headers", "http_headers"
    )
    in_memory_df = spark.createDataFrame(records_df.toArrow())
    for condition in (
        "record_type = 'response' and http_status = 200 and target_uri like 'https%'",
        "not target_uri like '%/x' and content_length >= 10",
        "record_type not in ('response', 'revisit') and target_uri is null",
        "not target_uri <=> 'http://a.example/'",
        "true",
    ):
        assert (
            collect_sorted_rows(records_df.filter(condition))
            == collect_sorted_rows(in_memory_df.filter(condition))
            != []
        )


def test_payloads_of_filtered_out_records_are_not_decoded(archives, monkeypatch):
    decoded_types = []
    original_content = WarcRecord.content
    monkeypatch.setattr(
        WarcRecord,
        "content",
        lambda self: decoded_types.append(self.headers["warc-type"])
        or original_content(self),
    )
    reader = WarcReader(
        StructType().add("payload", "binary"), {"path": archives, "tasks": "2"}
    )
    post_scan_filter = GreaterThan(("http_status",), 0)
    assert reader.pushFilters(
        [EqualTo(("record_type",), "warcinfo"), post_scan_filter]
    ) == [post_scan_filter]
    assert [
        sum(map(len, reader.read(partition))) for partition in reader.partitions()
    ] == [1, 1]
    assert decoded_types == ["warcinfo", "warcinfo"]


def test_truncated_archive_raises_or_reports_error(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(RECORDS[0] + RECORDS[1][:-30])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(RECORDS[0]) + gzip.compress(RECORDS[1])[:-30]
    )
    records_df = read_warc(spark, str(tmp_path), payloads=False, report_damage=True)
    assert_rows(
        records_df.select("record_type", isnotnull("error")),
        2 * [("warcinfo", False), (None, True)],
    )
    with pytest.raises(PythonException, match="cut.warc"):
        read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("payloads", [True, False])
def test_oversized_content_length_is_reported_as_corruption(spark, tmp_path, payloads):
    records = [RECORDS[0], RECORDS[4].replace(b"Length: 0", b"Length: " + b"9" * 18)]
    (tmp_path / "long.warc").write_bytes(b"".join(records))
    (tmp_path / "long.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    records_df = read_warc(spark, str(tmp_path), payloads=payloads, report_damage=True)
    assert_rows(
        records_df.select("record_type", isnotnull("error")),
        2 * [("warcinfo", False), (None, True)],
    )


def read_payload(encoding, body):
    archive = make_warc_response(
        b"https://d.example/", b"HTTP/1.1 200 OK\r\nContent-Encoding: " + encoding, body
    )
    return next(read_records(io.BytesIO(archive))).content().payload


def test_compressed_body_is_fully_decompressed():
    page = generate_prose(0, 20_000).encode()
    assert (
        read_payload(b"gzip", gzip.compress(page) + GZIPPED_PAYLOAD + b"\n")
        == page + b"unpacked"
    )
    assert read_payload(b"deflate", zlib.compress(page)) == page
    assert read_payload(b"deflate", zlib.compress(page, wbits=-zlib.MAX_WBITS)) == page


@pytest.mark.parametrize("encoding", [b"gzip", b"deflate"])
def test_returns_raw_body_if_truncated_uncompressed_or_decompression_bomb(encoding):
    gzip_bomb = gzip.compress(bytes(MAX_INFLATED_BYTES + 1), 1)
    for body in (
        b"",
        GZIPPED_PAYLOAD[:-5],
        b"\x03\x00 only begins like a bare stream",
        gzip_bomb,
    ):
        assert read_payload(encoding, body) == body


def test_writer_rolls_over_files_and_prevents_header_injection(spark, tmp_path):
    records_df = spark.range(0, 9, 1, 1).selectExpr(
        "'x\\r\\nWARC-Type: forged' as target_uri", "unhex('00ff') as block"
    )
    write_warc(records_df, str(tmp_path), compress=False, max_file_bytes=500)
    assert len(list(tmp_path.glob("[0-9a-f]*.warc"))) == 3
    actual_df = read_warc(spark, str(tmp_path)).select(
        "record_type", "target_uri", "payload"
    )
    assert_rows(actual_df, 9 * [("resource", "x%0D%0AWARC-Type: forged", b"\x00\xff")])


def test_failed_write_commits_no_records(spark, tmp_path):
    records_df = spark.range(0, 4, 1, 4).selectExpr(
        "if(id = 3, raise_error('lost'), unhex('00')) as block"
    )
    with pytest.raises(Exception, match="lost"):
        write_warc(records_df, str(tmp_path))
    assert read_warc(spark, str(tmp_path)).count() == 0


def test_only_large_duplicates_become_revisits_and_payloads_round_trip(spark, tmp_path):
    rows = [(1, "u1", "ab"), (2, "u2", "ab"), (3, "u3", "éé"), (4, None, "éé")]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).withColumn("payload", lit(0))
    archive_pages(
        pages_df, str(tmp_path), datetime(2026, 1, 2, tzinfo=UTC), min_revisit_bytes=4
    )
    assert collect_sorted_rows(read_pages(spark, str(tmp_path))) == [
        (1, "u1", "response", b"ab", None),
        (2, "u2", "response", b"ab", None),
        (3, "u3", "revisit", "éé".encode(), 4),
        (4, "about:blank", "response", "éé".encode(), None),
    ]
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count("éé".encode())
            for file in tmp_path.iterdir()
        )
        == 1
    )


def test_job_round_trips_edge_case_pages(spark, odd_rows, tmp_path):
    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, text in odd_rows
            if (text or "") == (html or "") and other_id is not None
        ]
        original_id = max(matching_ids, default=None)
        outcome = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *outcome,
        )

    pages_df = archive_and_read_pages(spark, write_corpus(tmp_path, odd_rows))
    assert_rows(pages_df.drop("url"), [make_expected_row(*row) for row in odd_rows])
