"""Tests for WARC files and the content-addressed archive. All records are synthetic."""

import base64
import gzip
import hashlib
import io
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablewright.llm.archive import ContentArchive
from tablewright.llm.queries import web_archive
from tablewright.llm.warc import (
    RECORD_END,
    read_warc_files,
    split_records,
    warc_field,
    write_warc_files,
)
from tests.llm.corpus import collect_multiset, frame, prose

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_WITH_WARC_HEADERS = (
    "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\nPage-ID: 0\r\n\r\n"
)
EDGE_CASE_PAGES = [
    (1, "https://a.example/\r\nPage-ID: 99", HTML_WITH_WARC_HEADERS),
    (7, "https://b.example/é x", HTML_WITH_WARC_HEADERS),
    (7, "https://b.example/é x", HTML_WITH_WARC_HEADERS),
    (None, None, HTML_WITH_WARC_HEADERS),
    (2, "", None),
    (3, "https://c.example/", ""),
    (-4, "https://d.example/", prose(1, 200_000)),
    (None, None, "alone"),
]


def record(warc_type, content_type, block):
    header = f"WARC/1.0\r\nwarc-type: {warc_type}\r\ncontent-type:  {content_type}\r\nX-Odd: a\r\n b\r\n"
    return f"{header}CONTENT-LENGTH: {len(block)}\r\n\r\n".encode() + block + RECORD_END


EXTERNAL_WARC_RECORDS = [
    record("warcinfo", "application/warc-fields", b"software: test\r\n\r\nmore"),
    record("request", "application/http; msgtype=request", b"GET / HTTP/1.1\r\n\r\n"),
    *(
        record(
            "response",
            "application/http",
            b"HTTP/1.1 200\r\nAge: %d\r\n\r\n\xff\x00\r\n\r\n" % n,
        )
        for n in range(9)
    ),
    record("resource", "image/png", b"\xff\x00\r\n\r\n"),
    record("metadata", "text/plain", b""),
]


def expected_record_metadata(page_id, html, warc_type, refers_to):
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        warc_type,
        refers_to,
    )


def test_edge_case_pages_round_trip_as_responses_and_revisits(spark, tmp_path):
    frame(spark, EDGE_CASE_PAGES, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result_df = web_archive(spark, str(tmp_path))
    original_ids = [7, 7, None, 7, 3, None, None, None]
    assert collect_multiset(result_df, *result_df.columns) == Counter(
        expected_record_metadata(
            page_id, html, "revisit" if original_id else "response", original_id
        )
        for (page_id, _, html), original_id in zip(EDGE_CASE_PAGES, original_ids)
    )


def test_exports_valid_warc_files_with_revisits_referencing_their_response(
    spark, tmp_path
):
    archive = ContentArchive(spark, str(tmp_path / "store"))
    archive.add_pages(frame(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), min_revisit_bytes=1)
    write_warc_files(archive.records(), str(tmp_path / "files"))
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "files").glob("*.warc.gz")
    )
    raw_headers = [
        head.decode().partition("\r\n\r\n")[0]
        for head, _ in split_records(io.BytesIO(content))
    ]
    headers = [
        dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", raw_header))
        for raw_header in raw_headers
    ]

    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert (
        len(headers_by_id) == len(EDGE_CASE_PAGES) and archive.payloads().count() == 3
    )
    original_headers = [
        headers_by_id[header["WARC-Refers-To"]]
        for header in headers
        if header["WARC-Type"] == "revisit"
    ]
    assert [
        (header["WARC-Type"], header["Page-ID"]) for header in original_headers
    ] == [("response", "7")] * 3
    assert {"about:blank", "https://a.example/%0D%0APage-ID:%2099"} < {
        header["WARC-Target-URI"] for header in headers
    }


@pytest.mark.parametrize("hot_from", [2, 100])
def test_external_records_round_trip_exactly_with_deduplicated_payloads(
    spark, tmp_path, monkeypatch, hot_from
):
    monkeypatch.setattr("tablewright.operators.joins.MAX_ROWS_PER_KEY", hot_from)
    (tmp_path / "a.warc").write_bytes(b"".join(EXTERNAL_WARC_RECORDS))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, EXTERNAL_WARC_RECORDS))
    )
    for filename in ("a.warc", "b.warc.gz"):
        archive = ContentArchive(spark, str(tmp_path / "the store's folder"))
        archive.add_records(
            read_warc_files(spark, str(tmp_path)).where(f"file = '{filename}'")
        )

    rows = (
        archive.records()
        .withColumn("kind", warc_field("WARC-Type"))
        .sort("file", "record_no")
        .collect()
    )
    assert [
        row["head"] + row.payload + RECORD_END for row in rows
    ] == EXTERNAL_WARC_RECORDS * 2
    assert rows[0].kind == "warcinfo" and archive.payloads().count() == 2


def test_read_uses_bucketed_scan_and_detects_corrupt_payload(spark, tmp_path):
    archive = ContentArchive(spark, str(tmp_path))
    archive.add_pages(frame(spark, [(1, "u", "genuine")], PAGES_SCHEMA))
    assert (
        "Bucketed: true"
        in archive.records()._jdf.queryExecution().executedPlan().toString()
    )

    (path,) = (tmp_path / "payloads").glob("*.parquet")
    pq.write_table(
        pq.read_table(path).set_column(1, "payload", pa.array([b"forged"])), path
    )
    path.with_name(f".{path.name}.crc").unlink()
    with pytest.raises(Exception, match="missing or damaged payload"):
        archive.records().collect()


@pytest.mark.parametrize(
    "content",
    [
        EXTERNAL_WARC_RECORDS[0][:-6],
        b"HTTP/1.1 200 OK\r\n\r\n",
        b"WARC/1.1\r\nWARC-Type: x",
    ],
)
def test_malformed_file_raises_value_error(content):
    with pytest.raises(ValueError):
        list(split_records(io.BytesIO(content)))


def test_empty_table_returns_no_records(spark, tmp_path):
    frame(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert web_archive(spark, str(tmp_path)).collect() == []
