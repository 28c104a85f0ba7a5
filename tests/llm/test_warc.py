"""Tests for reading and writing WARC files. All pages and corrupt records are synthetic."""

from __future__ import annotations

import gzip
import zlib
from base64 import b32encode
from hashlib import sha1
from pathlib import Path
from random import Random

import pytest

from gaugeline.llm.warc import base32_sha1, read_warc, write_warc
from gaugeline.llm.warc_format import format_record, decode_chunked
from tests.llm.corpus import PAGE_SCHEMA, prose, table, with_conflicting_columns
from tests.support import collect_sorted

CHUNKED_RESPONSE = (
    b"HTTP/1.1 404 Not Found\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"5;note=x\r\nhello\r\nA\r\n, \xff world!\r\n0\r\nTrailer: y\r\n\r\n"
)


def segments(
    record_id: str, block: bytes, segment_bytes: int, total: int | None = None
) -> list[bytes]:
    parts = [
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    ]
    first_headers, total = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
    }, total or len(block)
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    return [
        format_record(
            {
                **(continuation_headers if segment_number > 1 else first_headers),
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    total if segment_number == len(parts) else None
                ),
            },
            part,
        )
        for segment_number, part in enumerate(parts, start=1)
    ]


def test_round_trips_pages_segmented_across_multiple_files(spark, out):
    nested_record = format_record({"WARC-Type": "resource"}, b"inner").decode()
    texts = [
        prose(Random(1), 300),
        "é😀\0" * 90,
        f"\r\n\r\n{nested_record * 3}",
        "0\r\n\r\n",
        "\ufeffx",
    ]
    rows = [(n, f"http://a.test/{n} é\r\nX: y", text) for n, text in enumerate(texts)]
    write_warc(
        table(spark, rows, PAGE_SCHEMA),
        out,
        segment_bytes=211,
        chunk_bytes=97,
        file_bytes=1_000,
    )
    records = (
        read_warc(spark, out).withColumn("digest", base32_sha1("payload")).collect()
    )
    assert (
        len(records) == len(texts) and max(record.segments for record in records) > 100
    )
    for record in records:
        page_id = int(record.headers["page-id"])
        assert (record.payload, record.http_status) == (texts[page_id].encode(), 200)
        assert record.url == f"http://a.test/{page_id}%20%C3%A9%0D%0AX:%20y"
        assert record.digest == b32encode(sha1(record.payload).digest()).decode()
        assert record.headers["warc-payload-digest"] == f"sha1:{record.digest}"

    files = list(Path(out).glob("*.warc.gz"))
    assert len(files) > 20
    for content in map(Path.read_bytes, files):
        while content:
            decompressor = zlib.decompressobj(wbits=31)
            record, content = decompressor.decompress(content), decompressor.unused_data
            assert decompressor.eof and (record[:10], record[-4:]) == (
                b"WARC/1.1\r\n",
                b"\r\n\r\n",
            )


def test_writes_duplicate_payloads_as_revisits_of_lowest_id_and_handles_edge_cases(
    spark, out, tmp_path
):
    large_html = "<p>" * 2_000_000
    rows = [
        (None, "u", large_html),
        (7, "u", large_html),
        (4, None, large_html),
        (4, None, large_html),
        (2, "u", ""),
    ]
    pages = with_conflicting_columns(
        table(spark, [*rows, (1, "u", None)], PAGE_SCHEMA),
        "payload",
        "digest",
        "record",
    )
    write_warc(pages, out)
    records = read_warc(spark, out).collect()
    assert len(records) == len({record.record_id for record in records}) == 6
    responses, revisits = (
        {
            record.headers.get("page-id"): record
            for record in records
            if record.record_type == record_type
        }
        for record_type in ("response", "revisit")
    )
    assert (responses["4"].payload, responses["1"].payload) == (
        large_html.encode(),
        b"",
    )
    for page_id, original_page_id in ((None, "4"), ("7", "4"), ("4", "4"), ("2", "1")):
        assert revisits[page_id].payload is None
        assert (
            revisits[page_id].headers["warc-refers-to"]
            == responses[original_page_id].record_id
        )
    write_warc(pages.limit(0), str(tmp_path / "empty"))
    assert read_warc(spark, str(tmp_path / "empty")).count() == 0


def test_reassembles_segments_in_order_and_reports_corrupt_records(spark, tmp_path):
    records = segments("whole", CHUNKED_RESPONSE, 7) * 2
    records += (
        segments("gap", CHUNKED_RESPONSE, 40)[::2]
        + segments("unfinished", CHUNKED_RESPONSE, 40)[:2]
    )
    records += segments("miscounted", CHUNKED_RESPONSE, 40, total=5) + segments(
        "huge", b"x" * 999, 400
    )
    records += (
        segments("forked", CHUNKED_RESPONSE, 40)
        + segments("forked", CHUNKED_RESPONSE.upper(), 40)[1:2]
    )
    records += segments("headless", CHUNKED_RESPONSE, 40)[1:] + [
        b"WARC/1.0\r\nnonsense\r\n\r\n"
    ]
    records.append(
        b"WARC/1.0\r\nwarc-record-id:\r\n folded\r\ncontent-length: 2\r\n\r\nok\r\n\r\n"
    )
    records.append(
        format_record(
            {"WARC-Type": "response", "WARC-Record-ID": "torn"}, CHUNKED_RESPONSE[:70]
        )
    )
    Random(2).shuffle(records)
    truncated_record = format_record({"WARC-Record-ID": "cut"}, b"x" * 50)[:-30]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + truncated_record)
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    result = read_warc(spark, str(tmp_path), max_record_bytes=500)
    assert collect_sorted(result, "record_id", "problem", "http_status", "payload") == [
        (None, "bad_header", None, None),
        (None, "missing_segment", None, None),
        ("cut", "truncated", None, None),
        ("folded", None, None, b"ok"),
        ("forked", "conflicting_segments", None, None),
        ("gap", "missing_segment", None, None),
        ("huge", "too_large", None, None),
        ("miscounted", "wrong_length", None, None),
        ("torn", "bad_chunking", 404, None),
        ("unfinished", "missing_segment", None, None),
        ("whole", None, 404, b"hello, \xff world!"),
    ]


@pytest.mark.parametrize(
    "framed", [b"", b"2\r\nabc\r\n0\r\n\r\n", b"-1\r\n", b"f" * 30 + b"\r\nx"]
)
def test_rejects_malformed_chunked_encoding(framed):
    assert decode_chunked(framed) is None
