"""Read and write web archives (WARC), including records segmented across multiple files.

Crawlers split a long record into a first segment and continuation records, which may be in other
files. The reader groups segments by origin ID, sorts them by segment number and validates them
against the total length in the last segment. The HTTP message is decoded only after reassembly,
because chunk boundaries do not align with segment boundaries. Only segments are shuffled;
unsegmented records are decoded in the task that reads them.
"""

from __future__ import annotations

import gzip
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote
from uuid import UUID, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    conv,
    isnull,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    regexp_extract_all,
    sha1,
    struct,
    to_json,
    transform,
    translate,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_hexdigest

from gaugeline.llm import warc_format
from gaugeline.llm.frames import store
from gaugeline.llm.text import null_to_empty
from gaugeline.llm.warc_format import BOUNDARY, Record
from gaugeline.operators.joins import lookup
from gaugeline.session import configured
from gaugeline.storage import literal_glob, glob_paths, rename

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_SEGMENT_CACHE_SIZE = 2**16
_BATCH_BYTES = 2**20
# Pages are large, so Spark's default batches of thousands of rows exceed its reusable buffers.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_COMMON_FIELDS = {"file": pa.string(), "headers": _HEADERS_TYPE, "problem": pa.string()}
_POSITION_FIELDS = {
    "origin": pa.string(),
    "number": pa.int64(),
    "total": pa.int64(),
    "content": pa.string(),
}
_SEGMENT_SCHEMA = pa.schema(
    {**_POSITION_FIELDS, **_COMMON_FIELDS, "block": pa.binary()}
)
_DECODED_SCHEMA = pa.schema(
    {
        **_COMMON_FIELDS,
        "segments": pa.int64(),
        "http_status": pa.int32(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = 16 * 2**10,
    chunk_bytes: int = 4 * 2**10,
    file_bytes: int = 2**30,
    compression_level: int = 1,
    captured_at: datetime | None = None,
) -> None:
    """Write ``pages`` as ``.warc.gz`` files to a new ``output_dir``, one gzip member per record.

    The payload is the UTF-8 encoded ``html`` (empty if null), in chunks of ``chunk_bytes``. Among
    pages with the same payload, the lowest ``page_id`` (nulls last) is written as a response record
    and the rest as revisit records. The ID is stored in the ``Page-ID`` header, and a null URL
    becomes ``about:blank``. Every row produces a record, so a duplicate row is written as a revisit
    of its first copy.

    Blocks longer than ``segment_bytes`` are split into segments, which keeps the total block size
    per file within ``file_bytes`` regardless of page size.
    """
    if not 0 < segment_bytes <= min(file_bytes, 8 * 2**20) or chunk_bytes < 1:
        raise ValueError(
            "a segment takes 1 byte to 8 MiB and must fit a file; a chunk 1 or more"
        )
    payload = null_to_empty("html").cast("binary")
    record_key = to_json(struct("page_id", "url", "digest"))
    pages_with_ids = (
        pages.select("page_id", "url", payload.alias("payload"))
        .withColumn("digest", unhex(sha1("payload")))
        .withColumn("record", unhex(md5(record_key)))
    )

    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    serialise = partial(
        _serialise_page, date=date, segment_bytes=segment_bytes, chunk_bytes=chunk_bytes
    )

    # Spark's text writer commits files safely on any file system, but appends a separator to each
    # row. A gzip member under 16 MiB ends in a zero byte, so use that byte as the separator.
    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = (
                record for page in batch.to_pylist() for record in serialise(page)
            )
            members = [
                _gzip_without_trailing_zero(record, compression_level)
                for record in records
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    with configured(pages.sparkSession, SMALL_BATCH_CONF):
        deduplicated = _deduplicate_payloads(pages_with_ids)
        rows = deduplicated.mapInArrow(compress_batches, "member binary").select(
            col("member").cast("string")
        )
        writer = rows.write.option("maxRecordsPerFile", file_bytes // segment_bytes)
        writer.text(output_dir, compression="none", lineSep="\0")
    for path in glob_paths(pages.sparkSession, output_dir, "part-*.txt"):
        rename(pages.sparkSession, path, f"{path.removesuffix('.txt')}.warc.gz")


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` as one row per logical record.

    The columns are ``record_id``, ``record_type``, ``url``, ``file``, ``headers`` (keyed by
    lower-case name), ``problem``, ``segments``, ``http_status`` and ``payload`` (with transfer
    encoding removed). The payload is null for revisits and corrupt records. For a corrupt record,
    ``problem`` is ``bad_header``, ``truncated``, ``wrong_length``, ``bad_chunking``,
    ``missing_segment``, ``conflicting_segments``, or ``too_large`` if its segments total more than
    ``max_record_bytes``.

    Identical segments are deduplicated. Compressed files are streamed, and a corrupt gzip stream
    fails the job unless ``spark.sql.files.ignoreCorruptFiles`` is set. Uncompressed files are
    loaded in full. Evaluate the result with ``SMALL_BATCH_CONF`` to minimise memory use.
    """

    def build_reader(suffix: str):
        return spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")

    compressed = build_reader(".warc.gz").text(
        literal_glob(path), lineSep=BOUNDARY.decode()
    )
    uncompressed = build_reader(".warc").format("binaryFile").load(literal_glob(path))
    fragments = compressed.select("_metadata.file_path", col("value").cast("binary"))
    fragments = fragments.union(uncompressed.select("_metadata.file_path", "content"))

    unsegmented = fragments.mapInArrow(
        _read_unsegmented_records, from_arrow_schema(_DECODED_SCHEMA)
    )
    segments = fragments.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        *_POSITION_FIELDS
    )
    reassembled = sorted_segments.mapInArrow(
        partial(_reassemble_batches, limit=max_record_bytes), unsegmented.schema
    )
    header_columns = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
    }
    return unsegmented.union(reassembled).select(
        *(
            col("headers")[header].alias(name)
            for name, header in header_columns.items()
        ),
        "*",
    )


def base32_sha1(payload: Column | str) -> Column:
    """Return the Base32 SHA-1 digest used in WARC. Ten hex digits map to eight Base32 digits."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    alphabets = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return translate(digits, *alphabets)


def _deduplicate_payloads(pages: DataFrame) -> DataFrame:
    """Keep the payload on one row per ``digest``; the other rows reference it in ``original``.

    Revisits are built from a metadata table without payloads. As long as Spark can broadcast that
    table, only the payloads of duplicate rows are shuffled.
    """
    # Joins recompute their keys, so use a cheap payload hash in the join key instead of the digest.
    join_keys = ["page_id", "url", "content"]
    pages = pages.withColumn("content", xxhash64("payload"))
    metadata = store(
        pages.drop("payload").withColumn("row", monotonically_increasing_id())
    )
    first_row = F.min(struct(isnull("page_id"), "page_id", "record", "row")).alias(
        "first"
    )
    duplicates = lookup(metadata, metadata.groupBy("digest").agg(first_row), ["digest"])
    duplicates = duplicates.where(col("row") != col("first.row"))
    duplicates = store(
        duplicates.withColumn("original", col("first.record")).drop("first")
    )

    unique_originals = lookup(
        pages, duplicates.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    repeated_keys = (
        duplicates.where(col("record") == col("original")).select(*join_keys).distinct()
    )
    deduped_originals = lookup(
        pages, repeated_keys, join_keys, "left_semi"
    ).dropDuplicates(join_keys)
    revisit_id = unhex(md5(concat_ws(":", F.hex("record"), "row")))
    revisits = duplicates.withColumn("record", revisit_id).drop("row")
    return unique_originals.unionByName(deduped_originals).unionByName(
        revisits, allowMissingColumns=True
    )


def _serialise_page(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    record_id = UUID(bytes=page["record"], version=3)
    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
    }
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{b32encode(page['digest']).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if page["original"]:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = f"<{UUID(bytes=page['original'], version=3).urn}>"
        block = _HTTP_HEAD
    else:
        block = _HTTP_HEAD + warc_format.chunked(page["payload"], chunk_bytes)

    offsets = range(0, len(block), segment_bytes)
    for segment_number, offset in enumerate(offsets, start=1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{uuid5(record_id, str(segment_number)).urn}>",
                **common_headers,
                "WARC-Segment-Origin-ID": f"<{record_id.urn}>",
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield warc_format.format_record(headers, block[offset : offset + segment_bytes])


def _gzip_without_trailing_zero(record: bytes, level: int) -> bytes:
    member = gzip.compress(record, level, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_batches(
    batches: Iterable[pa.RecordBatch], segmented: bool
) -> Iterator[tuple[str, Record]]:
    """Yield ``(file, record)`` for either the segmented or the unsegmented records.

    Each file is read sequentially by a single task, so its fragments are contiguous.
    """
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for file, file_rows in groupby(rows, itemgetter(0)):
        fragments = (
            fragment for _, content in file_rows for fragment in content.split(BOUNDARY)
        )
        for record in warc_format.parse_records(fragments):
            if ("warc-segment-number" in record.headers) == segmented:
                yield file, record


def _read_unsegmented_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (
        _decode_record(file, record, 1)
        for file, record in _parse_batches(batches, segmented=False)
    )
    return _batch_rows(rows, _DECODED_SCHEMA)


def _read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read segments, dropping recently seen duplicates to limit skew in the shuffle by origin."""

    def iter_rows() -> Iterator[tuple]:
        seen = set()
        for file, record in _parse_batches(batches, segmented=True):
            if len(seen) >= _SEGMENT_CACHE_SIZE:
                seen.clear()
            if (position := _get_segment_position(record)) not in seen:
                seen.add(position)
                yield *position, file, record.headers, record.problem, record.block

    return _batch_rows(iter_rows(), _SEGMENT_SCHEMA)


def _get_segment_position(segment: Record) -> tuple:
    """Return a segment's origin, number, total record length and content hash.

    A segment with no origin ID or record ID gets a synthetic origin, so it forms its own group.
    """
    headers = segment.headers
    content_hash = xxh3_128_hexdigest(segment.block)
    origin = headers.get("warc-segment-origin-id") or headers.get("warc-record-id")
    segment_number = warc_format.number(headers, "warc-segment-number")
    total_length = warc_format.number(headers, "warc-segment-total-length")
    return (
        origin or f"{content_hash} {headers}",
        segment_number,
        total_length,
        content_hash,
    )


def _reassemble_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    distinct_rows = (
        next(duplicates)
        for _, duplicates in groupby(rows, itemgetter(*_POSITION_FIELDS))
    )
    records = (
        _reassemble_record(segments, limit)
        for _, segments in groupby(distinct_rows, itemgetter("origin"))
    )
    return _batch_rows(records, _DECODED_SCHEMA)


def _reassemble_record(segments: Iterator[dict], limit: int) -> tuple:
    """Reassemble and decode one origin's sorted ``segments``. Buffering stops at ``limit`` bytes."""
    first = last = next(segments)
    blocks = [first["block"]]
    length = len(first["block"])
    count = 1
    parse_error = first["problem"]
    has_conflict = False
    is_contiguous = first["number"] == 1
    for count, segment in enumerate(segments, start=2):
        parse_error = parse_error or segment["problem"]
        has_conflict |= segment["number"] == last["number"]
        is_contiguous &= segment["number"] == count
        length = length + len(segment["block"])
        last = segment
        if length <= limit:
            blocks.append(segment["block"])
    error_flags = {
        "conflicting_segments": has_conflict,
        "missing_segment": not is_contiguous or last["total"] is None,
        "wrong_length": last["total"] != length,
        "too_large": length > limit,
    }
    problem = parse_error or next(filter(error_flags.get, error_flags), None)
    return _decode_record(
        first["file"], Record(dict(first["headers"]), b"".join(blocks), problem), count
    )


def _decode_record(file: str, record: Record, segment_count: int) -> tuple:
    status, payload, problem = warc_format.extract_payload(record)
    return file, record.headers, problem, segment_count, status, payload


def _batch_rows(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of about ``_BATCH_BYTES``. The last field must be bytes or null."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 1_024 + len(row[-1] or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)
