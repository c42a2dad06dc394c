"""Write web pages to WARC archives and read them back, reassembling segmented records."""

from __future__ import annotations

import io
import string
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from liftlake.llm import warc_format
from liftlake.llm.columns import text_hash, text_or_empty
from liftlake.operators.joins import Lookup
from liftlake.sources.location import Location
from liftlake.sources.scratch import materialize

# Values defined by the WARC standard for HTTP responses and for revisits of an identical payload.
HTTP_RESPONSE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
BATCH_BYTES = 4 * 2**20

_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "page": "page-id",
    "content_type": "content-type",
    "refers_to_record": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_METADATA_FIELDS = [(name, pa.string()) for name in (*_HEADERS, "problem")]
_SEGMENT_FIELDS = [
    ("origin", pa.string()),
    ("number", pa.int64()),
    ("total_length", pa.int64()),
]
_SEGMENTS_SCHEMA = pa.schema(
    [*_METADATA_FIELDS, *_SEGMENT_FIELDS, ("block", pa.binary())]
)
_RECORDS_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("segments", pa.int32()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)

Row = dict[str, Any]


@dataclass(frozen=True)
class Layout:
    """Writer options. Responses are chunked, and blocks over ``segment_bytes`` are split into continuation records."""

    segment_bytes: int = 16 * 2**10
    chunk_bytes: int = 4 * 2**10
    gzip_level: int = 1


def write_archives(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    layout: Layout = Layout(),
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row and return each archive's ``name`` in the directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    the response and the rest become revisit records. Each task writes one archive (one gzip member per record)
    to a temporary file and then renames it, so failed or retried tasks leave no partial or duplicate archives.

    Null html becomes an empty payload. Duplicate rows are written as identical records. A null id sorts
    before all others, and a null URL becomes ``about:blank``. Other columns are ignored, and empty
    input produces no archives.
    """
    payload = text_or_empty("html").cast("binary").alias("payload")
    hashed_pages = pages.select(
        "page_id", "url", payload, text_hash("html").alias("key")
    )
    groups = hashed_pages.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "key"
    )
    duplicates = (
        groups.agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    with_originals = (
        Lookup.of(duplicates, ["key"]).join(hashed_pages, "left").drop("key")
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write,
        Location(pages.sparkSession, directory).uri,
        uuid4().hex,
        timestamp,
        layout,
    )
    return materialize(
        with_originals.withColumn(
            "original", F.nullif("original", "page_id")
        ).mapInArrow(write_partition, "name string")
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``name`` of each uncompressed or gzipped archive in the directory."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(directory)
    )
    return files.select(F.substring_index("path", "/", -1).alias("name"))


def read_archives(archives: DataFrame, directory: str) -> DataFrame:
    """Read the listed archives into one row per logical record, with its headers, ``payload`` and ``payload_digest``.

    Tasks stream the files. Only segmented records are shuffled: their continuations, which may span
    files, are grouped by origin, ordered by segment number and validated against the total length.
    Duplicate continuations are dropped. Chunked HTTP bodies are decoded.

    An invalid record has a null payload and one of these ``problem`` values: cut_off, missing_segment,
    wrong_total_length, broken_http, wrong_digest. A truncated archive, uncompressed or gzipped,
    yields every record before the truncation. A non-WARC file fails the job.
    """
    uri = Location(archives.sparkSession, directory).uri
    files = archives.select("name").repartition(max(archives.count(), 1))
    unsegmented = files.mapInArrow(
        partial(_read_unsegmented, uri), from_arrow_schema(_RECORDS_SCHEMA)
    )
    segments = materialize(
        files.mapInArrow(
            partial(_read_segments, uri), from_arrow_schema(_SEGMENTS_SCHEMA)
        )
    )
    return unsegmented.union(
        _reassemble_segments(segments).mapInArrow(
            _decode_reassembled, from_arrow_schema(_RECORDS_SCHEMA)
        )
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the ``page_id``, full payload size and digest, and ``refers_to`` page of each response and revisit.

    Revisits inherit the original response's size and digest. If it is absent or invalid, ``problem`` is missing_original.
    """
    page_id = F.col("page").try_cast("long").alias("page_id")
    size = F.octet_length("payload").cast("long")
    page_metadata = F.struct(
        page_id, size.alias("payload_bytes"), "payload_digest"
    ).alias("own")
    pages = records.where(F.col("record_type").isin("response", "revisit"))
    pages = materialize(
        pages.select(
            "record_id",
            "record_type",
            "refers_to_record",
            "segments",
            "problem",
            page_metadata,
        )
    )
    valid_responses = pages.where("record_type = 'response' AND problem IS NULL")
    originals = valid_responses.select(
        F.col("record_id").alias("refers_to_record"), F.col("own").alias("original")
    )
    referenced = originals.join(
        pages.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    resolved = Lookup.of(
        referenced.dropDuplicates(["refers_to_record"]), ["refers_to_record"]
    ).join(pages, "left")
    revisit_problem = F.when(
        (F.col("record_type") == "revisit") & F.isnull("original"), "missing_original"
    )
    return resolved.select(
        "own.page_id",
        *[
            F.coalesce("original", "own")[name].alias(name)
            for name in ("payload_bytes", "payload_digest")
        ],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "segments",
        F.coalesce("problem", revisit_problem).alias("problem"),
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Return one row per segmented record with its ordered ``blocks``, even if its first segment is missing."""
    continuations = segments.where("number > 1 AND problem IS NULL").dropDuplicates(
        ["origin", "number"]
    )
    continuations_by_origin = continuations.groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("number", "block")))["block"].alias(
            "tail"
        ),
        (F.max("number") == F.count("*") + 1).alias("gapless"),
        F.sum(F.octet_length("block")).alias("tail_length"),
        F.max("total_length").alias("declared_length"),
    )
    records = segments.where("number = 1").join(
        continuations_by_origin, "origin", "full"
    )
    is_complete = (
        F.isnotnull("block") & F.isnotnull("declared_length") & F.col("gapless")
    )
    length_mismatch = F.octet_length("block") + F.col("tail_length") != F.col(
        "declared_length"
    )
    problem = F.when(~is_complete, "missing_segment").when(
        length_mismatch, "wrong_total_length"
    )
    blocks = F.array_compact(
        F.array_prepend(F.coalesce("tail", F.array()), F.col("block"))
    )
    with_record_id = records.withColumn("record_id", F.col("origin"))
    return with_record_id.select(
        *_HEADERS,
        F.coalesce("problem", problem).alias("problem"),
        blocks.alias("blocks"),
    )


def _write(
    uri: str, run: str, date: str, layout: Layout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = _iter_rows(batches)
    if not (first_page := next(pages, None)):
        return
    fs, directory = FileSystem.from_uri(uri)
    name = f"{run}-{TaskContext.get().partitionId():06}.warc.gz"
    temp_path = f"{directory}/.draft-{uuid4().hex}"
    fs.create_dir(directory)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=BATCH_BYTES
    ) as stream:
        for page in chain([first_page], pages):
            for record in _serialize_page(page, date, layout):
                stream.write(
                    zlib.compress(record, layout.gzip_level, warc_format.GZIP_WBITS)
                )
    fs.move(temp_path, f"{directory}/{name}")
    yield pa.record_batch({"name": [name]})


def _serialize_page(page: Row, date: str, layout: Layout) -> Iterator[bytes]:
    digest = warc_format.payload_digest(page["payload"])

    def make_record_id(page_id: int | None, segment_number: int = 1) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{digest}/{page_id}/{segment_number}').urn}>"

    common_headers = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", string.punctuation),
    }
    page_headers = {
        "WARC-Record-ID": (origin_id := make_record_id(page["page_id"])),
        **common_headers,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": HTTP_RESPONSE,
    }
    if page["original"] is not None:
        revisit_headers = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(page["original"]),
        }
        yield warc_format.serialize_record(
            {"WARC-Type": "revisit", **page_headers, **revisit_headers}, HTTP_HEAD
        )
        return
    block = HTTP_HEAD + warc_format.encode_chunked(page["payload"], layout.chunk_bytes)
    first, *rest = (
        block[offset : offset + layout.segment_bytes]
        for offset in range(0, len(block), layout.segment_bytes)
    )
    yield warc_format.serialize_record(
        {
            "WARC-Type": "response",
            **page_headers,
            "WARC-Segment-Number": 1 if rest else None,
        },
        first,
    )
    for segment_number, segment in enumerate(rest, start=2):
        continuation_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(page["page_id"], segment_number),
            **common_headers,
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(rest) + 1 else None
            ),
        }
        yield warc_format.serialize_record(continuation_headers, segment)


def _iter_stored_records(
    uri: str, files: Iterator[pa.RecordBatch], segmented: bool
) -> Iterator[tuple[Row, dict[str, str], bytes]]:
    """Yield (row, headers, block) for each segment if ``segmented``, otherwise for each unsegmented record."""
    fs, directory = FileSystem.from_uri(uri)
    for file in _iter_rows(files):
        with fs.open_input_stream(
            f"{directory}/{file['name']}", compression=None, buffer_size=BATCH_BYTES
        ) as raw_stream:
            stream = (
                warc_format.GzipStreamReader(raw_stream)
                if file["name"].endswith(".gz")
                else raw_stream
            )
            for headers, block, is_truncated in warc_format.read_records(
                io.BufferedReader(stream, BATCH_BYTES)
            ):
                if ("warc-segment-number" in headers) == segmented:
                    row = {
                        column: headers.get(name) for column, name in _HEADERS.items()
                    }
                    yield row | {
                        "problem": "cut_off" if is_truncated else None
                    }, headers, block


def _read_unsegmented(
    uri: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _batch_rows(
        (
            _decode_record(row, [block])
            for row, _, block in _iter_stored_records(uri, files, segmented=False)
        ),
        _RECORDS_SCHEMA,
    )


def _read_segments(
    uri: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_segment_row(row: Row, headers: dict[str, str], block: bytes) -> Row:
        total_length = headers.get("warc-segment-total-length")
        return row | {
            "origin": headers.get("warc-segment-origin-id", row["record_id"]),
            "number": int(headers["warc-segment-number"]),
            "total_length": int(total_length) if total_length else None,
            "block": block,
        }

    return _batch_rows(
        (
            to_segment_row(*record)
            for record in _iter_stored_records(uri, files, segmented=True)
        ),
        _SEGMENTS_SCHEMA,
    )


def _decode_reassembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batch_rows(
        (_decode_record(row, row["blocks"]) for row in _iter_rows(batches)),
        _RECORDS_SCHEMA,
    )


def _decode_record(row: Row, blocks: list[bytes]) -> Row:
    row["segments"] = len(blocks)
    if row["problem"] or row["record_type"] == "revisit":
        return row
    payload = b"".join(blocks)
    if (row["content_type"] or "").startswith("application/http"):
        try:
            payload = warc_format.extract_http_payload(payload)
        except ValueError:
            return row | {"problem": "broken_http"}
    digest = warc_format.payload_digest(payload)
    algorithm, _, declared_digest = (row["declared_digest"] or "").partition(":")
    if (
        algorithm.lower() == "sha1"
        and len(declared_digest) == len(digest)
        and declared_digest.upper() != digest
    ):
        return row | {"problem": "wrong_digest"}
    return row | {"payload": payload, "payload_digest": digest}


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _batch_rows(rows: Iterable[Row], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``BATCH_BYTES``, estimating a row's size as its last column plus 1 KiB for headers."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += 2**10 + len(row.get(schema.names[-1]) or b"")
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
