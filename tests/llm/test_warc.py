"""Tests for WARC archive round trips and corrupt record handling. The corrupt records are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest

from liftlake.llm import queries, warc, warc_format
from tests.llm.corpus import generate_text, read_stored_rows, with_conflicting_columns
from tests.samples import collect_sorted

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_LAYOUT = warc.Layout(segment_bytes=150, chunk_bytes=17)
MESSAGE = (
    warc.HTTP_HEAD
    + b"5;note=x\r\nHello\r\nA\r\n, big moon\r\n0\r\nExpires: never\r\n\r\n"
)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_response_record(record_id: str, block: bytes, **headers) -> bytes:
    default_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "Content-Type": warc.HTTP_RESPONSE,
    }
    return warc_format.serialize_record(
        default_headers
        | {f"WARC-{key.replace('_', '-')}": value for key, value in headers.items()},
        block,
    )


def make_segmented_records(record_id: str, total: int = len(MESSAGE)) -> list[bytes]:
    def make_continuation(number: int, block: bytes, total_length: int | None) -> bytes:
        segment_headers = {
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total_length,
        }
        return warc_format.serialize_record(
            {"WARC-Type": "continuation", **segment_headers}, block
        )

    first_segment = make_response_record(record_id, MESSAGE[:40], segment_number=1)
    return [
        first_segment,
        make_continuation(2, MESSAGE[40:99], None),
        make_continuation(3, MESSAGE[99:], total),
    ]


def test_pages_round_trip_and_duplicates_become_revisits_of_largest_id(
    spark, tmp_path, chance
):
    edge_case_html = (
        "é\N{FIRE}\r\n\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9
    )
    pages = [
        (1, None),
        (2, ""),
        (3, edge_case_html),
        (5, edge_case_html),
        (5, edge_case_html),
        (None, edge_case_html),
        (6, generate_text(chance, 30_000)),
    ]
    pages_df = spark.createDataFrame(
        [
            (page_id, page_id and "http://a.test/é\r\nX: y", html)
            for page_id, html in pages
        ],
        PAGES_SCHEMA,
    )
    archive_dir = str(tmp_path / "a folder")
    archives_df = warc.write_archives(
        with_conflicting_columns(pages_df, "key", "payload", "original").coalesce(2),
        archive_dir,
        layout=SMALL_LAYOUT,
    )
    assert collect_sorted(warc.list_archives(spark, archive_dir)) == collect_sorted(
        archives_df
    )
    records_df = warc.read_archives(archives_df, archive_dir)
    original_ids = {1: 2, 3: 5, None: 5}
    expected_responses = [
        (str(page_id), html.encode())
        for page_id, html in pages
        if page_id not in original_ids
    ]
    assert (
        collect_sorted(records_df.filter("record_type = 'response'"), "page", "payload")
        == expected_responses
    )
    record_info = {
        page_id: (
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, _ in pages
    }
    expected_index = [
        (page_id, len((html or "").encode()), digest(html), *record_info[page_id], None)
        for page_id, html in pages
    ]
    assert sorted(
        collect_sorted(warc.build_page_index(records_df).drop("segments")), key=repr
    ) == sorted(expected_index, key=repr)
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "a folder").iterdir()
    )
    assert (
        archive_bytes.count(b"WARC-Segment-Total-Length") == 3
        and b"\r\nX: y" not in archive_bytes
    )


def test_payloads_below_size_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "u", html) for n, html in enumerate(["ab", "ab", "abc", "abc"])],
        PAGES_SCHEMA,
    )
    records_df = warc.read_archives(
        warc.write_archives(pages_df.coalesce(1), str(tmp_path), 3), str(tmp_path)
    )
    assert collect_sorted(records_df.filter("record_type = 'revisit'"), "page") == [
        ("2",)
    ]


def test_reassembles_segments_across_files_and_flags_corrupt_records(spark, tmp_path):
    valid, missing_middle, missing_first, missing_last = (
        make_segmented_records(record_id)
        for record_id in ("sound", "gap", "headless", "endless")
    )
    corrupt_records = [
        missing_middle[0],
        missing_middle[2],
        *missing_first[1:],
        *missing_last[:2],
        *make_segmented_records("short", total=999),
    ]
    corrupt_records += [
        make_response_record("unframed", MESSAGE[:-30]),
        make_response_record("forged", MESSAGE, payload_digest=f"sha1:{digest('')}"),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                valid[2],
                valid[1],
                *corrupt_records,
                make_response_record("cut", MESSAGE)[:-20],
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(valid[1]) + gzip.compress(valid[0])
    )
    records_df = warc.read_archives(
        warc.list_archives(spark, str(tmp_path)), str(tmp_path)
    )
    assert collect_sorted(records_df, "record_id", "problem", "payload") == [
        ("cut", "cut_off", None),
        ("endless", "missing_segment", None),
        ("forged", "wrong_digest", None),
        ("gap", "missing_segment", None),
        ("headless", "missing_segment", None),
        ("short", "wrong_total_length", None),
        ("sound", None, b"Hello, big moon"),
        ("unframed", "broken_http", None),
    ]


@pytest.mark.parametrize("gzipped", [False, True])
def test_truncation_at_any_byte_preserves_earlier_records(gzipped):
    blocks = [MESSAGE, b"", b"x" * 500]
    serialized = [
        make_response_record(str(number), block) for number, block in enumerate(blocks)
    ]
    serialized = list(map(gzip.compress, serialized)) if gzipped else serialized
    archive = b"".join(serialized)
    for size in range(len(archive) + 1):
        raw_stream = io.BytesIO(archive[:size])
        stream = (
            io.BufferedReader(warc_format.GzipStreamReader(raw_stream), 7)
            if gzipped
            else raw_stream
        )
        records = list(warc_format.read_records(stream))
        complete_blocks = [
            block for _, block, is_truncated in records if not is_truncated
        ]
        assert (
            complete_blocks == blocks[: len(complete_blocks)]
            and len(records) <= len(complete_blocks) + 1
        )
        assert len(complete_blocks) >= sum(
            len(b"".join(serialized[:count])) <= size for count in (1, 2, 3)
        )


def test_truncated_archives_flag_only_incomplete_records(spark, tmp_path, chance):
    large_record = gzip.compress(
        make_response_record("in block", chance.randbytes(50_000))
    )
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(make_response_record("first", MESSAGE)) + large_record[:40_000]
    )
    (tmp_path / "b.warc").write_bytes(
        make_response_record("second", MESSAGE)
        + make_response_record("in head", MESSAGE)[:70]
    )
    records_df = warc.read_archives(
        warc.list_archives(spark, str(tmp_path)), str(tmp_path)
    )
    expected_problems = {
        "first": None,
        "in block": "cut_off",
        "second": None,
        "in head": "cut_off",
    }
    assert collect_sorted(records_df, "record_id", "problem") == sorted(
        expected_problems.items()
    )


def test_non_chunked_body_is_returned_unchanged():
    assert (
        warc_format.extract_http_payload(
            b"HTTP/1.1 200 OK\r\nX-Note: chunked\r\n\r\n3\r\nabc"
        )
        == b"3\r\nabc"
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = warc.write_archives(
        spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path)
    )
    assert (
        warc.build_page_index(warc.read_archives(archives_df, str(tmp_path))).collect()
        == list(tmp_path.iterdir())
        == []
    )


def test_sample_pages_round_trip(spark, sample_dir):
    pages = read_stored_rows(sample_dir, "pages", "page_id", "html")
    index = collect_sorted(
        queries.archived_pages(spark, sample_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
        "problem",
    )
    assert index == sorted(
        (page_id, len(html.encode()), digest(html), None) for page_id, html in pages
    )
