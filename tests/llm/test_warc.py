"""Test lossless WARC round trips, segment reassembly and error reporting for malformed records."""

import base64
import gzip
import hashlib

import pytest

from spindlewatch.llm.warc_format import (
    MalformedArchiveError,
    extract_http_payload,
    parse_records,
)
from spindlewatch.llm.warc_reader import (
    list_archive_files,
    capture_inventory,
    read_captures,
)
from spindlewatch.llm.warc_writer import ArchiveSettings, write_archives
from spindlewatch.operators.reshape import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    PAGES,
    create_test_df,
    generate_text,
    sorted_tuples,
)

CHUNKED_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"5;note=x\r\n\xff\x00llo\r\nA\r\n\r\n0\r\n\r\nend\r\n0\r\nTrailer: yes\r\n\r\n"
)
PAYLOAD = b"\xff\x00llo\r\n0\r\n\r\nend"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_page_rows():
    bodies = [
        *EDGE_CASE_TEXTS,
        "WARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n",
        "é" * 5000,
        generate_text(1, 20_000),
        "é" * 5000,
    ]
    rows = [
        (page_id, f"http://example.org/{page_id} é\r\nWARC-Type: x", html)
        for page_id, html in enumerate(bodies)
    ]
    rows += [(100 + i, None, "one") for i in range(30)]
    return [
        *rows,
        rows[5],
        (None, None, "one"),
        (None, None, "nameless"),
        (4, None, "reused id"),
    ]


def expected_inventory(rows, min_bytes):
    page_id_by_payload = {}
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        if payload in page_id_by_payload and len(payload) >= min_bytes:
            yield page_id, len(payload), digest(payload), "revisit", page_id_by_payload[
                payload
            ], None
        else:
            page_id_by_payload[payload] = page_id
            yield page_id, len(payload), digest(payload), "response", None, None


@pytest.mark.parametrize(
    ("session", "min_bytes"), [("spark", 0), ("strained_spark", 4)]
)
def test_pages_round_trip_with_chunking_segmentation_and_small_files(
    request, tmp_path, session, min_bytes
):
    spark = request.getfixturevalue(session)
    settings = ArchiveSettings(min_bytes, 333, 1001, 5000)
    write_archives(
        create_test_df(spark, make_page_rows(), PAGES), str(tmp_path), settings
    )
    captures_df = read_captures(list_archive_files(spark, str(tmp_path)))

    assert sorted_tuples(capture_inventory(captures_df)) == sorted_tuples(
        expected_inventory(make_page_rows(), min_bytes)
    )
    payloads = {
        row.payload for row in captures_df.filter("record_type = 'response'").collect()
    }
    assert payloads == {(html or "").encode() for *_, html in make_page_rows()}
    records = [
        (path, headers)
        for path in tmp_path.glob("*.warc.gz")
        for headers, _ in parse_records(gzip.open(path))
    ]
    assert len({headers["warc-record-id"] for _, headers in records}) == len(records)
    assert (
        len(
            {
                path
                for path, headers in records
                if headers["warc-type"] == "continuation"
            }
        )
        > 5
    )


def make_segment_record(origin_id, segment_number, block, total_length=None):
    type_and_id = (
        "response\r\nWARC-Record-ID:"
        if segment_number == 1
        else "continuation\r\nWARC-Segment-Origin-ID:\r\n"
    )
    type_and_id = f"{type_and_id} {origin_id}"
    header = f"WARC/1.0\r\nwarc-type: {type_and_id}\r\nWARC-Segment-Number: {segment_number}\r\nContent-Length: {len(block)}\r\n"
    return (
        (
            header
            + (f"WARC-Segment-Total-Length: {total_length}\r\n" if total_length else "")
            + "\r\n"
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_reassembles_unordered_segments_across_files_and_reports_errors(
    spark, tmp_path
):
    # The records are synthetic, and some are deliberately corrupted.
    def make_segments(origin_id, total_length=len(CHUNKED_RESPONSE)):
        last_segment = make_segment_record(
            origin_id, 3, CHUNKED_RESPONSE[58:], total_length
        )
        return [
            make_segment_record(origin_id, 1, CHUNKED_RESPONSE[:30]),
            make_segment_record(origin_id, 2, CHUNKED_RESPONSE[30:58]),
            last_segment,
        ]

    first, second, third = make_segments("<whole>")
    invalid_segments = [
        *make_segments("<gap>")[::2],
        *make_segments("<open>")[:2],
        *make_segments("<headless>")[1:],
        *make_segments("<long>", 999),
    ]
    bad_digest_record = b"".join(make_segments("<forged>")).replace(
        b"response\r\n", b"response\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
    )
    (tmp_path / "a.warc").write_bytes(
        third + second + b"".join(invalid_segments) + bad_digest_record + first[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(second) + gzip.compress(first))
    files_df = create_small_df(
        spark, [(f"file:{path}",) for path in tmp_path.iterdir()], "file string"
    )
    captures = {row.record_id: row for row in read_captures(files_df).collect()}

    assert (captures["<whole>"].payload, captures["<whole>"].payload_digest) == (
        PAYLOAD,
        digest(PAYLOAD),
    )
    assert "a.warc: Record <whole> is cut short" in captures.pop(None).problem
    assert {record_id: row.problem for record_id, row in captures.items()} == {
        "<whole>": None,
        "<long>": "wrong total length",
        "<forged>": "wrong payload digest",
        **dict.fromkeys(
            ["<gap>", "<open>", "<headless>"], "missing or conflicting segments"
        ),
    }


def test_corrupt_gzip_is_reported_after_reading_valid_records(spark, tmp_path):
    # Simulate corruption with truncated, garbled and non-gzip trailing data.
    gzip_member = gzip.compress(
        make_segment_record("<lost>", 1, CHUNKED_RESPONSE, len(CHUNKED_RESPONSE))
    )
    corrupt_suffixes = {
        "cut": gzip_member[:60],
        "garbled": gzip_member[:10] + b"\xff" * 50,
        "foreign": b"no gzip at all",
    }
    for name, suffix in corrupt_suffixes.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            gzip.compress(
                make_segment_record(name, 1, CHUNKED_RESPONSE, len(CHUNKED_RESPONSE))
            )
            + suffix
        )
    captures = read_captures(
        create_small_df(
            spark, [(f"file:{p}",) for p in tmp_path.iterdir()], "file string"
        )
    ).collect()

    assert {
        row.record_id: row.payload for row in captures if not row.problem
    } == dict.fromkeys(corrupt_suffixes, PAYLOAD)
    reported_files = sorted(
        row.problem.partition(": ")[0] for row in captures if row.problem
    )
    assert reported_files == sorted(f"file:{path}" for path in tmp_path.iterdir())


def test_http_framing():
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n5\r\nplain") == b"5\r\nplain"
    for malformed_response in (
        CHUNKED_RESPONSE[:20],
        CHUNKED_RESPONSE[:60],
        CHUNKED_RESPONSE.replace(b"5;", b"4;"),
        CHUNKED_RESPONSE.replace(b"A\r", b"Z\r"),
    ):
        with pytest.raises(MalformedArchiveError):
            extract_http_payload(malformed_response)


def test_empty_input(spark, tmp_path):
    write_archives(create_test_df(spark, [], PAGES), str(tmp_path))
    assert (
        capture_inventory(
            read_captures(list_archive_files(spark, str(tmp_path)))
        ).count()
        == 0
    )
