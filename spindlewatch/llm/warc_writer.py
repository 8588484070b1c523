"""Write pages to WARC archives as chunked responses, segmenting long records and deduplicating with revisits."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    row_number,
    sha1,
    unhex,
    when,
)

from spindlewatch.llm.files import task_attempt_filename, create_file, write_files
from spindlewatch.llm.warc_format import base32_digest, encode_chunked, pack_record
from spindlewatch.llm.words import slice_by_size
from spindlewatch.operators.joins import Lookup

MANIFEST_SCHEMA = "file string, n_records long"
PAGE_ID_FIELD = "Page-ID"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArchiveSettings:
    """WARC writer settings, with sizes in bytes.

    The writer rolls over to a new file once ``file_bytes`` is reached, even between two segments of a record.
    """

    min_revisit_bytes: int = 0
    chunk_bytes: int = 4 << 10
    segment_bytes: int = 16 << 10
    file_bytes: int = 1 << 30
    captured_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))


def _record_id(*key_parts: object) -> str:
    """Build a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr(key_parts)).urn}>"


def _build_page_records(page: dict, settings: ArchiveSettings) -> Iterator[bytes]:
    date = f"{settings.captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    record_id = _record_id(date, page["sha1"], page["page_id"], page["copy_no"])
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{base32_digest(page['sha1'])}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["is_revisit"]:
        refers_to = _record_id(date, page["sha1"], page["first_page_id"], 1)
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": refers_to,
        }
        yield pack_record(fields | revisit_fields, _HTTP_HEADER)
        return

    block = _HTTP_HEADER + encode_chunked(page["payload"], settings.chunk_bytes)
    segment_bytes = settings.segment_bytes
    yield pack_record(
        fields | {"WARC-Segment-Number": 1 if len(block) > segment_bytes else None},
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield pack_record(continuation_fields, block[start : start + segment_bytes])


def _write_partition(
    settings: ArchiveSettings, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        record
        for batch in batches
        for pages in slice_by_size(
            batch, pc.binary_length(batch["payload"]).fill_null(0).to_numpy()
        )
        for page in pages.to_pylist()
        for record in _build_page_records(page, settings)
    )
    for first_record in records:
        filename = f"{task_attempt_filename()}.warc.gz"
        with create_file(f"{folder}/{filename}") as archive:
            for n_records, record in enumerate(chain([first_record], records), 1):
                archive.write(record)
                if archive.tell() >= settings.file_bytes:
                    break
        yield pa.record_batch({"file": [filename], "n_records": [n_records]})


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings | None = None
) -> None:
    """Write a WARC record for each row (``page_id``, ``url``, ``html``), with the UTF-8 encoded html as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the lowest page_id (nulls
    last) is written as a response and the rest as revisits. The other pages' payloads are dropped before the
    shuffle. If several rows share the lowest page_id, only one becomes the response. Null html becomes an empty
    payload, a null url becomes ``about:blank``, and other columns are ignored. Empty input produces an empty manifest.
    """
    settings = settings or ArchiveSettings()
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), unhex(sha1(payload)).alias("sha1")
    )
    by_hash = hashed_pages.filter(
        length("payload") >= settings.min_revisit_bytes
    ).groupBy("sha1")
    duplicates = by_hash.agg(
        F.min("page_id").alias("first_page_id"), count("*").alias("copies")
    ).filter("copies > 1")

    is_response_candidate = expr("copies IS NULL OR page_id <=> first_page_id")
    joined = Lookup(duplicates, ["sha1"]).attach_to(hashed_pages, "left")
    joined = joined.withColumn("payload", when(is_response_candidate, col("payload")))
    numbered = joined.withColumn(
        "copy_no",
        row_number().over(Window.partitionBy("sha1", "page_id").orderBy("url")),
    )
    records = numbered.withColumn(
        "is_revisit",
        ~is_response_candidate | expr("copies IS NOT NULL AND copy_no > 1"),
    )
    write_files(records, folder, partial(_write_partition, settings), MANIFEST_SCHEMA)
