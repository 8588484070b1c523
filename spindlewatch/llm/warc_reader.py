"""Read WARC archives and reassemble segmented records, including those that span files.

Each file is streamed by one task. Only segments are shuffled, keyed by their origin record id; unsegmented
records are decoded without a shuffle.
"""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    expr,
    length,
    lit,
    lpad,
    regexp_extract_all,
    sha1,
    transform,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spindlewatch.llm.files import open_file, read_manifest
from spindlewatch.llm.warc_format import (
    MalformedArchiveError,
    extract_http_payload,
    parse_records,
)
from spindlewatch.llm.warc_writer import MANIFEST_SCHEMA, PAGE_ID_FIELD
from spindlewatch.operators.reshape import alias_columns
from spindlewatch.session import shuffle_partitions
from spindlewatch.sources.storage import qualify_path, store

# Map each column name to the WARC header field it is read from.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "declared_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": PAGE_ID_FIELD.lower(),
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_FIELDS = _TEXT_FIELDS | _NUMBER_FIELDS
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(_FIELDS, pa.string()) | {"block": pa.binary(), "problem": pa.string()}
)
_HEADER_COLUMNS = (
    "record_type",
    "page_id",
    "url",
    "declared_digest",
    "refers_to_record",
)
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BATCH_BYTES = 4 << 20
_BATCH_RECORDS = 10_000
# Errors that indicate corrupt data. Any other read error fails the task so that Spark retries it.
_CORRUPTION_ERRORS = (MalformedArchiveError, gzip.BadGzipFile, zlib.error, EOFError)


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fully qualified path of each ``file`` that ``write_archives`` committed to a folder."""
    return read_manifest(spark, folder, MANIFEST_SCHEMA).select(
        concat(lit(f"{qualify_path(spark, folder)}/"), "file").alias("file")
    )


def _read_file_records(path: str) -> Iterator[dict]:
    with io.BufferedReader(open_file(path), _BATCH_BYTES) as file:
        try:
            for fields, block in parse_records(
                gzip.open(file) if path.endswith(".gz") else file
            ):
                yield {name: fields.get(field) for name, field in _FIELDS.items()} | {
                    "block": block
                }
        except _CORRUPTION_ERRORS as error:
            yield {"block": b"", "problem": f"{path}: {error}"}


def _scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in (
        record
        for batch in batches
        for file in batch["file"]
        for record in _read_file_records(file.as_py())
    ):
        buffer.append(record)
        buffered_bytes += len(record["block"])
        if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def read_records(files: DataFrame) -> DataFrame:
    """Read the raw records of each ``file``, which can be a ``.warc`` or ``.warc.gz`` from any writer.

    A truncated or corrupt file yields its valid records up to that point, followed by a row with ``problem`` set.
    """
    repartitioned = files.select("file").repartition(
        shuffle_partitions(files.sparkSession)
    )
    records = repartitioned.mapInArrow(_scan_files, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumns(
        {name: col(name).try_cast("long") for name in _NUMBER_FIELDS}
    )


def reassemble_segments(records: DataFrame) -> DataFrame:
    """Concatenate each record's segments in segment order; each group collects only one record's segments.

    Identical segments are deduplicated. If segments are missing or conflicting, or their lengths do not sum to
    the declared total, the record has ``problem`` set and a null ``block``.
    """
    is_segment = expr("segment IS NOT NULL OR origin_id IS NOT NULL")
    by_origin = records.where(is_segment).groupBy(
        coalesce("origin_id", "record_id").alias("record_id")
    )
    header_aggs = {
        name: f"max({name}) FILTER (WHERE origin_id IS NULL)"
        for name in _HEADER_COLUMNS
    }
    parts = "array_distinct(sort_array(collect_list(struct(segment, block))))"
    aggregated = by_origin.agg(
        *alias_columns(**header_aggs, parts=parts, total_length="max(total_length)")
    )
    problem = """CASE
        WHEN total_length IS NULL OR parts.segment != sequence(1L, size(parts)) THEN 'missing or conflicting segments'
        WHEN aggregate(parts, 0L, (sum, part) -> sum + length(part.block)) != total_length THEN 'wrong total length'
    END"""
    # array_join only accepts strings; casting between binary and string preserves the bytes.
    block = "if(problem IS NULL, binary(array_join(cast(parts.block AS array<string>), '')), null)"
    reassembled = aggregated.withColumn("problem", expr(problem)).withColumn(
        "block", expr(block)
    )
    columns = ("record_id", *_HEADER_COLUMNS, "block", "problem")
    return (
        records.where(~is_segment).select(*columns).union(reassembled.select(*columns))
    )


def _decode_payload(message: bytes | None) -> dict:
    try:
        return {"payload": None if message is None else extract_http_payload(message)}
    except MalformedArchiveError as error:
        return {"problem": str(error)}


def _base32_sha1(payload: Column) -> Column:
    """Compute the Base32 SHA-1 digest, converting each group of 10 hex digits to 8 Base32 digits."""
    groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS)


def read_captures(files: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, plus a row with ``problem`` set for each unreadable section.

    Columns: ``record_id``, ``record_type``, ``page_id``, ``url``, ``declared_digest``, ``refers_to_record`` and, for
    valid responses, the de-chunked ``payload`` and its ``payload_digest``, which is verified against the
    declared digest. Empty input returns an empty result.
    """

    @arrow_udf("struct<payload: binary, problem: string>")
    def decode(messages: pa.Array) -> pa.Array:
        decoded = [_decode_payload(message) for message in messages.to_pylist()]
        return pa.array(
            decoded, pa.struct({"payload": pa.binary(), "problem": pa.string()})
        )

    records = reassemble_segments(read_records(files)).where(
        "record_type IN ('response', 'revisit') OR problem IS NOT NULL"
    )
    decoded = records.withColumn(
        "decoded", decode(expr("if(record_type = 'response', block, null)"))
    )
    with_digest = decoded.withColumn(
        "payload_digest", _base32_sha1(col("decoded.payload"))
    )
    mismatch = "startswith(declared_digest, 'sha1:') AND upper(substr(declared_digest, 6)) != payload_digest"
    problem = f"coalesce(problem, decoded.problem, if({mismatch}, 'wrong payload digest', null)) AS problem"
    return with_digest.selectExpr(
        "record_id", *_HEADER_COLUMNS, "decoded.payload", "payload_digest", problem
    )


def capture_inventory(captures: DataFrame) -> DataFrame:
    """Summarise each capture, resolving revisits to their original responses.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``problem``.
    A revisit takes its size and digest from the referenced response, and ``refers_to`` is that response's page_id.
    """
    metadata = store(
        captures.withColumn("payload_bytes", length("payload").cast("long")).drop(
            "payload"
        )
    )
    responses = metadata.where(
        "record_type = 'response' AND problem IS NULL"
    ).selectExpr(
        "record_id AS refers_to_record",
        "struct(page_id, payload_bytes, payload_digest) AS original",
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = store(responses.dropDuplicates(["refers_to_record"]))
    revisits = metadata.where(is_revisit).join(originals, "refers_to_record", "left")
    return revisits.unionByName(
        metadata.where(~is_revisit), allowMissingColumns=True
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "if(record_type = 'revisit' AND original IS NULL, 'revisited response not found', problem) AS problem",
    )
