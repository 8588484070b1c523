"""Read and write token ids as length-delimited, checksummed records, with an offset index for random access.

A folder contains the shard files ``NAME.tfrecord`` and ``NAME.index``, and a ``manifest.parquet`` listing the shards.
A record's payload is the doc_id (int64), a non-null flag (one byte), the token id width in bytes (one byte: 2 if the
vocabulary fits, else 4) and the token ids. An index entry is a record's offset, size and token count, as three int64
values. All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from spindlewatch.llm.corpus import coalesce_empty
from spindlewatch.llm.encoding import ID_TYPE, EncodedBatch, Encoder, make_batch_encoder
from spindlewatch.llm.files import (
    task_attempt_filename,
    create_file,
    open_file,
    read_manifest,
    write_files,
)
from spindlewatch.llm.framing import Crc32c, frame_records, unframe_records
from spindlewatch.llm.words import lengths_to_bounds, slice_by_size
from spindlewatch.session import shuffle_partitions
from spindlewatch.sources.storage import qualify_path

_HEADER_FORMAT = "<q?B"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_ENTRY = np.dtype([("offset", "<i8"), ("size", "<i8"), ("n_tokens", "<i8")])
_ENTRIES_PER_READ = 10_000
_MANIFEST_SCHEMA = "shard string, n_records long, n_tokens long"


class CorruptRecordError(ValueError):
    """Raised when a record or index fails length or checksum validation."""


def _write_shard(
    encode: Callable[..., Iterator[EncodedBatch]],
    id_bytes: int,
    folder: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoded_batches = encode(batches)
    if (first_batch := next(encoded_batches, None)) is None:
        return
    crc, shard = Crc32c(), task_attempt_filename()
    n_records = n_tokens = 0
    with create_file(f"{folder}/{shard}.tfrecord") as data_file, create_file(
        f"{folder}/{shard}.index"
    ) as index_file:
        for batch, token_ids, bounds in chain([first_batch], encoded_batches):
            ids = token_ids.astype(f"<u{id_bytes}")
            payloads = [
                struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, id_bytes)
                + ids[start:stop].tobytes()
                for doc_id, (start, stop) in zip(
                    batch["doc_id"].to_pylist(), pairwise(bounds)
                )
            ]
            records = frame_records(payloads, crc)
            entries = np.zeros(len(records), _INDEX_ENTRY)
            entries["size"], entries["n_tokens"] = list(map(len, records)), np.diff(
                bounds
            )
            entries["offset"] = (
                data_file.tell() + lengths_to_bounds(entries["size"])[:-1]
            )
            data_file.write(b"".join(records))
            index_file.write(entries.tobytes())
            n_records, n_tokens = n_records + len(records), n_tokens + len(ids)
    yield pa.record_batch(
        {"shard": [shard], "n_records": [n_records], "n_tokens": [n_tokens]}
    )


def write_token_records(
    documents: DataFrame, folder: str, vocabulary: bytes, end_id: int
) -> None:
    """Encode each text in full, append ``end_id``, and write one record per row in ascending ``doc_id`` order.

    Each range partition is streamed to one shard. A null or empty text encodes to just ``end_id``. Null ids sort
    first, rows with duplicate ids are all written, ordered by text hash, and other columns are ignored.
    Empty input produces an empty manifest.
    """
    id_bytes = 2 if max(Encoder(vocabulary).largest_id, end_id) < 1 << 16 else 4
    texts = documents.select(documents["doc_id"].cast("long"), coalesce_empty("text"))
    # Use the input partition id as the final tiebreaker so that even identical rows can be spread across shards.
    keyed = texts.withColumns(
        {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = ["doc_id", "text_hash", "origin"]
    ordered = (
        keyed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    encode = make_batch_encoder(documents.sparkSession, vocabulary, end_id)
    write_files(
        ordered, folder, partial(_write_shard, encode, id_bytes), _MANIFEST_SCHEMA
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record: ``file``, ``offset``, ``size`` and ``start`` (its token offset across all shards)."""
    folder_uri = qualify_path(spark, folder)

    def read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            stem = f"{folder_uri}/{shard['shard']}"
            start = shard["start"]
            with open_file(f"{stem}.index") as index_file:
                if index_file.size() != shard["n_records"] * _INDEX_ENTRY.itemsize:
                    raise CorruptRecordError(
                        f"{stem}.index does not hold {shard['n_records']} entries"
                    )
                while chunk := index_file.read(
                    _ENTRIES_PER_READ * _INDEX_ENTRY.itemsize
                ):
                    entries = np.frombuffer(chunk, _INDEX_ENTRY)
                    starts = start + lengths_to_bounds(entries["n_tokens"])
                    columns = {
                        "offset": entries["offset"],
                        "size": entries["size"],
                        "start": starts[:-1],
                    }
                    yield pa.record_batch(
                        {"file": pa.repeat(f"{stem}.tfrecord", len(entries)), **columns}
                    )
                    start = starts[-1]

    # The manifest has only one row per shard, so an unpartitioned window is cheap.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shards = read_manifest(spark, folder, _MANIFEST_SCHEMA).withColumn(
        "start", token_offset
    )
    repartitioned = shards.repartition(shuffle_partitions(spark))
    return repartitioned.mapInArrow(
        read_entries, "file string, offset long, size long, start long"
    )


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Return the index in a seeded pseudorandom order. Only index rows are shuffled, not the token data."""
    return index.orderBy(xxhash64("start", lit(seed)))


def _fetch_records(entries: pa.RecordBatch) -> list[bytes]:
    """Fetch the records for a batch of index entries, opening each file once and coalescing adjacent reads."""
    files = entries["file"].dictionary_encode()
    offsets = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    file_ids = files.indices.to_numpy()
    records = [b""] * len(entries)
    rows_by_file = np.split(
        np.lexsort((offsets, file_ids)), np.bincount(file_ids).cumsum()[:-1]
    )
    for path, rows in zip(files.dictionary.to_pylist(), rows_by_file):
        gaps = np.flatnonzero(np.diff(offsets[rows]) != sizes[rows[:-1]]) + 1
        with open_file(path) as data_file:
            for contiguous_rows in np.split(rows, gaps):
                bounds = lengths_to_bounds(sizes[contiguous_rows])
                chunk = data_file.read_at(bounds[-1], offsets[contiguous_rows[0]])
                for row, (start, end) in zip(contiguous_rows, pairwise(bounds)):
                    records[row] = chunk[start:end]
    return records


def _read_records(
    with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    crc = Crc32c()
    for entries in chain.from_iterable(
        slice_by_size(batch, batch["size"].to_numpy()) for batch in batches
    ):
        doc_ids, sequences = [], []
        for row, payload in enumerate(unframe_records(_fetch_records(entries), crc)):
            if payload is None:
                raise CorruptRecordError(
                    f"Damaged record at byte {entries['offset'][row]} of {entries['file'][row]}"
                )
            doc_id, has_id, id_bytes = struct.unpack_from(_HEADER_FORMAT, payload)
            doc_ids.append(doc_id if has_id else None)
            sequences.append(
                np.frombuffer(payload, f"<u{id_bytes}", offset=_HEADER_BYTES).astype(
                    ID_TYPE
                )
            )
        columns = {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": entries["start"],
            "n_tokens": list(map(len, sequences)),
            "ids_crc32": list(map(zlib.crc32, sequences)),
        }
        if with_ids:
            columns["token_ids"] = pa.array(
                [ids.view(np.int32) for ids in sequences], pa.list_(pa.int32())
            )
        yield pa.record_batch(columns)


def read_token_records(index: DataFrame, with_ids: bool = True) -> DataFrame:
    """Read the records for any subset of index rows, preserving row order. A corrupt record fails the read.

    Returns ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` (computed over the ids as little-endian uint32) and,
    if ``with_ids`` is set, ``token_ids``.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", token_ids array<int>" if with_ids else ""
    )
    return index.select("file", "offset", "size", "start").mapInArrow(
        partial(_read_records, with_ids), schema
    )
