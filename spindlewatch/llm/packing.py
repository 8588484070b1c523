"""Pack documents into fixed-capacity training sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so the search only needs the length histogram, which has at most
``capacity`` rows regardless of corpus size. It produces a single packing plan for the corpus, and each piece is
assigned a position in that plan by its rank among pieces of the same length.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from spindlewatch.llm.corpus import coalesce_empty
from spindlewatch.llm.encoding import make_batch_encoder
from spindlewatch.llm.words import lengths_to_bounds, list_parent_indices
from spindlewatch.operators.reshape import create_small_df
from spindlewatch.session import shuffle_partitions
from spindlewatch.sources.storage import store

SEQUENCE_TOKENS = 2048

_PLACE_COLUMNS = ("sequence_id", "offset")
# A run assigns pieces of one length with ranks in [first_rank, end_rank) to the sequences of one pattern.
_RUN_SCHEMA = "run_length long, first_rank long, end_rank long, first_sequence long, uses long, first_offset long"


def split_into_pieces(
    documents: DataFrame,
    vocabulary: bytes,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split those over ``capacity`` into full pieces plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids_crc32``
    (over the ids as little-endian uint32) and, if ``with_ids``, ``token_ids``. Null or empty text yields one piece
    containing only ``eos_id``. Rows are split independently, even with null or duplicate ids; other columns are
    ignored.
    """
    encode = make_batch_encoder(documents.sparkSession, vocabulary, eos_id)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, bounds in encode(batches):
            first_piece = lengths_to_bounds(-(-np.diff(bounds) // capacity))
            doc_indices = list_parent_indices(first_piece)
            piece_indices = np.arange(len(doc_indices)) - first_piece[doc_indices]
            piece_bounds = np.append(
                bounds[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_bounds),
                "ids_crc32": list(
                    map(zlib.crc32, np.split(token_ids, piece_bounds[1:-1]))
                ),
            }
            if with_ids:
                columns["token_ids"] = pa.ListArray.from_arrays(
                    piece_bounds, token_ids.view(np.int32)
                )
            yield pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    texts = documents.select(documents["doc_id"].cast("long"), coalesce_empty("text"))
    return texts.mapInArrow(
        split_batches, schema + (", token_ids array<int>" if with_ids else "")
    )


def find_best_fill(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts by length that best fill ``capacity``, preferring lengths earlier in ``histogram``.

    Solves bounded subset sum with a bitset: bit s of ``reachable`` is set if some of the pieces seen so far sum to s.
    Pieces of each length are added in groups of 1, 2, 4 and so on (binary decomposition), which can form any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in histogram.items():
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            steps.append((length, group_size, reachable))
            reachable = (reachable | reachable << length * group_size) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (piece counts by length, number of sequences) pairs that together cover the histogram.

    Each pattern starts with the longest remaining piece, which is the hardest to place later, and is filled with
    minimum slack. A pattern remains optimal while enough pieces are left, so all its repeats are allocated at once.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = find_best_fill(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def _generate_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan_patterns(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * repeats, sequence_id, count, offset
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length: the rank within a salt bucket (``lane``) plus that bucket's offset."""
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("lane")) - col(
        "count"
    )
    salt_offsets = (
        pieces.groupBy("length", "lane")
        .count()
        .select("length", "lane", offset.alias("earlier"))
    )
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked = pieces.withColumn("in_lane", local_rank).join(
        salt_offsets.hint("merge"), ["length", "lane"]
    )
    return ranked.withColumn("rank", col("earlier") + col("in_lane"))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and in-sequence ``offset``, both gapless from 0, to the output of ``split_into_pieces``.

    Existing columns with those names are replaced. Duplicate rows each get their own position, and the placement
    of equal-length pieces depends on the input partitioning. Empty input yields no rows.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop(*_PLACE_COLUMNS)
    # Salt to spread skewed lengths across all tasks. Store the result so that every consumer sees the same salts.
    salt = pmod(
        xxhash64("doc_id", "piece", spark_partition_id()),
        lit(shuffle_partitions(spark)),
    )
    salted = store(
        pieces.select(struct("*").alias("row"), "length", salt.alias("lane"))
    )
    clamped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    histogram = dict(salted.groupBy(clamped_length).count().collect())
    if 0 in histogram or capacity + 1 in histogram:
        raise ValueError(f"Every piece must hold between 1 and {capacity} tokens")

    # Each pattern at least halves the remaining count of one length, so the plan's size is bounded by the capacity.
    runs = broadcast(
        create_small_df(spark, _generate_runs(histogram, capacity), _RUN_SCHEMA)
    )
    assigned = _rank_within_length(salted).join(
        runs, expr("length = run_length AND rank >= first_rank AND rank < end_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV uses AS sequence_id",
        "first_offset + (rank - first_rank) % uses * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.token_ids) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
