"""Test the best-fill search against brute force, and packed sequences against the documents' token IDs."""

import random
import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from spindlewatch.llm.encoding import read_vocabulary
from spindlewatch.llm.jobs import TRAINING_VOCABULARY
from spindlewatch.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    find_best_fill,
    pack_pieces,
    plan_patterns,
)
from tests.llm.support import (
    document,
    create_test_df,
    edge_case_documents,
    generate_text,
    sorted_tuples,
)

VOCABULARY = read_vocabulary(TRAINING_VOCABULARY)


def total_tokens(histogram):
    return sum(length * count for length, count in histogram.items())


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 90),
)
@settings(deadline=None, database=None)
def test_best_fill_minimizes_unused_capacity(histogram, capacity):
    best_fill = find_best_fill(histogram, capacity)
    totals = (
        total_tokens(dict(zip(histogram, counts)))
        for counts in product(*(range(n + 1) for n in histogram.values()))
    )
    assert best_fill <= Counter(histogram)
    assert total_tokens(best_fill) == max(
        total for total in totals if total <= capacity
    )


def test_plan_outperforms_best_fit_decreasing():
    """Placing the longest pieces first would pack both length-3 pieces together and require a third sequence."""
    assert list(plan_patterns({3: 2, 2: 4}, 7)) == [({3: 1, 2: 2}, 2)]


def test_plan_for_billions_of_pieces_is_compact_and_near_optimal():
    rng = random.Random(0)
    histogram = {
        length: int(rng.uniform(0.5, 1) * 1e11 / (length + 200))
        for length in range(1, 2049)
    }
    plan = list(plan_patterns(histogram, 2048))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert total_tokens(pattern) <= 2048
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )

    assert packed_counts == histogram and len(plan) < 3 * 2048
    assert sum(repeats for _, repeats in plan) < 1.0001 * total_tokens(histogram) / 2048


def test_sequences_contain_every_token_exactly_once(strained_spark):
    rows = (
        edge_case_documents()
        + [document(n, generate_text(n, n)) for n in range(90)]
        + [document(500, "a " * 127)] * 40
    )
    rows += [document(501, "a " * 128)]
    pieces_df = split_into_pieces(
        create_test_df(strained_spark, rows), VOCABULARY, 0, 128
    )
    packed_df = pack_pieces(
        pieces_df.withColumns({"offset": lit("stale"), "rank": lit("extra")}), 128
    )

    tokenizer = Tokenizer.from_buffer(VOCABULARY)
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), 128)):
            piece_tokens = token_ids[start : start + 128]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    checksum,
                    piece_tokens,
                    "extra",
                )
            )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)
    sequences = defaultdict(list)
    assert sorted_tuples(piece[:7] for piece in pieces) == sorted_tuples(expected)

    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(piece.length for piece in pieces) / 128 + 2
    for sequence in assemble_sequences(packed_df).collect():
        sequence_pieces = sequences[sequence.sequence_id]
        assert sequence.offsets == [
            0,
            *accumulate(piece.length for piece in sequence_pieces[:-1]),
        ]
        assert (
            sequence.token_ids
            == [token for piece in sequence_pieces for token in piece.token_ids]
            and len(sequence.token_ids) <= 128
        )


def test_accepts_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(split_into_pieces(create_test_df(spark, []), VOCABULARY, 0)).count()
        == 0
    )
    with pytest.raises(ValueError, match="between 1 and 4 tokens"):
        pack_pieces(
            split_into_pieces(
                create_test_df(spark, [document(1, "a b c d e")]), VOCABULARY, 0
            ),
            4,
        )
