"""Token counting for SentencePiece BPE models, using vectorised merges over ragged arrays.

The distinct pre-tokens of a batch of texts are flattened into one symbol array. Each round merges the lowest-ranked
pair of every pre-token at once. Pre-tokens with no mergeable pair left are counted and removed from the array.
"""

import heapq
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from spindlewatch.llm.corpus import coalesce_empty
from spindlewatch.llm.words import (
    Words,
    lengths_to_bounds,
    list_sums,
    iter_text_slices,
    utf8_bytes,
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# A symbol is either a code point or, for a multi-character piece, this offset plus the piece id.
_FIRST_PIECE = sys.maxunicode + 1
_NO_MERGE = 2**30
# Vectorised merging takes one round per merge, so the rare pre-tokens longer than this use a heap instead.
_MAX_VECTORISED_LENGTH = 256
_MODEL_PROBE = "  It's <s>a</s>  probe:\tﬁne ① naïve 漢字 \U0001f9ea,\r\n12345 internationalisations   "


class PieceCounter:
    """Counts tokens using the merge table of a BPE model with byte fallback and no normalisation."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        }
        symbols = {
            piece: _FIRST_PIECE + piece_id for piece, piece_id in piece_ids.items()
        }
        symbols |= {
            character: ord(character) for piece in piece_ids for character in piece
        }
        merges = [
            (
                symbols[piece[:split]] << 32 | symbols[piece[split:]],
                -processor.get_score(piece_id),
                symbols[piece],
            )
            for piece, piece_id in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        ]
        pairs, costs, merged = zip(*merges)
        self._pairs = pd.Index(pairs)
        # Looking up an unknown pair returns index -1, which selects the appended sentinel.
        self._ranks = np.append(np.unique(costs, return_inverse=True)[1], _NO_MERGE)
        self._merged = np.array(merged)
        self._characters = np.array(
            [ord(piece) for piece in piece_ids if len(piece) == 1]
        )

        spans_words = any(" " in piece.lstrip(" ") for piece in piece_ids)
        if spans_words or self.count(pa.array([_MODEL_PROBE]))[0] != len(
            processor.encode(_MODEL_PROBE)
        ):
            raise ValueError(
                "Only BPE models with byte fallback, no normalisation and pieces within words are counted"
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        pretokens = _pretokenise(texts)
        lengths = pc.utf8_length(pretokens.vocabulary).to_numpy()
        utf32_data = (
            utf8_bytes(pretokens.vocabulary)[0].tobytes().decode().encode("utf-32-le")
        )
        symbols = np.frombuffer(utf32_data, "<u4").astype(np.int64)
        bounds = lengths_to_bounds(lengths)

        counts = np.zeros(len(lengths), np.int64)
        is_short = lengths <= _MAX_VECTORISED_LENGTH
        counts[is_short] = self._count_in_rounds(
            symbols[is_short.repeat(lengths)], lengths[is_short]
        )
        for index in np.flatnonzero(~is_short):
            counts[index] = self._count_by_heap(
                symbols[bounds[index] : bounds[index + 1]]
            )
        return pretokens.total(counts)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _tokens(self, symbols: np.ndarray) -> np.ndarray:
        """Return the token count of each symbol: 1 for a vocabulary piece, else its UTF-8 length (byte fallback)."""
        is_piece = (symbols >= _FIRST_PIECE) | np.isin(
            symbols, self._characters, kind="table"
        )
        return np.where(is_piece, 1, 1 + np.digitize(symbols, (0x80, 0x800, 0x10000)))

    def _count_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        bounds = lengths_to_bounds(lengths)
        # Merge table index for each symbol paired with the next one.
        merges = self._find(symbols, np.roll(symbols, -1))
        merges[bounds[1:] - 1] = -1
        while len(active):
            best_merges = np.minimum.reduceat(
                self._ranks[merges] << 32 | np.arange(len(symbols)), bounds[:-1]
            )
            can_merge = best_merges >> 32 < _NO_MERGE
            keep = can_merge.repeat(lengths)
            counts[active[~can_merge]] = list_sums(
                self._tokens(symbols[~keep]), lengths_to_bounds(lengths[~can_merge])
            )

            positions = best_merges[can_merge] & 0xFFFFFFFF
            symbols[positions], keep[positions + 1] = (
                self._merged[merges[positions]],
                False,
            )
            offsets = positions - bounds[:-1][can_merge]
            symbols = symbols[keep]
            merges = merges[keep]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
            bounds = lengths_to_bounds(lengths)

            positions = bounds[:-1] + offsets
            merges[positions] = -1
            stale_positions = np.concatenate(
                [positions[offsets > 0] - 1, positions[offsets < lengths - 1]]
            )
            merges[stale_positions] = self._find(
                symbols[stale_positions], symbols[stale_positions + 1]
            )
        return counts

    def _count_by_heap(self, pretoken: np.ndarray) -> int:
        """Count the tokens of one pre-token in O(n log n), using the same merge order as ``_count_in_rounds``."""
        symbols, end = pretoken.tolist(), len(pretoken)
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int, right: int) -> None:
            if (
                left >= 0
                and right < end
                and (pair := symbols[left] << 32 | symbols[right]) in self._pairs
            ):
                merge = self._pairs.get_loc(pair)
                heapq.heappush(
                    heap,
                    (
                        int(self._ranks[merge]),
                        left,
                        right,
                        symbols[left],
                        symbols[right],
                        merge,
                    ),
                )

        for position in range(end):
            push_candidate(position, position + 1)
        while heap:
            _, left, right, *expected_symbols, merge = heapq.heappop(heap)
            if expected_symbols == [symbols[left], symbols[right]]:
                symbols[left], symbols[right] = int(self._merged[merge]), None
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_candidate(prev_index[left], left)
                push_candidate(left, next_index[left])
        return self._tokens(
            np.array([symbol for symbol in symbols if symbol is not None])
        ).sum()


def _pretokenise(texts: pa.Array) -> Words:
    """Prefix each non-empty text with a space and split before every run of spaces; no piece spans these splits."""
    prefixed = pc.utf8_replace_slice(
        pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
    )
    data, bounds = utf8_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    pretokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = pretokens.dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(offsets, bounds)
    )


def count_tokens(documents: DataFrame, model: bytes) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` (matching SentencePiece) per row, without a shuffle.

    No BOS or EOS token is added, and special token strings are treated as plain text. Null or empty texts have
    zero tokens, long texts are not truncated, null and duplicate ids pass through, and other columns are
    ignored. Empty input returns an empty result.
    """
    counter = PieceCounter(model)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = counter.count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    texts = documents.select(documents["doc_id"].cast("long"), coalesce_empty("text"))
    return texts.mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
