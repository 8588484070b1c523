"""Word, character and line statistics for each text."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from spindlewatch.llm.words import (
    Words,
    list_sums,
    list_parent_indices,
    split_words,
    iter_text_slices,
    utf8_bytes,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_digits",
    "n_capital_words",
)

_SYMBOLS = b"#*$%&|<>"
_DIGITS = b"0123456789"


def _count_characters(words: Words, characters: bytes) -> np.ndarray:
    data, bounds = utf8_bytes(words.vocabulary)
    return words.total(
        list_sums(np.isin(np.arange(256), list(characters))[data], bounds)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a repeated trigram.

    Trigram ids are collision-free: (text, bigram) is factorised first, then combined with the third word.
    """
    text_ids = list_parent_indices(words.bounds)
    codes = words.codes
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids, _ = pd.factorize(
        (text_ids[starts] * vocab_size + codes[starts]) * vocab_size + codes[starts + 1]
    )
    repeated_starts = starts[
        pd.Index(bigram_ids * vocab_size + codes[starts + 2]).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return list_sums(is_repeated, words.bounds)


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    bounds = line_lists.offsets.to_numpy()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_duplicate = pd.Index(
        list_parent_indices(bounds) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return {
        "n_lines": list_sums(has_word, bounds),
        "n_dup_lines": list_sums(has_word & is_duplicate, bounds),
    }


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    return _count_lines(texts) | {
        "n_words": np.diff(words.bounds),
        "word_chars": words.total(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": _count_characters(words, _SYMBOLS),
        "n_repeat_words": _count_repeated_words(words),
        "n_digits": _count_characters(words, _DIGITS),
        "n_capital_words": words.total(
            pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
        ),
    }


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the ``STATISTICS`` columns.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts
    the characters ``#*$%&|<>``. Lines are split on line feeds and blank lines are ignored; ``n_dup_lines`` counts
    duplicates of an earlier line. ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    """

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            counts = _compute_statistics(batch["text"])
            others = batch.drop_columns("text")
            yield pa.record_batch(
                [*others.columns, *map(counts.get, STATISTICS)],
                [*others.schema.names, *STATISTICS],
            )

    stat_fields = [StructField(name, LongType()) for name in STATISTICS]
    return texts.mapInArrow(
        compute_batch_statistics, StructType([*texts.drop("text").schema, *stat_fields])
    )
