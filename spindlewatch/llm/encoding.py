"""Encode texts as token ids using a vocabulary from the ``tokenizers`` library."""

import os
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spindlewatch.llm.words import lengths_to_bounds, split_words, iter_text_slices

ID_TYPE = np.dtype("<u4")

# A record batch, its token ids as a ragged array, and that array's row offsets.
EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]

_SLICE_BYTES = 6 << 20
_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 500
_SPACING_PROBE = " It's  a\tprobe,\n\nwith 12\r\nkinds \x0b of\x0cspace. "


def read_vocabulary(name: str, tokenizer_dir: str | None = None) -> bytes:
    """Read a tokenizer file from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``). Tasks get its bytes, not its path."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()


class Encoder:
    """Encodes whole texts without special tokens, truncation or padding.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each distinct word is
    then tokenized once and cached, which is several times faster than encoding the full text.
    """

    def __init__(self, vocabulary: bytes):
        self._tokenizer = Tokenizer.from_buffer(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token for word in _SPACING_PROBE.split() for token in self._ids(word)
        ]
        self._drops_space = self._ids(_SPACING_PROBE) == per_word_ids
        self._forget()

    @property
    def largest_id(self) -> int:
        """The largest id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return a ragged array of ids and its offsets."""
        if self._drops_space:
            words = split_words(texts)
            id_lists = self._recall(words.vocabulary).take(words.codes)
            text_bounds = words.bounds
        else:
            id_lists = pa.array(
                [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.uint32())
            )
            text_bounds = np.arange(len(texts) + 1)
        bounds = id_lists.offsets.to_numpy()[text_bounds]
        return np.insert(
            id_lists.values.to_numpy(), bounds[1:], end_id
        ), bounds + np.arange(len(bounds))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode many words in one tokenizer call, using token offsets to map tokens back to words."""
        encoded = self._tokenizer.encode(
            " ".join(words.to_pylist()), add_special_tokens=False
        )
        token_starts = np.fromiter(map(itemgetter(0), encoded.offsets), np.int64)
        bounds = np.searchsorted(
            token_starts, lengths_to_bounds(pc.utf8_length(words).to_numpy() + 1)
        )
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), pa.array(encoded.ids, pa.uint32())
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        if self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        words = words.cast(pa.large_string())
        # Probing the smaller set is faster; cached words that were not requested map to a trailing dummy entry.
        word_idx = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[word_idx] = np.arange(len(word_idx))
        is_miss = cache_idx[:-1] < 0
        misses, cache_idx[:-1][is_miss] = words.filter(is_miss), len(
            word_idx
        ) + np.arange(is_miss.sum())
        new_ids = (
            self._encode_words(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known_words = pa.concat_arrays([self._known_words, misses])
        return self._known_ids.take(cache_idx[:-1])


def make_batch_encoder(
    spark: SparkSession, vocabulary: bytes, end_id: int
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[EncodedBatch]]:
    """Return a function that encodes the ``text`` column of a task's batches, one slice at a time.

    A Python worker reuses its copy of a broadcast variable across tasks, so storing the encoder there preserves
    the word cache until the worker moves on to other work.
    """
    broadcast = spark.sparkContext.broadcast({"vocabulary": vocabulary})

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        for batch in iter_text_slices(batches, _SLICE_BYTES):
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = Encoder(broadcast.value["vocabulary"])
            yield batch, *broadcast.value["encoder"].encode(batch["text"], end_id)

    return encode
