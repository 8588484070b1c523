"""Naive Bayes language model over hashed byte trigrams, fitted on all labelled documents."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spindlewatch.llm.corpus import coalesce_empty
from spindlewatch.llm.words import list_parent_indices, iter_text_slices, utf8_bytes
from spindlewatch.sources.storage import materialize

# The model stores one float per language and bucket, so this caps its size at 128 MB.
MAX_LANGUAGES = 512
_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_PSEUDO_COUNT = 0.5
# Each byte appears in three overlapping trigrams and would otherwise be counted three times.
_TRIGRAM_WEIGHT = 1 / 3


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each letter-centred trigram. ASCII non-letters count as spaces."""
    padded = pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    data, bounds = utf8_bytes(padded)
    is_letter = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
    letters = np.append(np.where(is_letter, data, ord(" ")), ord(" ")).astype(np.uint32)
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    # Fibonacci hashing: the multiplier is 2 ** 32 divided by the golden ratio.
    buckets = codes[is_letter[1:]] * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
    return list_parent_indices(bounds)[is_letter], buckets.astype(np.intp)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in iter_text_slices(batches):
        for lang in batch["lang"].unique():
            _, buckets = _trigrams(batch["text"].filter(pc.equal(batch["lang"], lang)))
            counts[lang] += np.bincount(buckets, minlength=_BUCKETS)
    for lang, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "count": bucket_counts[nonzero],
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """Trigram model whose ``log_probabilities`` matrix has one row per language (sorted) and one column per bucket."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> "LanguageModel":
        """Fit on the trigram counts of each full ``text`` by ``lang``, ignoring rows with no label or no letters."""
        labelled = documents.filter("lang IS NOT NULL").select(
            "lang", coalesce_empty("text")
        )
        partial_counts = labelled.mapInArrow(
            _count_trigrams, "lang string, bucket long, count long"
        )
        totals = materialize(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
        )
        languages = sorted(
            row.lang for row in totals.select("lang").distinct().take(MAX_LANGUAGES + 1)
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"The documents are labelled with more than {MAX_LANGUAGES} languages"
            )

        totals_table = totals.toArrow()
        counts = np.full((len(languages), _BUCKETS), _PSEUDO_COUNT)
        lang_indices = pc.index_in(
            totals_table["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[lang_indices, totals_table["bucket"].to_numpy()] += totals_table[
            "count"
        ].to_numpy()
        return cls(
            tuple(languages),
            np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32),
        )

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace the non-null ``text`` column with per-language ``log_likelihoods`` (zeros if it has no letters).

        Also adds ``log_background``, the log-likelihood of an unknown language with a uniform trigram distribution.
        """
        broadcast_log_probs = texts.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_slices(batches):
                text_indices, buckets = _trigrams(batch["text"])
                sums = np.column_stack(
                    [
                        np.bincount(text_indices, row[buckets], len(batch))
                        for row in broadcast_log_probs.value
                    ]
                )
                bounds = np.arange(len(batch) + 1) * sums.shape[1]
                log_likelihoods = pa.ListArray.from_arrays(
                    bounds, sums.ravel() * _TRIGRAM_WEIGHT
                )
                log_background = (
                    -np.log(_BUCKETS)
                    * _TRIGRAM_WEIGHT
                    * np.bincount(text_indices, minlength=len(batch))
                )
                scored = batch.drop_columns("text").append_column(
                    "log_likelihoods", log_likelihoods
                )
                yield scored.append_column("log_background", pa.array(log_background))

        score_schema = StructType.fromDDL(
            "log_likelihoods array<double>, log_background double"
        )
        return texts.mapInArrow(
            score_batches, StructType([*texts.drop("text").schema, *score_schema])
        )
