"""Test token counts, token IDs and record files against the tokenizer libraries and a bitwise CRC32C reference."""

import random
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spindlewatch.llm.encoding import Encoder, read_vocabulary
from spindlewatch.llm.files import (
    task_attempt_filename,
    create_file,
    read_manifest,
    write_files,
)
from spindlewatch.llm.framing import Crc32c
from spindlewatch.llm.jobs import COUNTING_MODEL, TRAINING_VOCABULARY
from spindlewatch.llm.token_counts import PieceCounter, count_tokens
from spindlewatch.llm.token_records import (
    read_index,
    read_token_records,
    shuffle_index,
    write_token_records,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document,
    create_test_df,
    edge_case_documents,
    generate_text,
    sorted_tuples,
)

MODEL = read_vocabulary(COUNTING_MODEL)
VOCABULARY = read_vocabulary(TRAINING_VOCABULARY)
PIECES = SentencePieceProcessor(model_proto=MODEL)
COUNTER = PieceCounter(MODEL)
TOKENIZER = Tokenizer.from_buffer(VOCABULARY)
ENCODER = Encoder(VOCABULARY)

TEXTS = st.lists(
    st.text() | st.text("aeinrst '\u2581.;\r\n\u0301Σ", max_size=80),
    min_size=1,
    max_size=6,
)


def reference_token_ids(text, eos_id, tokenizer=TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]


def encode_texts(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts), 1)
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


def crc32c_by_bits(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


@given(TEXTS)
@settings(deadline=None, database=None, max_examples=300)
def test_counts_and_ids_match_reference_on_arbitrary_text(texts):
    assert COUNTER.count(pa.array(texts)).tolist() == [
        len(PIECES.encode(text)) for text in texts
    ]
    assert encode_texts(ENCODER, texts) == [
        reference_token_ids(text, 1) for text in texts
    ]


def test_counts_and_ids_match_reference_on_sample_corpus(medium_dir):
    texts = pq.read_table(f"{medium_dir}/documents.parquet")["text"].to_pylist()
    assert COUNTER.count(pa.array(texts)).tolist() == list(
        map(len, PIECES.encode(texts, num_threads=1))
    )
    assert encode_texts(ENCODER, texts) == [
        reference_token_ids(text, 1) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_unsplit_text():
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_buffer(vocabulary)
    assert encode_texts(Encoder(vocabulary), EDGE_CASE_TEXTS[1:]) == [
        reference_token_ids(text, 1, tokenizer) for text in EDGE_CASE_TEXTS[1:]
    ]


def test_count_tokens_handles_edge_cases_and_very_long_words(spark):
    long_texts = [
        " " * 20_001,
        "a" * 20_001,
        generate_text(1, 5000).replace(" ", ""),
        "漢\U0001f9ea" * 500,
        generate_text(2, 400_000),
    ]
    rows = edge_case_documents() + [
        document(doc_id, text) for doc_id, text in enumerate(long_texts)
    ]

    expected = [
        (row[0], len((row[1] or "").encode()), len(PIECES.encode(row[1] or "")))
        for row in rows
    ]
    assert sorted_tuples(
        count_tokens(create_test_df(spark, rows), MODEL)
    ) == sorted_tuples(expected)
    assert count_tokens(create_test_df(spark, []), MODEL).count() == 0


def test_crc32c_matches_reference():
    messages = [
        random.Random(size).randbytes(size)
        for size in (0, 1, 3, 4, 255, 256, 257, 512, 3000)
    ]
    assert Crc32c()([b"123456789", *messages]) == [
        0xE3069283,
        *map(crc32c_by_bits, messages),
    ]


def test_records_round_trip_in_order_and_shuffled(strained_spark, tmp_path):
    rows = edge_case_documents() + [
        document(-n, generate_text(n, n)) for n in range(60)
    ]
    output_dir = str(tmp_path / "a b")
    write_token_records(create_test_df(strained_spark, rows), output_dir, VOCABULARY, 1)
    index_df = read_index(strained_spark, output_dir)
    records = sorted(
        read_token_records(index_df).collect(), key=lambda record: record.start
    )

    assert len(list(tmp_path.glob("*/*.tfrecord"))) > 1
    assert sorted_tuples((r.doc_id, r.token_ids) for r in records) == sorted_tuples(
        (r[0], reference_token_ids(r[1], 1)) for r in rows
    )
    assert [r.doc_id for r in records] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [r.start for r in records] == [
        0,
        *accumulate(r.n_tokens for r in records[:-1]),
    ]
    assert all(
        r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.n_tokens}I", *r.token_ids))
        for r in records
    )
    shuffled = read_token_records(shuffle_index(index_df, seed=3)).collect()
    assert shuffled != records == sorted(shuffled, key=lambda record: record.start)


def test_tfrecord_framing_and_corruption_detection(spark, tmp_path):
    def pack_masked_crc(message):
        crc = crc32c_by_bits(message)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    documents_df = create_test_df(spark, [document(7, "hello")])
    token_ids = reference_token_ids("hello", 70_000)
    write_token_records(documents_df, str(tmp_path), VOCABULARY, 70_000)
    (shard,), payload = tmp_path.glob("*.tfrecord"), struct.pack(
        "<q?B2I", 7, True, 4, *token_ids
    )
    length = struct.pack("<Q", len(payload))
    assert shard.read_bytes() == length + pack_masked_crc(
        length
    ) + payload + pack_masked_crc(payload)

    # Simulate corruption by reversing the payload bytes.
    shard.write_bytes(shard.read_bytes().replace(payload, payload[::-1]))
    with pytest.raises(PythonException, match="Damaged record at byte 0"):
        read_token_records(read_index(spark, str(tmp_path))).collect()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_records(documents_df, str(tmp_path), VOCABULARY, 1)


def test_empty_input_writes_no_records(spark, tmp_path):
    write_token_records(create_test_df(spark, []), str(tmp_path), VOCABULARY, 1)
    assert read_token_records(read_index(spark, str(tmp_path))).count() == 0


def test_manifest_excludes_files_from_failed_task_attempts(spark, tmp_path):
    def write_and_fail_once(output_dir, _batches):
        filename = task_attempt_filename()
        attempt = TaskContext.get().attemptNumber()
        with create_file(f"{output_dir}/{filename}") as file:
            file.write(b"%d" % attempt)
        yield pa.record_batch({"file": [filename]})
        if attempt == 0:
            raise RuntimeError("simulated loss of an executor")

    write_files(
        spark.range(0, 4, 1, 2), str(tmp_path), write_and_fail_once, "file string"
    )
    manifest_rows = read_manifest(spark, str(tmp_path), "file string").collect()
    assert [(tmp_path / row.file).read_bytes() for row in manifest_rows] == [b"1", b"1"]
