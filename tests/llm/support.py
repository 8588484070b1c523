"""Helpers for building small test corpora. All texts, addresses and questions in this directory are synthetic."""

import random
import re

import pyarrow as pa

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
BENCHMARK = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = "row id_hash content_hash count lines removed host path key vector cohort tokens length payload".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   WORDS  ",
    "non\u00a0breaking\u2003spaces\u0085and\x1cseparators\u2028stay inside words",
    "Ünïcödé e\u0301 \u0301 ΣΊΣΥΦΟΣ İstanbul ﬁ 漢字かな \U0001f9ea\U0001f9ea \x00 end",
    "<s> </s> <unk> <|endoftext|>glued<|startoftext|> <0x0A> \u2581mark \u2581\u2581",
    "it's 3.14, isn't it? (yes!) #1 *2* $3 %4 &5 |6 <7>",
    "line\r\nline\r\n\n\nline\nline\n \n ",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, line_words=12):
    """Generate lines of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne tu ra so vi den gar pel os um".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def document(doc_id, text, lang="en", source="site"):
    return doc_id, text, lang, source, None if text is None else len(text)


def edge_case_documents(first_id=1000):
    """Return documents covering unusual and very long texts, a duplicate row, a duplicate ID and nulls in every column."""
    rows = [
        document(first_id + offset, text)
        for offset, text in enumerate([*EDGE_CASE_TEXTS, generate_text("long", 30_000)])
    ]
    duplicate = document(first_id + 100, generate_text("repeated", 70))
    shared_id = first_id + 101
    same_id_rows = [
        document(shared_id, generate_text("first", 60)),
        document(shared_id, generate_text("second", 60)),
    ]
    return [
        *rows,
        duplicate,
        duplicate,
        *same_id_rows,
        (None, generate_text("nameless", 80), None, None, None),
        (None,) * 5,
    ]


def to_arrow_table(rows, schema=DOCUMENTS):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_test_df(spark, rows, schema=DOCUMENTS, partitions=3):
    """Create a repartitioned DataFrame with extra columns that test for name collisions."""
    table = to_arrow_table(rows, schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return spark.createDataFrame(table).repartition(partitions)


def sorted_tuples(rows, *columns):
    """Convert a DataFrame or an iterable of rows to sorted tuples for order-independent comparison."""
    if hasattr(rows, "collect"):
        rows = rows.select(*(columns or rows.columns)).collect()
    return sorted(map(tuple, rows), key=repr)
