"""Exact Jaccard self-join of documents on word shingles, implemented as a metric-space join.

All links (similar pairs) are found by the recursive Voronoi join in ``region_join``. Pivots alone cannot provide the
initial partitioning, because unrelated texts are all at distance 1 from each other and from any pivot. Two lossless
steps therefore first partition the space into regions that no link crosses: sets with too many unique shingles are
pruned, and the rest are grouped by overlap in their rarest shingles (prefix filtering).
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from spindlewatch.llm.components import connected_components
from spindlewatch.llm.corpus import (
    ROW_KEY,
    with_row_key,
    coalesce_empty,
    row_key,
    drop_rejected,
)
from spindlewatch.llm.region_join import MAX_REGION_LOAD, join_regions
from spindlewatch.llm.shingles import compute_fingerprints, shingle_sets, to_list_array
from spindlewatch.llm.words import iter_text_slices
from spindlewatch.operators.joins import Lookup
from spindlewatch.operators.reshape import alias_columns
from spindlewatch.sources.storage import materialize, scratch_scope, store

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# Shingle sampling rate, as a multiple of the largest fraction of unique shingles that a linked set can have.
_SHINGLE_OVERSAMPLING_FACTOR = 1.4


def _compute_signatures(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Compute each text's ``n_shingles``, ``fingerprint`` and ``witnesses`` (its shingles in a fixed hash range)."""
    hash_cutoff = (
        round(min(1.0, _SHINGLE_OVERSAMPLING_FACTOR * (1 - min_percent / 100)) * 2**64)
        - 2**63
    )

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            sets = shingle_sets(batch["text"], width)
            signature_columns = {
                "n_shingles": list(map(len, sets)),
                "fingerprint": compute_fingerprints(sets),
                "witnesses": to_list_array(
                    [shingles[shingles < hash_cutoff] for shingles in sets]
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in (*ROW_KEY, "doc_id")} | signature_columns
            )

    schema = "id_hash long, content_hash long, doc_id long, n_shingles long, fingerprint binary, witnesses array<long>"
    return texts.mapInArrow(compute_batch_signatures, schema).withColumn(
        "row_no", monotonically_increasing_id()
    )


def _min_overlap(min_percent: int) -> Column:
    """Return the minimum number of shingles a set must share with any set it links to."""
    return expr(f"(n_shingles * {min_percent} + 99) DIV 100")


def _deduplicate_sets(signatures: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per distinct non-empty set, keyed by its first row. ``may_link`` is false for pruned sets.

    A sampled shingle unique to one row is in no intersection, so a set with enough of them cannot have links.
    The choice of sample affects only how many sets are pruned at this stage, never the result.
    """
    sampled = signatures.select("row_no", explode("witnesses").alias("shingle"))
    shingle_stats = sampled.groupBy("shingle").agg(
        *alias_columns(set_id="min(row_no)", is_alone="count(*) = 1")
    )
    unique_counts = (
        shingle_stats.filter("is_alone")
        .groupBy("set_id")
        .agg(count("*").alias("unshared"))
    )
    sets = signatures.filter("n_shingles > 0").groupBy("fingerprint", "n_shingles")
    first_key = {name: f"min_by({name}, row_no)" for name in ROW_KEY}
    summary = sets.agg(
        *alias_columns(
            set_id="min(row_no)",
            copies="count(*)",
            first_doc_id="min(doc_id)",
            **first_key,
        )
    )
    may_link = expr("n_shingles - coalesce(unshared, 0)") >= _min_overlap(min_percent)
    return (
        summary.join(unique_counts, "set_id", "left")
        .withColumn("may_link", may_link)
        .drop("unshared")
    )


def _recompute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute ``shingles`` from one text per candidate set, which is cheaper than storing them for all texts."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            yield batch.drop_columns("text").append_column(
                "shingles", to_list_array(shingle_sets(batch["text"], width))
            )

    candidate_texts = Lookup(
        candidates.select(*ROW_KEY, "set_id", "copies"), ROW_KEY
    ).attach_to(texts)
    distinct_texts = candidate_texts.select("set_id", "copies", "text").distinct()
    return distinct_texts.mapInArrow(
        compute_shingles, "set_id long, copies long, shingles array<long>"
    )


def _assign_regions(
    sets: DataFrame, candidates: DataFrame, min_percent: int
) -> DataFrame:
    """Assign a ``region`` to each ``set_id`` that may have a link, so that linked sets share a region.

    Uses prefix filtering: with shingles ordered from rare to common, two linked sets must share one before their
    last ``_min_overlap`` - 1. Shingles that occur in the same sets, identified by the set count (``holders``) and a
    hash of the set ids (``company``), are adjacent in that order and are processed as one group.
    """
    postings = sets.select("set_id", explode("shingles").alias("shingle"))
    stats = postings.groupBy("shingle").agg(
        *alias_columns(holders="count(*)", company="bit_xor(xxhash64(set_id))")
    )
    groups = (
        postings.join(store(stats.filter("holders > 1")), "shingle")
        .groupBy("set_id", "holders", "company")
        .count()
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(desc("holders"), desc("company"))
    )
    ranked = groups.withColumn("to_the_end", suffix_size).join(
        candidates.select("set_id", "n_shingles"), "set_id"
    )
    prefixes = store(
        ranked.filter(col("to_the_end") >= _min_overlap(min_percent)).select(
            "set_id", "holders", "company"
        )
    )

    min_set_ids = store(
        prefixes.groupBy("holders", "company").agg(F.min("set_id").alias("first"))
    )
    components = connected_components(
        prefixes.join(min_set_ids, ["holders", "company"]).select("set_id", "first")
    )
    return components.selectExpr("node AS set_id", "string(root) AS region")


def _compute_classes(
    documents: DataFrame,
    width: int,
    min_percent: int,
    count_links: bool,
    region_load: int,
) -> DataFrame:
    if not 0 < min_percent <= 100:
        raise ValueError("The least similarity must lie between 1 and 100 percent")
    texts = documents.select(
        *row_key(), documents["doc_id"].cast("long"), coalesce_empty("text")
    )
    with scratch_scope():
        signatures = store(_compute_signatures(texts, width, min_percent))
        sets = materialize(_deduplicate_sets(signatures, min_percent))
        members = materialize(
            signatures.select(*ROW_KEY, "doc_id", "n_shingles", "fingerprint")
        )
    with scratch_scope():
        candidates = sets.filter("may_link")
        shingled = store(_recompute_shingle_sets(texts, candidates, width))
        defaults = {
            "inner": lit(True),
            "is_home": lit(True),
            "parent_work": lit(None).cast("double"),
        }
        regions = store(
            shingled.join(
                _assign_regions(shingled, candidates, min_percent), "set_id"
            ).withColumns(defaults)
        )
        links = materialize(
            join_regions(regions, min_percent, count_links, region_load)
        )

    roots = connected_components(links.select("set_id", "reaches")).toDF(
        "set_id", "root"
    )
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("to_others"))
    linked = materialize(
        roots.join(degrees, "set_id", "left").join(
            sets.select("set_id", "first_doc_id"), "set_id"
        )
    )
    component_ids = materialize(
        linked.groupBy("root").agg(F.min("first_doc_id").alias("least_doc_id"))
    )
    classes = sets.join(
        linked.drop("first_doc_id").join(component_ids, "root"), "set_id", "left"
    ).selectExpr(
        "fingerprint",
        "coalesce(root, set_id) AS class_no",
        "coalesce(least_doc_id, first_doc_id) AS component_id",
        "coalesce(to_others, 0) + copies - 1 AS n_links",
    )
    fallbacks = {
        "component_id": coalesce("component_id", "doc_id"),
        "n_links": coalesce("n_links", lit(0)),
    }
    return members.join(materialize(classes), "fingerprint", "left").withColumns(
        fallbacks
    )


def similarity_classes(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    count_links: bool = True,
    region_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links`` per input row.

    Two rows are linked if the Jaccard similarity of their full-text ``shingle_sets`` is at least ``min_percent``
    percent. ``component_id`` is the minimum doc_id in the row's connected component, and ``n_links`` is the number
    of other rows it links to. Duplicates are joined as a single set, and the list of pairs is never materialized.
    Counting links is more expensive in a very large group of loosely similar texts, where every pair must be checked.
    ``region_load`` limits the work per task and does not affect the result.

    Null texts and texts without words have no links. Rows with a null or duplicate id are joined like any
    other, other columns are ignored, and empty input gives an empty result.
    """
    classes = _compute_classes(
        documents, shingle_words, min_percent, count_links, region_load
    )
    return classes.select(
        "doc_id", "n_shingles", "component_id", *(["n_links"] if count_links else [])
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    region_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Keep one row with the minimum doc_id from each of the ``similarity_classes``, preserving all columns.

    Exact duplicate rows are reduced to one. Texts without words belong to no class and are all kept.
    """
    classes = _compute_classes(
        documents, shingle_words, min_percent, False, region_load
    ).filter("n_shingles > 0")
    counts = materialize(classes.groupBy("class_no", "doc_id", *ROW_KEY).count())
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "content_hash")
    ranked = counts.join(
        materialize(counts.groupBy("class_no").agg(F.min(sort_key).alias("first"))),
        "class_no",
    )
    duplicates = materialize(
        ranked.withColumn("stays", sort_key == col("first")).filter(
            "NOT stays OR count > 1"
        )
    )

    retained = drop_rejected(documents, duplicates)
    to_restore = Lookup(duplicates.filter("stays").select(*ROW_KEY), ROW_KEY)
    if to_restore.rows.isEmpty():
        return retained
    return retained.union(
        to_restore.attach_to(with_row_key(documents))
        .dropDuplicates(ROW_KEY)
        .select("row.*")
    )
