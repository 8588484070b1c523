"""Test the metric-space similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from spindlewatch.llm.components import connected_components
from spindlewatch.llm.jaccard_join import drop_near_duplicates, similarity_classes
from spindlewatch.llm.jobs import near_duplicate_classes
from spindlewatch.llm.voronoi import Region, SetSpace
from spindlewatch.operators.reshape import create_small_df
from spindlewatch.session import run_concurrently
from tests.llm.support import (
    document,
    create_test_df,
    edge_case_documents,
    generate_text,
    sorted_tuples,
    split_words,
)


def shingles(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def meets_jaccard_threshold(left, right, threshold_pct=80):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def min_reachable_nodes(nodes, edges):
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_clusters(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    labels = min_reachable_nodes(range(len(rows)), edges)
    degree = Counter(node for edge in edges for node in edge)
    for i, row in enumerate(rows):
        member_ids = [
            other[0]
            for j, other in enumerate(rows)
            if labels[j] == labels[i] and other[0] is not None
        ]
        yield row[0], len(shingle_sets[i]), min(member_ids, default=None), degree[i]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def adversarial_corpus():
    """Build a dense near-duplicate cluster, a long chain, texts sharing a long passage, and pairs at the threshold."""
    base_text = generate_text("crowd", 200)
    chain = generate_text("chain", 900).split()
    passage = generate_text("passage", 60)
    texts = [apply_random_edits(base_text, i % 6, i) for i in range(120)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 800, 8)]
    texts += [f"{passage} {generate_text(i, i)}" for i in range(30)]
    numbers = list(map(str, range(200)))
    texts += [
        " ".join(numbers[start:stop])
        for start, stop in [(0, 44), (0, 54), (100, 143), (100, 154)]
    ]
    texts += [
        "two words",
        "TWO\twords",
        "two words more",
        "É a",
        "é a",
        apply_random_edits(generate_text("long", 30_000), 300, 0),
    ]
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    return [
        *map(document, ids, texts),
        document(None, base_text),
        *edge_case_documents(),
    ]


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), max_size=70),
    st.integers(30, 100),
    st.data(),
)
@settings(deadline=None, database=None)
def test_recursive_partitioning_finds_each_similar_pair_exactly_once(
    sets, threshold_pct, data
):
    n_home_points = data.draw(st.integers(0, len(sets)))
    inner = data.draw(st.booleans())
    space = SetSpace([np.array(sorted(members)) for members in sets], threshold_pct)
    edge_batches = space.links(
        Region(np.arange(n_home_points), np.arange(n_home_points, len(sets)), inner)
    )

    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if a < n_home_points and (inner or b >= n_home_points)
    )
    expected = [
        [a, b]
        for a, b in candidate_pairs
        if meets_jaccard_threshold(sets[a], sets[b], threshold_pct)
    ]
    assert (
        sorted(sorted(edge) for batch in edge_batches for edge in zip(*batch))
        == expected
    )


def test_voronoi_partitioning_prunes_most_pairs_in_a_chain():
    space = SetSpace(
        [np.arange(start, start + 1000) for start in range(0, 8000, 20)], 80
    )
    region = Region(np.arange(400), np.arange(0), True)
    cells = space.cells(region, space.choose_pivots(region.homes[::25]))
    assert sum(cell.pairs for cell in cells) < region.pairs / 5


def test_clusters_match_brute_force_regardless_of_task_size(spark, strained_spark):
    rows = adversarial_corpus()
    with_defaults, with_small_regions, without_link_counts = run_concurrently(
        spark,
        lambda: sorted_tuples(similarity_classes(create_test_df(strained_spark, rows))),
        lambda: sorted_tuples(
            similarity_classes(create_test_df(spark, rows), region_load=12_000)
        ),
        lambda: sorted_tuples(
            similarity_classes(
                create_test_df(spark, rows), count_links=False, region_load=12_000
            )
        ),
    )
    expected = list(brute_force_clusters(rows))
    assert with_defaults == with_small_regions == sorted_tuples(expected)
    assert without_link_counts == sorted_tuples(row[:3] for row in expected)


def test_sample_corpus_clusters_match_brute_force(spark, small_dir):
    rows = list(
        zip(*pq.read_table(f"{small_dir}/documents.parquet").to_pydict().values())
    )
    assert sorted_tuples(near_duplicate_classes(spark, small_dir)) == sorted_tuples(
        brute_force_clusters(rows)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        document(3, text),
        document(3, other_text),
        document(7, None),
        document(7, None),
        document(None, "alone"),
    ]
    duplicates = [
        document(3, text),
        document(4, apply_random_edits(text, 1, 0)),
        document(None, text),
        document(9, other_text.upper()),
    ]
    assert sorted_tuples(
        drop_near_duplicates(create_test_df(spark, duplicates + expected))
    ) == sorted_tuples(create_test_df(spark, expected))


def test_empty_input(spark):
    assert similarity_classes(create_test_df(spark, [])).count() == 0


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(900, 999))]
    edges += [tuple(rng.sample(range(300, 600), 2)) for _ in range(200)]

    components_df = connected_components(
        create_small_df(spark, [*edges, (5000, 5000)], "one long, other long")
    )
    assert sorted_tuples(components_df) == sorted_tuples(
        min_reachable_nodes({node for edge in edges for node in edge}, edges).items()
    )
