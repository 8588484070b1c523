"""Test the batch scorer against a reference row-by-row tree traversal."""

import numpy as np
import pyarrow as pa
import pytest

from spindlewatch.models.shapley import expected_sum, shapley_sums
from spindlewatch.models.trees import (
    STORED_NODE,
    deserialize_trees,
    leaf_sums,
    serialize_trees,
)
from spindlewatch.schema import FEATURES


def make_leaf(value, cover):
    return {
        "feature": -1,
        "threshold": 0.0,
        "left_child": -1,
        "right_child": -1,
        "cover": cover,
        "leaf_value": value,
    }


def make_random_tree(rng, max_depth):
    """Return a random tree's nodes in depth-first order. Integer thresholds make some branches unreachable."""
    nodes = []

    def add_subtree(remaining_depth):
        node_index = len(nodes)
        nodes.append(make_leaf(rng.normal(), int(rng.integers(1, 50))))
        if remaining_depth and rng.random() < 0.9:
            right = add_subtree(remaining_depth - 1)
            left = add_subtree(remaining_depth - 1)
            nodes[node_index].update(
                feature=int(rng.integers(len(FEATURES))),
                threshold=float(rng.integers(-2, 3)),
                left_child=left,
                right_child=right,
                cover=nodes[left]["cover"] + nodes[right]["cover"],
            )
        return node_index

    add_subtree(max_depth)
    return nodes


def predict_tree(nodes, features):
    node = nodes[0]
    while node["feature"] >= 0:
        node = nodes[
            node[
                (
                    "left_child"
                    if features[node["feature"]] <= node["threshold"]
                    else "right_child"
                )
            ]
        ]
    return node["leaf_value"]


def ensemble(trees):
    return deserialize_trees(pa.array(trees, pa.list_(STORED_NODE)))


@pytest.mark.parametrize("depths", [(0,), (1, 0, 3), (5, 5), (10, 0, 2, 9)])
def test_leaf_and_shapley_sums_match_reference_traversal(depths):
    rng = np.random.default_rng(len(depths))
    trees = [make_random_tree(rng, depth) for depth in depths]
    matrix = rng.choice(
        [-np.inf, -2, -1, -0.5, -0.0, 1, 1.5, 2, np.inf], (len(FEATURES), 300)
    )
    expected = [sum(predict_tree(nodes, row) for nodes in trees) for row in matrix.T]
    nodes = ensemble(trees)

    np.testing.assert_allclose(leaf_sums(nodes)(matrix), expected, atol=1e-12)
    np.testing.assert_allclose(
        leaf_sums(deserialize_trees(serialize_trees(nodes)))(matrix),
        expected,
        atol=1e-12,
    )
    np.testing.assert_allclose(
        expected_sum(nodes) + shapley_sums(nodes)(matrix).sum(axis=1),
        expected,
        atol=1e-10,
    )


def test_batch_scores_match_single_row_scores():
    rng = np.random.default_rng(0)
    score_batch = leaf_sums(ensemble([make_random_tree(rng, 8) for _ in range(150)]))
    matrix = rng.normal(size=(len(FEATURES), 450))

    assert score_batch(matrix).tolist() == [
        score_batch(row[:, None])[0] for row in matrix.T
    ]
    assert len(score_batch(matrix[:, :0])) == 0


def test_deserialization_rejects_cyclic_tree():
    cyclic_node = make_leaf(0.0, 2) | {"feature": 3, "left_child": 0, "right_child": 1}
    with pytest.raises(ValueError, match="twice"):
        ensemble([[cyclic_node, make_leaf(1.0, 1)]])
