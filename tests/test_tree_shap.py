"""Tests for Tree SHAP against a hand-computed example and brute-force Shapley values."""

import random
from itertools import permutations

import numpy as np
import pytest

from glomera.models.tree_shap import tree_attributions

N_FEATURES = 4


def random_tree(rng: random.Random, max_depth: int):
    splits, leaves = [], []

    def build_subtree(path):
        if len(path) == max_depth or rng.random() < 0.15:
            leaves.append((rng.uniform(-5, 5), path))
            return
        split_index = len(splits)
        left_fraction = rng.uniform(0.01, 0.99)
        splits.append(
            (rng.randrange(N_FEATURES), rng.choice([0.5, 1.0, None]), [0.0, 2.0])
        )
        build_subtree([*path, (split_index, True, left_fraction)])
        build_subtree([*path, (split_index, False, 1 - left_fraction)])

    build_subtree([])
    return splits, leaves


def coalition_value(trees, row, coalition) -> float:
    total = 0.0
    for splits, leaves in trees:
        for value, path in leaves:
            for split_index, is_left, cover_fraction in path:
                feature, threshold, categories = splits[split_index]
                goes_left = (
                    row[feature] in categories
                    if threshold is None
                    else row[feature] <= threshold
                )
                value *= (
                    (goes_left == is_left) if feature in coalition else cover_fraction
                )
            total += value
    return total


def test_attributions_match_hand_computed_values():
    splits = [(0, 0.5, []), (1, 0.5, [])]
    right_branch = (0, False, 0.4)
    leaves = [
        (10.0, [(0, True, 0.6)]),
        (20.0, [right_branch, (1, True, 0.25)]),
        (40.0, [right_branch, (1, False, 0.75)]),
    ]
    assert tree_attributions([(splits, leaves)], np.array([[1.0, 1.0]]))[
        0
    ] == pytest.approx([16.5, 3.5])


@pytest.mark.parametrize("depth", [0, 1, 2, 4, 6])
def test_attributions_equal_mean_marginal_contributions_over_all_permutations(depth):
    rng = random.Random(depth)
    trees = [random_tree(rng, depth) for _ in range(3)]
    rows = np.random.default_rng(depth).integers(0, 3, (8, N_FEATURES)).astype(float)
    orderings = list(permutations(range(N_FEATURES)))
    expected = np.zeros(rows.shape)
    for index, row in enumerate(rows):
        for ordering in orderings:
            coalition_values = [
                coalition_value(trees, row, ordering[:size])
                for size in range(N_FEATURES + 1)
            ]
            expected[index, ordering] += np.diff(coalition_values) / len(orderings)
    assert tree_attributions(trees, rows) == pytest.approx(expected, abs=1e-10)
