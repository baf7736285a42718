"""Exact path-dependent Tree SHAP values for a batch of rows.

The value function follows Lundberg, Erion and Lee, "Consistent Individualized Feature Attribution for Tree
Ensembles" (2018). Each leaf is evaluated independently: a coalition's value is the leaf value times one factor
per feature on the leaf's path. For a feature in the coalition, the factor is 1 if the row satisfies its splits
and 0 otherwise; for any other feature, it is the cover fraction (the fraction of training weight that satisfies
them). The Shapley value of such a product is the integral of a polynomial (Owen, "Multilinear Extensions of
Games", 1972), which Gauss-Legendre quadrature computes exactly.
"""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# (leaf value, decision path). Each path step is (split index, is left branch, cover fraction of that branch).
Leaf = tuple[float, Sequence[tuple[int, bool, float]]]
# (feature index, threshold or None for a categorical split, categories routed to the left branch).
Split = tuple[int, float | None, Sequence[float]]
Tree = tuple[Sequence[Split], Sequence[Leaf]]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def leaf_attributions(
    indicators: np.ndarray, cover_fractions: np.ndarray
) -> np.ndarray:
    """Compute each feature's Shapley value for a leaf with value 1. The last axis indexes features."""
    delta = indicators - cover_fractions
    integral = np.zeros(delta.shape)
    for node, weight in zip(
        *np.polynomial.legendre.leggauss((delta.shape[-1] + 1) // 2)
    ):
        factors = cover_fractions + delta * (node + 1) / 2
        integral += weight / 2 * factors.prod(axis=-1, keepdims=True) / factors
    return delta * integral


def tree_attributions(trees: Sequence[Tree], feature_matrix: np.ndarray) -> np.ndarray:
    """Compute a tree ensemble's SHAP values for a matrix of shape ``(n_rows, n_features)``."""
    columns = np.ascontiguousarray(feature_matrix.T)
    phi = np.zeros(columns.shape)
    for splits, leaves in trees:
        goes_left = [
            (
                np.isin(columns[feature], categories)
                if threshold is None
                else columns[feature] <= threshold
            )
            for feature, threshold, categories in splits
        ]
        for leaf_value, path in leaves:
            if not path:
                continue
            features = sorted({splits[split_idx][0] for split_idx, _, _ in path})
            cover_fractions = np.ones(len(features))
            failed_mask = np.zeros(len(feature_matrix), dtype=np.int32)
            for split_idx, is_left, cover_fraction in path:
                feature_pos = features.index(splits[split_idx][0])
                cover_fractions[feature_pos] *= cover_fraction
                failed_mask |= (goes_left[split_idx] != is_left).astype(
                    np.int32
                ) << feature_pos
            # Attributions depend only on which features' splits a row fails, so compute them once per bitmask.
            mask_bits = (
                np.arange(2 ** len(features))[:, None] >> np.arange(len(features)) & 1
            )
            for feature, phi_by_mask in zip(
                features,
                leaf_value * leaf_attributions(1 - mask_bits, cover_fractions).T,
            ):
                phi[feature] += phi_by_mask.take(failed_mask)
    return phi.T
