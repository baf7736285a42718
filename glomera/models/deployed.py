"""The deployed eGFR model: symmetric (oblivious) trees, trained externally and delivered as a table.

All nodes at a level share one split, so a row's leaf index is a small bitmask. Predictions and exact feature
attributions are therefore sums of lookups by leaf index, and require no join or shuffle.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from glomera.functions.model_input import (
    build_code_value_arrays,
    get_feature_codes,
    select_feature_values,
    is_male,
)
from glomera.models.dense import to_dense_matrix
from glomera.models.encoding import zip_contributions
from glomera.models.tree_shap import leaf_attributions
from glomera.operators.relational import evaluate_once
from glomera.sources.workspace import materialize

MAX_PART_BYTES = 64 * 2**20

# One tree: (feature index per level, split border per level, output indices, leaf values per output).
LookupTable = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class DeployedModel:
    """A tree ensemble built from rows of the ``egfr_trees`` extract, in boosting order.

    Lookup tables are grouped by size, then broadcast and applied in chunks of up to roughly ``max_part_bytes``.
    """

    def __init__(self, trees: Sequence[Row], max_part_bytes: int = MAX_PART_BYTES):
        self.trees = trees
        self.split_features = sorted(
            {feature for tree in trees for feature in tree.split_features}
        )
        self._slots = {
            feature: index for index, feature in enumerate(self.split_features)
        }
        self._max_part_bytes = max_part_bytes

    @classmethod
    def load(cls, trees_df: DataFrame) -> "DeployedModel":
        """Load the model from a DataFrame with one row per tree."""
        return cls(sorted(trees_df.collect(), key=lambda tree: tree.tree_id))

    @cached_property
    def base_value(self) -> float:
        """The mean prediction over the training population."""
        return float(
            sum(
                np.average(tree.leaf_values, weights=tree.leaf_weights)
                for tree in self.trees
            )
        )

    @cached_property
    def borders(self) -> dict[str, list[float]]:
        """The distinct split thresholds of each feature across all trees, in ascending order."""
        borders_by_feature = {feature: set() for feature in self.split_features}
        for tree in self.trees:
            for feature, border in zip(tree.split_features, tree.split_borders):
                borders_by_feature[feature].add(border)
        return {
            feature: sorted(borders) for feature, borders in borders_by_feature.items()
        }

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to the model input."""
        lookups = [self._lookup(tree, {0: tree.leaf_values}) for tree in self.trees]
        return (
            self._with_sums(df, lookups, 1)
            .withColumn("prediction", F.col("sums")[0])
            .drop("sums")
        )

    def tree_outputs(self, df: DataFrame) -> DataFrame:
        """Add a ``tree_outputs`` array with each tree's contribution to the prediction."""
        lookups = [
            self._lookup(tree, {index: tree.leaf_values})
            for index, tree in enumerate(self.trees)
        ]
        return self._with_sums(df, lookups, len(lookups)).withColumnRenamed(
            "sums", "tree_outputs"
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``base_value`` and the SHAP ``contributions`` of every feature used in a split."""
        lookups, n_features = [], len(self.split_features)
        for tree in self.trees:
            attributions = {
                self._slots[feature]: shap_values
                for feature, shap_values in _attributions_by_leaf(tree).items()
            }
            lookups.append(
                self._lookup(tree, {**attributions, n_features: tree.leaf_values})
            )
        explanation_columns = {
            "prediction": F.col("sums")[n_features],
            "base_value": F.lit(self.base_value),
            "contributions": zip_contributions(
                self.split_features, F.col("values"), F.slice("sums", 1, n_features)
            ),
        }
        sums_df = self._with_sums(df, lookups, n_features + 1)
        dense_df = evaluate_once(
            sums_df, values=select_feature_values(self.split_features, is_male())
        )
        return dense_df.withColumns(explanation_columns).drop("sums", "values")

    def _lookup(
        self, tree: Row, values_by_output: Mapping[int, Sequence[float]]
    ) -> LookupTable:
        feature_indices = [self._slots[feature] for feature in tree.split_features]
        return (
            np.array(feature_indices),
            np.array(tree.split_borders),
            np.array(list(values_by_output)),
            np.array(list(values_by_output.values())),
        )

    def _with_sums(
        self, df: DataFrame, lookups: list[LookupTable], n_sums: int
    ) -> DataFrame:
        """Add the ``sums`` column. Results are materialized between lookup chunks so a task holds only one chunk."""
        cumulative_sizes = accumulate(
            sum(array.nbytes for array in lookup) for lookup in lookups
        )
        chunks = defaultdict(list)
        for lookup, cumulative_bytes in zip(lookups, cumulative_sizes):
            chunks[cumulative_bytes // self._max_part_bytes].append(lookup)
        feature_codes = get_feature_codes(self.split_features)
        sparse_columns = build_code_value_arrays(is_male())
        first_udf, *remaining_udfs = (
            _make_lookup_sum_udf(df.sparkSession, chunk, feature_codes, n_sums)
            for chunk in chunks.values() or [[]]
        )
        sums_df = evaluate_once(df, sums=first_udf(*sparse_columns))
        for sum_udf in remaining_udfs:
            sums_df = materialize(sums_df).withColumn(
                "sums", F.zip_with("sums", sum_udf(*sparse_columns), lambda a, b: a + b)
            )
        return sums_df


def _make_lookup_sum_udf(
    spark: SparkSession,
    lookups: list[LookupTable],
    feature_codes: Sequence[int],
    n_sums: int,
) -> Callable[..., Column]:
    """Build an Arrow UDF that sums the lookups for sparse code and value arrays. Splits on missing values evaluate to false."""
    broadcast_lookups = spark.sparkContext.broadcast(lookups)

    def sum_lookups(codes: pa.Array, values: pa.Array) -> pa.Array:
        matrix, is_measured = to_dense_matrix(codes, values, feature_codes)
        matrix[~is_measured] = np.nan
        sums = np.zeros((n_sums, len(values)))
        for (
            feature_indices,
            borders,
            output_indices,
            leaf_values,
        ) in broadcast_lookups.value:
            leaf_indices = (1 << np.arange(len(feature_indices))) @ (
                matrix[feature_indices] > borders[:, None]
            )
            sums[output_indices] += leaf_values.take(leaf_indices, axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * n_sums, sums.T.ravel()
        )

    return F.arrow_udf(sum_lookups, "array<double>")


def _attributions_by_leaf(tree: Row) -> dict[str, np.ndarray]:
    """Return the Tree SHAP values of each feature in a symmetric tree, indexed by the leaf a row is assigned to."""
    features = sorted(set(tree.split_features))
    leaf_indices = np.arange(len(tree.leaf_values))

    def get_node_cover(depth: int) -> np.ndarray:
        node_indices = leaf_indices % (1 << depth)
        return np.bincount(node_indices, tree.leaf_weights)[node_indices]

    cover_fractions = np.ones((len(leaf_indices), len(features)))
    level_masks = np.zeros(len(features), dtype=int)
    for level, feature in enumerate(tree.split_features):
        cover_fractions[:, features.index(feature)] *= get_node_cover(
            level + 1
        ) / get_node_cover(level)
        level_masks[features.index(feature)] |= 1 << level
    # A row satisfies a feature's splits on the path to a leaf if both leaf indices match at that feature's levels.
    satisfies_splits = (leaf_indices[:, None] ^ leaf_indices)[
        :, :, None
    ] & level_masks == 0
    return dict(
        zip(
            features,
            np.einsum(
                "rlf,l->fr",
                leaf_attributions(satisfies_splits, cover_fractions),
                tree.leaf_values,
            ),
        )
    )
