"""The eGFR model: gradient-boosted regression trees, trained with Spark ML and explained with Tree SHAP."""

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from glomera.functions.model_input import (
    SEX,
    build_code_value_arrays,
    get_feature_codes,
    is_male,
)
from glomera.models.dense import bin_features, to_row_lists, to_dense_matrix
from glomera.models.encoding import FeatureSpace, zip_contributions
from glomera.models.tree_shap import Tree, tree_attributions
from glomera.operators.features import TRAINING_KEYS
from glomera.operators.relational import evaluate_once
from glomera.settings import Training
from glomera.sources import files
from glomera.sources.literals import create_literal_table
from glomera.sources.store import VersionedFolder
from glomera.sources.workspace import new_folder_path

_FEATURE_SPACE_FILE = "features.json"


@dataclass
class EgfrModel:
    """A fitted GBT model and its feature space. ``folder`` is the path it was last saved to or loaded from."""

    spark: SparkSession
    space: FeatureSpace
    booster: GBTRegressionModel
    folder: str | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, space: FeatureSpace, training: Training = Training()
    ) -> "EgfrModel":
        """Train on ``target`` with squared error loss. ``df`` is scanned several times, so it should be materialized."""
        regressor = GBTRegressor(
            lossType="squared",
            maxIter=training.trees,
            maxDepth=training.depth,
            stepSize=training.learning_rate,
            maxBins=space.max_bins,
            minInstancesPerNode=training.min_leaf_rows,
            seed=training.seed,
        )
        with space.training_set(df, TRAINING_KEYS, "target") as examples_df:
            return cls(df.sparkSession, space, regressor.fit(examples_df))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EgfrModel":
        """Load a model written by :meth:`save`, or the latest version in a training job's versioned output folder."""
        latest_version = VersionedFolder(spark, folder).latest()
        folder = latest_version.path if latest_version else folder
        metadata = json.loads(
            files.read_text(spark, f"{folder}/{_FEATURE_SPACE_FILE}") or "null"
        )
        if metadata is None:
            raise FileNotFoundError(f"{folder} holds no saved model")
        space = FeatureSpace(
            tuple(metadata["features"]), tuple(metadata["sexes"]), metadata["borders"]
        )
        return cls(spark, space, GBTRegressionModel.load(f"{folder}/trees"), folder)

    def save(self, folder: str) -> None:
        """Save the trees, feature list and bin borders. ``folder`` must not already contain a model."""
        self.booster.save(f"{folder}/trees")
        files.write_text(
            self.spark,
            f"{folder}/{_FEATURE_SPACE_FILE}",
            json.dumps(asdict(self.space)),
        )
        self.folder = folder

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to the model input."""
        return self.booster.transform(self.space.assemble(df)).drop("features")

    def explain(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``base_value`` and the SHAP ``contributions`` of every feature used in a split.

        To match the deployed model, the ``feature_value`` of sex is 1 for male and 0 otherwise, although this model
        treats each sex as a separate category.
        """
        used_features = self.split_features
        feature_index_map = {
            self.space.features.index(feature): index
            for index, feature in enumerate(used_features)
        }
        # Safe to broadcast: tree size is bounded by the hyperparameters, regardless of data volume.
        broadcast_trees = self.spark.sparkContext.broadcast(
            [
                _extract_tree_paths(nodes, weight, feature_index_map)
                for nodes, weight in self._weighted_trees
            ]
        )
        feature_codes = get_feature_codes(used_features)
        borders = self.space.borders_of(used_features)

        def compute_shap_values(
            codes: pa.Array, values: pa.Array, male_flags: pa.Array
        ) -> pa.Array:
            matrix, is_measured = to_dense_matrix(codes, values, feature_codes)
            phi = tree_attributions(
                broadcast_trees.value, bin_features(matrix, is_measured, borders).T
            )
            if SEX in used_features:
                (
                    matrix[used_features.index(SEX)],
                    is_measured[used_features.index(SEX)],
                ) = (male_flags.to_numpy(), True)
            return pa.StructArray.from_arrays(
                [to_row_lists(matrix, is_measured), to_row_lists(phi.T)],
                ["values", "phi"],
            )

        shap_udf = F.arrow_udf(
            compute_shap_values, "struct<values:array<double>,phi:array<double>>"
        )
        scored_df = self.score(df).withColumn(
            "own",
            shap_udf(*build_code_value_arrays(self.space.sex_category()), is_male()),
        )
        contributions = zip_contributions(
            used_features, F.col("own.values"), F.col("own.phi")
        )
        return evaluate_once(
            scored_df, base_value=F.lit(self.base_value), contributions=contributions
        ).drop("own")

    def rmse_by_tree_count(self, df: DataFrame) -> list[float | None]:
        """Return the RMSE on ``target`` after each boosting iteration. All values are None if ``df`` is empty."""
        if df.isEmpty():
            return [None] * self.booster.getNumTrees
        labeled_df = self.space.assemble(df).select(
            "features", F.col("target").alias("label")
        )
        return [
            mse**0.5
            for mse in self.booster.evaluateEachIteration(labeled_df, "squared")
        ]

    @property
    def split_features(self) -> list[str]:
        """The features used in at least one split, sorted lexicographically."""
        splits = (
            node.split
            for nodes, _ in self._weighted_trees
            for node in nodes.values()
            if node.leftChild >= 0
        )
        return sorted({self.space.features[split.featureIndex] for split in splits})

    @property
    def base_value(self) -> float:
        """The mean prediction over the training rows."""
        return sum(
            weight * node.prediction * node.rawCount / nodes[0].rawCount
            for nodes, weight in self._weighted_trees
            for node in nodes.values()
            if node.leftChild < 0
        )

    @cached_property
    def _weighted_trees(self) -> list[tuple[dict[int, Row], float]]:
        """Each tree's nodes keyed by ID, and its weight. Spark ML only exposes node row counts in the saved model."""
        if self.folder is None:
            self.save(new_folder_path(self.spark, "model"))
        nodes_by_tree = defaultdict(dict)
        for row in self.spark.read.parquet(f"{self.folder}/trees/data").collect():
            nodes_by_tree[row.treeID][row.nodeData.id] = row.nodeData
        return [
            (nodes_by_tree[tree_id], weight)
            for tree_id, weight in enumerate(self.booster.treeWeights)
        ]


def validation_curve(model: EgfrModel, split_df: DataFrame) -> DataFrame:
    """Return training and validation RMSE by number of trees. ``is_best`` flags the lowest validation RMSE."""
    is_validation = F.col("is_validation")
    train_rmse, validation_rmse = (
        model.rmse_by_tree_count(split_df.filter(condition))
        for condition in (~is_validation, is_validation)
    )
    best_index = min(
        range(len(train_rmse)), key=lambda index: validation_rmse[index] or 0
    )
    curve = [
        (index + 1, *errors, index == best_index)
        for index, errors in enumerate(zip(train_rmse, validation_rmse))
    ]
    return create_literal_table(
        model.spark,
        curve,
        "n_trees int, train_rmse double, validation_rmse double, is_best boolean",
    )


def _extract_tree_paths(
    nodes: Mapping[int, Row], weight: float, feature_index_map: Mapping[int, int]
) -> Tree:
    """Convert a saved Spark ML tree to splits and root-to-leaf paths, reindexing features with ``feature_index_map``."""
    splits, leaves = [], []
    stack = [(nodes[0], ())]
    while stack:
        node, path = stack.pop()
        if node.leftChild < 0:
            leaves.append((weight * node.prediction, path))
            continue
        categories_or_threshold = node.split.leftCategoriesOrThreshold
        threshold = categories_or_threshold[0] if node.split.numCategories < 0 else None
        for child, is_left in (
            (nodes[node.leftChild], True),
            (nodes[node.rightChild], False),
        ):
            stack.append(
                (child, (*path, (len(splits), is_left, child.rawCount / node.rawCount)))
            )
        splits.append(
            (
                feature_index_map[node.split.featureIndex],
                threshold,
                categories_or_threshold,
            )
        )
    return splits, leaves
