"""A classifier for the recorded CKD diagnosis, complementing the regression model of measured kidney function."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glomera.models.encoding import FeatureSpace
from glomera.settings import DEFAULTS, Settings


def predict_ckd_probabilities(
    patients_df: DataFrame,
    settings: Settings = DEFAULTS,
    n_trees: int = 60,
    max_depth: int = 6,
) -> DataFrame:
    """Train on patients where ``is_validation`` is false, then add the ``probability`` that ``ckd`` is 1 for all patients.

    Uses a random forest, which trains all its trees together in a few passes over the data.
    """
    train_df = patients_df.filter(~F.col("is_validation"))
    space = FeatureSpace.of(train_df, settings)
    classifier = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        maxBins=space.max_bins,
        minInstancesPerNode=settings.training.min_leaf_rows,
        seed=settings.training.seed,
    )
    binary_label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    with space.training_set(train_df, ["patient"], "ckd") as examples_df:
        model = classifier.fit(examples_df.withMetadata("label", binary_label_metadata))
    scored_df = model.transform(space.assemble(patients_df))
    return scored_df.select(
        *patients_df.columns, vector_to_array("probability")[1].alias("probability")
    )
