"""Build the tables for SHAP summary plots and force plots from model explanations.

An ``explanations`` DataFrame has ``prediction``, ``base_value`` and ``contributions``, an array of
``(feature, feature_value, phi)``. The model's feature count bounds the array size, so ranking is done within each row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glomera.functions.model_input import BMI, select_feature_values, is_male
from glomera.functions.values import nested_literal
from glomera.operators.features import with_feature_labels

# Round attributions to this precision before comparing, so floating-point summation order cannot affect ranks.
_RANK_DECIMALS = 9


def explode_attributions(explanations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``contributions`` into one row per input row and feature."""
    return explanations.select(*keys, F.inline("contributions"), "base_value")


def compute_mean_attributions(explanations: DataFrame) -> DataFrame:
    """Compute each feature's ``mean_abs_phi`` over all rows and ``n_measured``, its non-null value count."""
    return (
        explode_attributions(explanations, [])
        .groupBy("feature")
        .agg(
            F.avg(F.abs("phi")).alias("mean_abs_phi"),
            F.count("feature_value").alias("n_measured"),
        )
    )


def compute_feature_effects(
    explanations: DataFrame, bin_edges: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Compute the mean attribution per feature and value bin, showing the direction of each feature's effect.

    Each bin is the interval ``(above, up_to]`` between the feature's consecutive ascending ``bin_edges``; a null
    edge means unbounded. Rows with a null feature value are grouped separately.
    """
    feature_edges = nested_literal(bin_edges, "map<string,array<double>>")[
        F.col("feature")
    ]
    bin_index = F.size(
        F.filter(feature_edges, lambda edge: F.col("feature_value") > edge)
    )
    is_measured = F.col("is_measured")
    return (
        explode_attributions(explanations, [])
        .select(
            "feature",
            "phi",
            F.col("feature_value").isNotNull().alias("is_measured"),
            bin_index.alias("range_no"),
        )
        .groupBy("feature", "is_measured", "range_no")
        .agg(F.count("*").alias("n_patients"), F.avg("phi").alias("mean_phi"))
        .select(
            "feature",
            is_measured,
            F.when(is_measured, F.get(feature_edges, F.col("range_no") - 1)).alias(
                "above"
            ),
            F.when(is_measured, F.get(feature_edges, F.col("range_no"))).alias("up_to"),
            "n_patients",
            "mean_phi",
        )
    )


def rank_features(
    importances: DataFrame, decimals: int | None = _RANK_DECIMALS
) -> DataFrame:
    """Add ``importance_rank``. The input has one row per model feature, so an unpartitioned window is safe."""
    score = (
        F.col("mean_abs_phi") if decimals is None else F.round("mean_abs_phi", decimals)
    )
    return importances.withColumn(
        "importance_rank", F.row_number().over(Window.orderBy(score.desc(), "feature"))
    )


def fill_missing_contributions(
    explanations: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Expand ``contributions`` to all ``features``, filling in 0 for those the model never splits on."""
    phi_by_feature = F.map_from_arrays("contributions.feature", "contributions.phi")

    def build_contribution(name: Column, value: Column) -> Column:
        return F.struct(
            name.alias("feature"),
            value.alias("feature_value"),
            F.zeroifnull(phi_by_feature[name]).alias("phi"),
        )

    filled = F.zip_with(
        nested_literal(list(features), "array<string>"),
        select_feature_values(features, is_male()),
        build_contribution,
    )
    return explanations.withColumn("contributions", filled)


def build_waterfall_steps(explanations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the running total from base value to prediction, one row per feature in descending ``abs(phi)`` order."""
    ranked = explanations.select(
        *keys,
        "base_value",
        "prediction",
        F.posexplode(_sort_contributions_by_magnitude()).alias("position", "step"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("position")
    return ranked.select(
        *keys,
        "step.feature",
        "step.feature_value",
        "step.phi",
        (F.col("position") + 1).alias("step_no"),
        "base_value",
        (F.col("base_value") + F.sum("step.phi").over(cumulative_window)).alias(
            "running_value"
        ),
        "prediction",
    )


def build_feature_table(features: Sequence[str], label_lookup: DataFrame) -> DataFrame:
    """Return ``feature, feature_no, label`` for a model's features, indexed from 0 in the given order."""
    indexed = label_lookup.sparkSession.tvf.posexplode(
        nested_literal(list(features), "array<string>")
    )
    return with_feature_labels(
        indexed.toDF("feature_no", "feature"), label_lookup
    ).select("feature", "feature_no", "label")


def top_factors(
    features: Sequence[str],
    label_lookup: DataFrame,
    top_n: int = 5,
    skip_zero: bool = False,
) -> Column:
    """Return a row's ``top_n`` features by absolute attribution; ``skip_zero`` excludes zero attributions.

    Each element has ``feature``, ``label``, ``feature_value``, ``observed_at`` and the ``direction`` of its effect on
    the prediction. The row must have both the explanation columns and the current-feature columns.
    """
    labels = {
        row.feature: row.label
        for row in build_feature_table(features, label_lookup).collect()
    }
    label_by_feature = nested_literal(labels, "map<string,string>")
    observed_at_by_test = F.map_from_arrays(
        F.col("tests.nclp").cast("array<string>"), "tests.observed_at"
    )

    def build_factor(contribution: Column) -> Column:
        rounded_phi = F.round(contribution.phi, _RANK_DECIMALS)
        observed_at = F.when(
            contribution.feature == BMI, F.col("bmi_observed_at")
        ).otherwise(observed_at_by_test[contribution.feature])
        return F.struct(
            contribution.feature.alias("feature"),
            label_by_feature[contribution.feature].alias("label"),
            contribution.feature_value.alias("feature_value"),
            observed_at.alias("observed_at"),
            F.when(rounded_phi > 0, "raises")
            .when(rounded_phi < 0, "lowers")
            .otherwise("neutral")
            .alias("direction"),
        )

    ranked = (
        F.filter(_sort_contributions_by_magnitude(), lambda x: x.phi != 0)
        if skip_zero
        else _sort_contributions_by_magnitude()
    )
    return F.transform(F.slice(ranked, 1, top_n), build_factor)


def _sort_contributions_by_magnitude() -> Column:
    def add_sort_key(contribution: Column) -> Column:
        sort_key = -F.round(F.abs(contribution.phi), _RANK_DECIMALS)
        fields = (
            contribution[name].alias(name)
            for name in ("feature", "feature_value", "phi")
        )
        return F.struct(sort_key.alias("weakness"), *fields)

    return F.sort_array(F.transform("contributions", add_sort_key))
