"""Recursive feature elimination using Tree SHAP."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from glomera.models.boosting import EgfrModel
from glomera.models.encoding import FeatureSpace
from glomera.operators.explanations import compute_mean_attributions
from glomera.settings import DEFAULTS, Settings
from glomera.sources.literals import create_literal_table


def select_features(
    df: DataFrame, features: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Iteratively refit the model, dropping the features with the lowest mean absolute SHAP value at each step.

    Returns ``feature, dropped_at, mean_abs_phi``: the step at which a feature was dropped (null if selected) and
    its score in the last fit that included it. On ties, the lexicographically greatest name is dropped first.
    """
    training = settings.training
    feature_space = FeatureSpace.of(df, settings)
    n_to_drop = max(len(features) - training.kept_features, 0)
    remaining, scores, dropped_at = list(features), {}, {}
    for step in range(1, training.elimination_steps + 1):
        features_changed = step == 1 or step - 1 in dropped_at.values()
        if features_changed:
            model = EgfrModel.fit(df, feature_space.keeping(remaining), training)
            scores |= dict.fromkeys(remaining, 0.0)
            scores |= (
                compute_mean_attributions(model.explain(df))
                .select("feature", "mean_abs_phi")
                .collect()
            )
        remaining.sort(key=lambda feature: (-scores[feature], feature))
        n_remaining = len(features) - n_to_drop * step // training.elimination_steps
        dropped_at |= dict.fromkeys(remaining[n_remaining:], step)
        remaining = remaining[:n_remaining]
    result_rows = [
        (feature, dropped_at.get(feature), scores[feature]) for feature in features
    ]
    return create_literal_table(
        df.sparkSession,
        result_rows,
        "feature string, dropped_at int, mean_abs_phi double",
    )
