"""Fit, validate and explain models of kidney function."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glomera.functions.clinical import risk_band
from glomera.functions.model_input import select_feature_values, is_male
from glomera.models import boosting
from glomera.models.boosting import EgfrModel
from glomera.models.classifier import predict_ckd_probabilities
from glomera.models.encoding import FeatureSpace
from glomera.models.selection import select_features
from glomera.models.validation import root_mean_squared_error, split_train_validation
from glomera.operators import explanations, features, profiling
from glomera.operators.features import TRAINING_KEYS
from glomera.settings import DEFAULTS, Settings
from glomera.sources.store import VersionedFolder
from glomera.sources.workspace import materialize, resolve_output_folder
from glomera.study import PatientStudy, Study, open_study

logger = logging.getLogger(__name__)


def validation_split(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each row to the training or validation set. The split is deterministic and grouped by patient."""
    return split_train_validation(
        open_study(spark, source, settings).targets.select(*TRAINING_KEYS),
        settings.training,
    )


def assemble_features(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assemble the training rows into a dense feature matrix for other trainers, in ``feature_labels`` order.

    Missing values are null. Sex is encoded as 1 for male and 0 otherwise, as the deployed model expects.
    """
    study = open_study(spark, source, settings)
    feature_values = select_feature_values(study.feature_names, is_male())
    return study.training_rows.select(*TRAINING_KEYS, feature_values.alias("features"))


def egfr_model_train(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the eGFR model on the training split, save it as ``validated_model`` and score all rows."""
    study = open_study(spark, source, settings)
    model = _train_validated_model(study, output)
    scored_df = model.score(_split_training_rows(study)).select(
        *TRAINING_KEYS, "is_validation", "prediction"
    )
    rmse = root_mean_squared_error(scored_df.filter("is_validation"))
    logger.info(
        "held-out root mean squared error: %s; model saved in %s", rmse, model.folder
    )
    return scored_df


def model_rollout_check(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare a candidate with the deployed model on per-patient risk bands and validation RMSE.

    ``model`` is the path of a candidate saved by ``egfr_model_train``. If omitted, one is trained and saved first.
    """
    study = open_study(spark, source, settings, parse_once=True)
    models = {
        "deployed": study.deployed_model,
        "candidate": study.model(model or _train_validated_model(study).folder),
    }
    patients_df = study.current_features
    validation_df = _split_training_rows(study).filter("is_validation")
    rmse_cols = []
    for name, egfr_model in models.items():
        scored_df = egfr_model.score(patients_df).withColumn(
            f"{name}_band", risk_band(F.col("prediction"), settings)
        )
        patients_df = scored_df.withColumnRenamed("prediction", f"{name}_prediction")
        rmse_cols.append(
            F.lit(root_mean_squared_error(egfr_model.score(validation_df)))
            .cast("double")
            .alias(f"{name}_rmse")
        )
    output_cols = (
        f"{name}_{suffix}" for name in models for suffix in ("prediction", "band")
    )
    band_changed = (F.col("deployed_band") != F.col("candidate_band")).alias(
        "band_changed"
    )
    return patients_df.select("patient", *output_cols, band_changed, *rmse_cols)


def validation_curve(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute training and validation error per boosting iteration, for tuning the number of trees."""
    split_df = _split_training_rows(open_study(spark, source, settings))
    return boosting.validation_curve(
        _fit_model(split_df.filter(~F.col("is_validation")), settings), split_df
    )


def egfr_model_shap(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the eGFR model on all rows, save it as ``final_model`` and compute SHAP values for every prediction."""
    study = open_study(spark, source, settings)
    explained_df = _train_final_model(study, output).explain(study.stored_training_rows)
    contributions = F.arrays_zip("contributions.feature", "contributions.phi")
    return explained_df.select(
        *TRAINING_KEYS, "prediction", "base_value", contributions.alias("contributions")
    )


def explain_training_row(
    spark: SparkSession,
    source: str,
    model: str | None = None,
    patient: int | None = None,
    g_entry: datetime | str | None = None,
    target: float | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the SHAP waterfall steps from the base value to the prediction for one training row.

    ``model`` is the path of a model saved by ``egfr_model_shap``. If omitted, one is trained and saved first. Among
    rows matching the given key values, the one with the lowest target is used, with ties broken by patient and time.
    """
    study = open_study(spark, source, settings)
    egfr_model = study.model(model or _train_final_model(study).folder)
    targets_df = (
        study.targets
        if model
        else study.stored_training_rows.select(*study.targets.columns)
    )
    matching_df = profiling.filter_by_values(
        targets_df, patient=patient, g_entry=g_entry and str(g_entry), target=target
    )
    selected_df = materialize(
        matching_df.orderBy("target", "patient", "g_entry").limit(1)
    )
    patient_study = PatientStudy(
        spark,
        source,
        next((row.patient for row in selected_df.collect()), None),
        settings,
    )
    explained_df = explanations.fill_missing_contributions(
        egfr_model.explain(patient_study.features_at(selected_df)), study.feature_names
    )
    steps_df = explanations.build_waterfall_steps(explained_df, TRAINING_KEYS)
    labeled_df = features.with_feature_labels(steps_df, study.extract("nclp_naming"))
    return labeled_df.select(
        *TRAINING_KEYS, "feature", "label", *steps_df.columns[len(TRAINING_KEYS) + 1 :]
    )


def egfr_model_importance(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the eGFR model on all rows and rank its labeled features by mean absolute SHAP value."""
    study = open_study(spark, source, settings)
    training_df = study.stored_training_rows
    attributions_df = explanations.compute_mean_attributions(
        _fit_model(training_df, settings).explain(training_df)
    )
    feature_labels_df = explanations.build_feature_table(
        study.feature_names, study.extract("nclp_naming")
    )
    importance_df = (
        feature_labels_df.join(attributions_df, "feature", "left")
        .select("feature", "label", "mean_abs_phi")
        .fillna(0.0)
    )
    return explanations.rank_features(importance_df, decimals=None)


def feature_elimination(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run recursive feature elimination, refitting and dropping the least important features at each step."""
    study = open_study(spark, source, settings)
    return select_features(
        _split_training_rows(study).filter(~F.col("is_validation")),
        study.feature_names,
        settings,
    )


def screening_backtest(
    spark: SparkSession,
    source: str,
    cutoff: date | str = "2022-01-01",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit on results before ``cutoff`` and compare predicted with actual risk bands on or after it."""
    training_df = open_study(spark, source, settings).stored_training_rows
    is_before_cutoff = F.col("g_entry") < F.lit(str(cutoff)).cast("timestamp_ntz")
    scored_df = _fit_model(training_df.filter(is_before_cutoff), settings).score(
        training_df.filter(~is_before_cutoff)
    )
    return scored_df.select(
        *TRAINING_KEYS,
        risk_band(F.col("target"), settings).alias("actual_band"),
        "prediction",
        risk_band(F.col("prediction"), settings).alias("predicted_band"),
    )


def ckd_label_model(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a classifier for CKD diagnosis in the label year from the lab results, BMI and sex known before it."""
    study = open_study(spark, source, settings)
    prior_results_df = study.results.filter(F.year("entry") < settings.label_year)
    labeled_df = features.current_features(
        prior_results_df, study.body, study.sexes, settings
    ).join(study.labels, "patient")
    split_df = materialize(split_train_validation(labeled_df, settings.training))
    return predict_ckd_probabilities(split_df, settings).select(
        "patient", "ckd", "is_validation", "probability"
    )


def _split_training_rows(study: Study) -> DataFrame:
    return split_train_validation(study.stored_training_rows, study.settings.training)


def _fit_model(training_df: DataFrame, settings: Settings) -> EgfrModel:
    return EgfrModel.fit(
        training_df, FeatureSpace.of(training_df, settings), settings.training
    )


def _train_validated_model(study: Study, output: str | None = None) -> EgfrModel:
    return _save_model(
        _fit_model(
            _split_training_rows(study).filter(~F.col("is_validation")), study.settings
        ),
        output,
        "validated_model",
    )


def _train_final_model(study: Study, output: str | None = None) -> EgfrModel:
    return _save_model(
        _fit_model(study.stored_training_rows, study.settings), output, "final_model"
    )


def _save_model(model: EgfrModel, output: str | None, name: str) -> EgfrModel:
    model_store = VersionedFolder(
        model.spark, f"{resolve_output_folder(model.spark, output)}/{name}"
    )
    model_store.add("model", lambda version: model.save(version.path))
    return model
