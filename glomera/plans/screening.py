"""Score patients, explain the predictions and generate recommendations for doctors.

The ``model`` parameter is the path of a model saved by a training job. If it is omitted, jobs use the deployed model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glomera.models.boosting import EgfrModel
from glomera.models.encoding import FeatureSpace
from glomera.models.selection import select_features
from glomera.models.validation import errors_by_tree_count, split_train_validation
from glomera.operators import explanations, features, kidney, screening
from glomera.settings import DEFAULTS, Settings
from glomera.sources.extracts import compute_fingerprint
from glomera.sources.store import Version, VersionedFolder, digest, open_output_table
from glomera.sources.workspace import resolve_output_folder
from glomera.study import PatientStudy, PreparedStudy, Study, open_study


def screening_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full pipeline: prepare, select features, fit, score, explain and write ``screening_report``.

    Each stage is persisted under ``output`` and reused by later runs as long as its inputs are unchanged.
    The report is produced in a single write from the saved model, so all rows come from the same model version.
    """
    study = PreparedStudy(spark, source, resolve_output_folder(spark, output), settings)
    study.require("relevant_diseases", "nclp_naming")
    training_df = study.tables()["training_features"]
    test_names_df = study.extract("nclp_naming")
    cache_key = digest(study.label, settings.training)

    def run_feature_selection() -> DataFrame:
        train_split_df = split_train_validation(training_df, settings.training).filter(
            ~F.col("is_validation")
        )
        return select_features(train_split_df, study.feature_names, settings)

    selection_df = study.stored_table("feature_selection").ensure(
        cache_key, run_feature_selection
    )

    def fit_and_save_model(version: Version) -> None:
        selected_features = [
            row.feature
            for row in selection_df.filter(F.col("dropped_at").isNull()).collect()
        ]
        EgfrModel.fit(
            training_df,
            FeatureSpace.of(training_df, settings).keeping(selected_features),
            settings.training,
        ).save(version.path)

    model_version = VersionedFolder(spark, f"{study.output}/screening_model").ensure(
        cache_key, fit_and_save_model
    )

    def build_report() -> DataFrame:
        model = EgfrModel.load(spark, model_version.path)
        top_factors = explanations.top_factors(
            model.split_features, test_names_df, skip_zero=True
        )
        explained_df = model.explain(study.current_features)
        alerts_df = screening.build_explained_alerts(
            explained_df, top_factors, study.risk_profiles, settings
        )
        return alerts_df.select(
            "patient", "risk_diseases", "prediction", "recommend", "top_features"
        )

    lookup_fingerprint = compute_fingerprint(
        test_names_df, study.extract("relevant_diseases")
    )
    return study.stored_table("screening_report").ensure(
        digest(cache_key, model_version.number, lookup_fingerprint), build_report
    )


def score_patients(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Return each patient's prediction and risk band, based on their current features."""
    return screening.add_risk_band(
        _score_patients(open_study(spark, source, settings), model), settings
    )


def patient_shap(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Compute exact per-feature SHAP values for each patient's prediction."""
    return explanations.explode_attributions(
        _explain_predictions(open_study(spark, source, settings), model), ["patient"]
    )


def shap_summary(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Rank the model's features by mean absolute SHAP value across all patients."""
    study = open_study(spark, source, settings)
    importance_df = explanations.compute_mean_attributions(
        _explain_predictions(study, model)
    )
    labeled_df = features.with_feature_labels(
        importance_df, study.extract("nclp_naming")
    )
    return explanations.rank_features(
        labeled_df.select("feature", "label", "mean_abs_phi", "n_measured")
    )


def feature_effects(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize how low, high and missing values of each feature affect the deployed model's predictions."""
    study = open_study(spark, source, settings)
    return explanations.compute_feature_effects(
        _explain_predictions(study), study.deployed_model.borders
    )


def explain_predictions(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
    patient: int | None = None,
) -> DataFrame:
    """Return the SHAP waterfall steps from the base value to the prediction.

    Covers one ``patient`` if given, otherwise all patients with a low predicted eGFR.
    """
    study = (
        open_study(spark, source, settings)
        if patient is None
        else PatientStudy(spark, source, patient, settings)
    )
    egfr_model = study.model(model)
    features_df = study.current_features
    if patient is None:
        features_df = (
            egfr_model.score(features_df)
            .filter(F.col("prediction") < settings.low_egfr)
            .drop("prediction")
        )
    steps_df = explanations.build_waterfall_steps(
        egfr_model.explain(features_df), ["patient"]
    )
    labeled_df = features.with_feature_labels(steps_df, study.extract("nclp_naming"))
    return labeled_df.select(
        "patient",
        "feature",
        "label",
        "feature_value",
        "phi",
        "step_no",
        "running_value",
        "prediction",
    )


def screening_alerts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Recommend a kidney test when the predicted eGFR is low or a known cause of CKD is diagnosed."""
    study = open_study(spark, source, settings)
    return screening.build_screening_alerts(
        _score_patients(study, model), study.risk_profiles, settings
    ).drop("was_diagnosed")


def patient_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replace: bool = False,
    settings: Settings = DEFAULTS,
    publish_in: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write ``patient_report``: prediction, recommendation, reasons, latest measured eGFR and top features."""
    study = open_study(spark, source, settings).require(
        *PreparedStudy.EXTRACTS, "relevant_diseases", "nclp_naming"
    )
    table = open_output_table(spark, output, "patient_report", replace, publish_in)
    return table.write(_build_reports(study, model).select(*screening.REPORT_COLUMNS))


def patient_advice(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Return the advice for each patient's doctor, plus the top features with their values and effect directions."""
    return _build_reports(open_study(spark, source, settings), model).select(
        "patient", "advice", "factors"
    )


def patient_report_texts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULTS,
    model: str | None = None,
) -> DataFrame:
    """Render a short letter to each patient's doctor with the advice and its rationale."""
    return screening.render_report_texts(
        _build_reports(open_study(spark, source, settings), model), settings
    )


def deployed_model_error(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the deployed model's error by year and tree count to show drift and where boosting plateaus."""
    study = open_study(spark, source, settings)
    tree_outputs_df = study.deployed_model.tree_outputs(study.training_rows)
    return errors_by_tree_count(
        tree_outputs_df.withColumn("lab_year", F.year("g_entry")), "lab_year"
    )


def alert_threshold_curve(
    spark: SparkSession, source: str, step: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the detections and cost of each alert threshold against each patient's latest measured eGFR."""
    study = open_study(spark, source, settings)
    scored_df = study.deployed_model.score(
        study.features_at(features.get_latest_targets(study.targets))
    )
    return screening.compute_threshold_curve(
        scored_df, range(step, int(settings.egfr_cap) + 1, step), settings
    )


def _score_patients(study: Study, model: str | None) -> DataFrame:
    return (
        study.model(model).score(study.current_features).select("patient", "prediction")
    )


def _explain_predictions(study: Study, model: str | None = None) -> DataFrame:
    return study.model(model).explain(study.current_features)


def _build_reports(study: Study, model: str | None) -> DataFrame:
    egfr_model = study.model(model)
    settings = study.settings
    top_factors = explanations.top_factors(
        egfr_model.split_features, study.extract("nclp_naming")
    )
    alerts_df = screening.build_explained_alerts(
        egfr_model.explain(study.current_features),
        top_factors,
        study.risk_profiles,
        settings,
    )
    return screening.patient_report(
        alerts_df, kidney.egfr_status(study.egfr, settings), settings
    )
