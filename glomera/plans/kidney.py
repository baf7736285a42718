"""Jobs that compare measured kidney function with recorded diagnoses and track it over time."""

from pyspark.sql import DataFrame, SparkSession

from glomera.operators import fhir, kidney, prognosis, staging
from glomera.settings import DEFAULTS, Settings
from glomera.study import Study, open_study


def diagnosis_vs_risk(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return patients with a CKD diagnosis or a low eGFR, indicating which of the two apply."""
    study = open_study(spark, source, settings)
    return kidney.compare_diagnosis_to_risk(
        study.diagnoses, study.worst_bands, settings
    )


def diagnosis_gap(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count patients by recorded diagnosis and lab risk, to show how many at-risk patients are undiagnosed."""
    return kidney.count_diagnosis_gap(diagnosis_vs_risk(spark, source, settings))


def undiagnosed_worklist(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List patients with low measured kidney function and no recorded CKD diagnosis."""
    study = open_study(spark, source, settings)
    return kidney.build_undiagnosed_worklist(study.diagnoses, study.egfr, settings)


def diagnosis_delay(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the time from each patient's first low eGFR to their first recorded CKD diagnosis."""
    study = open_study(spark, source, settings)
    return kidney.compute_diagnosis_delay(study.coded_lines, study.egfr, settings)


def low_egfr_episodes(
    spark: SparkSession,
    source: str,
    chronic_days: int = 90,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Group consecutive low eGFR results into episodes, distinguishing chronic from transient ones."""
    study = open_study(spark, source, settings)
    return kidney.low_egfr_episodes(
        kidney.build_egfr_series(study.egfr), chronic_days, settings, study.crowded
    )


def egfr_trend(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each patient's annual rate of change in eGFR."""
    return kidney.egfr_trend(
        kidney.build_egfr_series(open_study(spark, source, settings).egfr)
    )


def risk_band_transitions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count year-over-year patient transitions between risk bands."""
    return kidney.count_risk_band_transitions(open_study(spark, source, settings).egfr)


def ckd_stage_by_guideline(
    spark: SparkSession,
    source: str,
    confirm_days: int = 90,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign each patient's CKD stage (G1-G5, A1-A3) from eGFR and albuminuria sustained for ``confirm_days``."""
    study = open_study(spark, source, settings)
    return staging.assign_guideline_stages(
        study.labs, study.extract("urine_labs"), confirm_days, settings
    )


def egfr_from_creatinine(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate eGFR from creatinine, age and sex for patients who have never had an eGFR test."""
    study = open_study(spark, source, settings)
    return staging.estimate_egfr_from_creatinine(
        study.labs, study.sexes, _load_birth_dates(study), settings
    )


def acute_kidney_injury(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect episodes of acute creatinine rise, staged 1 to 3. A low eGFR during an episode may not be chronic."""
    return prognosis.detect_aki_episodes(
        open_study(spark, source, settings).labs, settings
    )


def kidney_failure_risk(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the two- and five-year kidney failure risk of patients with a low eGFR, for triage."""
    study = open_study(spark, source, settings)
    return prognosis.compute_kidney_failure_risk(
        study.labs,
        study.extract("urine_labs"),
        study.sexes,
        _load_birth_dates(study),
        settings,
    )


def _load_birth_dates(study: Study) -> DataFrame:
    patients = fhir.extract_valid_patients(study.extract("fhir_export")).select(
        "resource_id", "birth_date", *fhir.RECENCY_COLUMNS
    )
    return fhir.get_latest_patient_versions(patients)
