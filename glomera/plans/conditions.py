"""Jobs for case counts, comorbidity and risk disease analysis."""

from pyspark.sql import DataFrame, SparkSession

from glomera.operators import conditions, diagnoses
from glomera.settings import DEFAULTS, Settings
from glomera.sources.workspace import materialize
from glomera.study import open_study


def case_count(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows and CKD patients in the diagnoses table."""
    return diagnoses.case_count(open_study(spark, source, settings).diagnoses, settings)


def yearly_case_counts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total, new and cumulative patients per diagnosis code and year."""
    return conditions.count_yearly_cases(open_study(spark, source, settings).diagnoses)


def codes_per_disease(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the diagnosis codes for each risk disease and for CKD."""
    return conditions.codes_per_disease(
        open_study(spark, source).extract("relevant_diseases"), settings
    )


def disease_code_usage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count patients per code on the risk list, to identify entries that can never trigger an alert."""
    disease_codes = codes_per_disease(spark, source, settings)
    return conditions.disease_code_usage(
        disease_codes, open_study(spark, source, settings).diagnoses
    )


def flag_relevant_codes(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each patient's codes to the risk disease list, keeping listed codes that match no patient."""
    study = open_study(spark, source, settings)
    patient_codes = materialize(study.diagnoses.select("patient", "code").distinct())
    return conditions.flag_relevant_codes(
        patient_codes, study.extract("relevant_diseases"), settings
    )


def patient_conditions(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-patient flags for CKD, type 2 diabetes and any listed risk disease."""
    return conditions.aggregate_patient_conditions(
        flag_relevant_codes(spark, source, settings)
    )


def comorbidity_table(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate patients by CKD and type 2 diabetes."""
    return conditions.build_comorbidity_table(
        patient_conditions(spark, source, settings)
    )


def risk_disease_odds(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the odds ratio of diagnosed CKD for each listed risk disease."""
    study = open_study(spark, source, settings)
    return conditions.compute_disease_odds_ratios(
        study.risk_profiles, study.extract("relevant_diseases")
    )


def risk_group_testing(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of patients with a kidney function test per risk disease and year."""
    study = open_study(spark, source, settings)
    return conditions.compute_risk_group_test_coverage(
        study.diagnoses, study.extract("relevant_diseases"), study.results, settings
    )


def frequent_code_sets(
    spark: SparkSession,
    source: str,
    min_percent: float = 1,
    min_patients: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find frequent itemsets of diagnosis codes and their CKD rates, as candidates for the risk list."""
    study = open_study(spark, source, settings)
    return conditions.find_frequent_code_sets(
        study.diagnoses, min_percent, min_patients, settings
    )
