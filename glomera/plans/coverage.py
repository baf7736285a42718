"""Jobs that measure lab data coverage of the cohort and each test's suitability as a model feature."""

from pyspark.sql import DataFrame, SparkSession

from glomera.operators import (
    coverage,
    kidney,
    lab_statistics,
    labeling,
    labs,
    profiling,
)
from glomera.settings import DEFAULTS, Settings
from glomera.study import PatientStudy, open_study


def cohort_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count patients with reports, with lab rows and with an eGFR test, and compute the share tested."""
    study = open_study(spark, source, settings)
    return coverage.cohort_coverage(study.labs, study.reports, settings)


def cohort_funnel(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report row and patient attrition at each stage from raw lab rows to training rows."""
    study = open_study(spark, source, settings)
    return coverage.cohort_funnel(study.labs, study.bsa, study.sexes, settings)


def lab_presence(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag which kidney-related tests each patient has ever had."""
    return coverage.flag_lab_presence(
        open_study(spark, source, settings).results, settings.kidney_tests
    )


def lab_coverage(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the number and share of patients who have ever had each kidney-related test."""
    return coverage.lab_coverage(
        lab_presence(spark, source, settings), settings.kidney_tests
    )


def pivot_labs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot lab results to one row per sample and one column per kidney-related test."""
    return labs.pivot_results(
        open_study(spark, source, settings).results, settings.kidney_tests
    )


def missing_targets(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return patients who have an eGFR value but are missing from the eGFR table, with the reason."""
    study = open_study(spark, source, settings)
    return coverage.find_missing_targets(study.labs, study.bsa, settings)


def select_test(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw eGFR rows in accepted units, including those with unparseable values."""
    return labs.select_test(
        open_study(spark, source).labs, settings.egfr_test, settings.egfr_units
    )


def patient_lab_lookup(
    spark: SparkSession,
    source: str,
    patient: int | None = None,
    test: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return raw and parsed values for one patient and test; defaults to the patient with the most rows and eGFR."""
    lab_rows = open_study(spark, source).labs
    if patient is None:
        patient = profiling.find_most_frequent_patient(lab_rows)
    patient_rows = profiling.filter_patient_rows(
        lab_rows, patient, nclp=settings.egfr_test if test is None else test
    )
    return labs.parse_lab_values(patient_rows, settings).select(
        "patient", "nclp", "entry", "value_number", "lab_value", "unit"
    )


def patient_trace(
    spark: SparkSession,
    source: str,
    patient: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Trace one patient across the labelled, eGFR and body surface area tables.

    Shows at which step a result is changed or dropped. Defaults to the patient with the most lab rows.
    """
    if patient is None:
        patient = profiling.find_most_frequent_patient(open_study(spark, source).labs)
    study = PatientStudy(spark, source, patient, settings)
    labels = profiling.filter_patient_rows(study.labels, patient)
    labeled = labeling.build_labeled_panels(
        study.panels, labels, study.sexes, study.stored_body, study.crowded
    )
    return profiling.trace_entries(labeled, study.egfr, study.bsa, settings.egfr_test)


def lab_history_depth(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how much lab history is available as of each eGFR result."""
    study = open_study(spark, source, settings)
    return coverage.lab_history_depth(study.egfr, study.panels, study.crowded)


def retest_intervals(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how often each test is repeated for the same patient, and the interval in days."""
    return lab_statistics.compute_retest_intervals(
        open_study(spark, source, settings).results
    )


def feature_staleness(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how often each lab feature is populated in the training rows, and the age of its values."""
    study = open_study(spark, source, settings)
    return lab_statistics.feature_staleness(study.features_at(study.targets))


def target_leak_check(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate each test with the same sample's eGFR, to validate the list of tests that leak the target."""
    study = open_study(spark, source, settings)
    return lab_statistics.check_target_leakage(
        study.results, kidney.build_egfr_series(study.egfr), settings
    )


def approx_patient_counts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct patients per test and year, with totals, in a single pass over the lab rows."""
    return lab_statistics.estimate_patient_counts(
        open_study(spark, source, settings).results
    )


def approx_lab_quantiles(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the min, max and approximate quartiles per test and year, to detect drift and outliers."""
    return lab_statistics.estimate_lab_quantiles(
        open_study(spark, source, settings).results
    )
