"""Exploratory jobs over the raw report records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from glomera.operators import profiling, reports
from glomera.settings import DEFAULTS, Settings
from glomera.study import open_study


def report_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return row, non-null and distinct counts for each report column."""
    columns = ["patient", "report_date", "main_dg_code", "other_dg_code"]
    return profiling.profile_columns(open_study(spark, source).reports, columns)


def reports_per_year(spark: SparkSession, source: str) -> DataFrame:
    """Count report records per calendar year."""
    return reports.count_reports_per_year(open_study(spark, source).reports)


def reports_per_day(spark: SparkSession, source: str) -> DataFrame:
    """Count report records per day to reveal gaps and spikes in the extract."""
    return reports.reports_per_day(open_study(spark, source).reports)


def visit_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Build a yearly histogram of patients by their number of records with a main diagnosis."""
    return reports.build_visit_histogram(open_study(spark, source).reports)


def reconcile_main_counts(spark: SparkSession, source: str) -> DataFrame:
    """Split each main diagnosis into code and description, and count records by each."""
    return reports.reconcile_counts(open_study(spark, source).reports)


def echoed_diagnoses(spark: SparkSession, source: str) -> DataFrame:
    """Find records whose secondary diagnosis duplicates the main diagnosis description."""
    return reports.find_repeated_diagnoses(open_study(spark, source).reports)


def same_day_matches(spark: SparkSession, source: str) -> DataFrame:
    """Find main diagnosis descriptions also recorded as a secondary diagnosis for the same patient and day."""
    return reports.find_same_day_matches(open_study(spark, source).reports)


def primary_cases(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return patient-years with CKD as the main diagnosis, along with their secondary diagnosis texts."""
    return reports.find_primary_cases(open_study(spark, source).reports, settings)


def yearly_prevalence(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count patients with and without a CKD mention per year."""
    return reports.compute_yearly_prevalence(
        open_study(spark, source).reports, settings
    )


def ckd_definition_overlap(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare patient counts across CKD definitions."""
    study = open_study(spark, source, settings)
    return reports.count_ckd_definition_overlap(
        study.reports, study.dictionary, settings
    )


def patient_timeline(
    spark: SparkSession,
    source: str,
    patient: int | None = None,
    report_date: date | str | None = None,
    main_dg_code: str | None = None,
) -> DataFrame:
    """Return one patient's report records in date order, optionally filtered by date or main diagnosis.

    Defaults to the patient with the most records.
    """
    reports_df = open_study(spark, source).reports
    if patient is None:
        patient = profiling.find_most_frequent_patient(reports_df)
    timeline_df = reports.patient_timeline(
        profiling.filter_patient_rows(reports_df, patient)
    )
    return profiling.filter_patient_rows(
        timeline_df, patient, report_date=report_date, main_dg_code=main_dg_code
    )
