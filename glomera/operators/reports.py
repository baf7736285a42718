"""Volume metrics, consistency checks and CKD mention counts for raw report lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glomera.functions.diagnosis_text import (
    matches_condition,
    extract_code_prefix,
    split_diagnosis,
)
from glomera.operators.diagnoses import match_codes_by_description
from glomera.operators.relational import join_attributes, evaluate_once, drop_null_rows
from glomera.settings import DEFAULTS, Settings


def count_reports_per_year(reports: DataFrame) -> DataFrame:
    """Count report lines per calendar year, ordered by year with nulls first."""
    return (
        reports.groupBy(_report_year())
        .agg(F.count("*").alias("n_lines"))
        .orderBy("dg_year")
    )


def reports_per_day(reports: DataFrame) -> DataFrame:
    """Count report lines per day, omitting days without reports."""
    return reports.groupBy("report_date").agg(F.count("*").alias("n_lines"))


def build_visit_histogram(reports: DataFrame) -> DataFrame:
    """Count patients by year and number of lines with a main diagnosis, ordered by that number."""
    return (
        reports.groupBy("patient", _report_year())
        .agg(F.count("main_dg_code").alias("n_events"))
        .groupBy("dg_year", "n_events")
        .agg(F.count("*").alias("n_patients"))
        .orderBy("n_events", "dg_year")
    )


def reconcile_counts(reports: DataFrame) -> DataFrame:
    """Return each distinct main diagnosis with its code, its description and a line count for each.

    Both parts are derived from the diagnosis text, so a single aggregation by text yields both counts.
    """
    counts = (
        drop_null_rows(reports, ["main_dg_code"])
        .groupBy("main_dg_code")
        .agg(
            F.count("patient").alias("n_codes"),
            F.count("patient").alias("n_descriptions"),
        )
    )
    mismatch = (F.col("n_codes") != F.col("n_descriptions")).alias("mismatch")
    return counts.select(
        "main_dg_code", *_split_main_diagnosis(), "n_codes", "n_descriptions", mismatch
    )


def find_repeated_diagnoses(reports: DataFrame) -> DataFrame:
    """Return lines whose secondary diagnosis duplicates the main diagnosis description."""
    main_code, description = _split_main_diagnosis()
    duplicates = reports.filter(description == F.col("other_dg_code"))
    return duplicates.select(
        "patient", "report_date", "main_dg_code", main_code, description
    )


def find_same_day_matches(reports: DataFrame) -> DataFrame:
    """Join each distinct main diagnosis to the patient's same-day lines that list it as a secondary diagnosis."""
    join_keys = ["patient", "report_date", "description"]
    _, description = _split_main_diagnosis()
    main_diagnoses = (
        reports.select("patient", "report_date", "main_dg_code")
        .distinct()
        .select("*", description)
    )
    lines = reports.withColumnsRenamed(
        {"other_dg_code": "description", "main_dg_code": "line_main_dg_code"}
    )
    return join_attributes(lines, main_diagnoses, join_keys).select(
        *join_keys, "main_dg_code", "line_main_dg_code"
    )


def find_primary_cases(reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return distinct patient-years and diagnoses where the main diagnosis starts with the uppercase CKD code."""
    ckd_code = settings.ckd_code.upper()
    main_diagnosis = F.col("main_dg_code")
    code = extract_code_prefix(main_diagnosis)
    chapter = main_diagnosis.substr(1, 1)
    cases = (
        reports.filter(main_diagnosis.startswith(ckd_code))
        .select("patient", _report_year(), main_diagnosis, "other_dg_code")
        .distinct()
    )
    return cases.withColumns(
        {
            "code": code,
            "code_short": chapter,
            "is_n": (chapter == "N").cast("int"),
            "is_ckd": (code == ckd_code).cast("int"),
        }
    )


def compute_yearly_prevalence(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count patients with and without a CKD mention per year. Of the CKD codes, only ``ckd_code`` is matched."""
    return (
        _with_lowercase_texts(reports)
        .groupBy("patient", _report_year())
        .agg(
            F.bool_or(_mentions_ckd([settings.ckd_code], settings))
            .cast("int")
            .alias("is_ckd")
        )
        .groupBy("dg_year", "is_ckd")
        .agg(F.count("patient").alias("n_patients"))
    )


def count_ckd_definition_overlap(
    reports: DataFrame, dictionary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count patients for each combination of the four CKD case definitions."""
    lines = drop_null_rows(reports, ["patient"])
    has_main_code = (
        F.col("main_dg_code").startswith(settings.ckd_code.upper()).eqNullSafe(True)
    )
    text_flags = _with_lowercase_texts(lines).select(
        "patient",
        has_main_code.alias("by_main_code"),
        _mentions_ckd([settings.ckd_code], settings).alias("by_mention"),
        _mentions_ckd(settings.ckd_codes, settings).alias("by_text_rule"),
        F.lit(False).alias("by_dictionary"),
    )
    dictionary_matches = match_codes_by_description(lines, dictionary, settings).filter(
        F.col("code") == settings.ckd_code
    )
    flag_cols = text_flags.columns[1:]
    return (
        text_flags.unionByName(
            dictionary_matches.select("patient", F.lit(True).alias("by_dictionary")),
            True,
        )
        .groupBy("patient")
        .agg(*(F.bool_or(flag).alias(flag) for flag in flag_cols))
        .groupBy(*flag_cols)
        .agg(F.count("*").alias("n_patients"))
    )


def patient_timeline(reports: DataFrame) -> DataFrame:
    """Sort lines by patient and date, numbering each patient's distinct dates in ``visit_no`` with nulls first."""
    lines = reports.withColumn("visit", F.struct("patient", "report_date"))
    visit_window = Window.partitionBy("visit.patient").orderBy("visit.report_date")
    visits = (
        lines.select("visit")
        .distinct()
        .withColumn("visit_no", F.row_number().over(visit_window))
    )
    columns = ["patient", "visit_no", "report_date", "main_dg_code", "other_dg_code"]
    return join_attributes(lines, visits, ["visit"]).select(*columns).orderBy(*columns)


def _report_year() -> Column:
    return F.year("report_date").alias("dg_year")


def _split_main_diagnosis() -> tuple[Column, Column]:
    main_code, description = split_diagnosis(F.col("main_dg_code"))
    return main_code.alias("main_code"), description.alias("description")


def _with_lowercase_texts(reports: DataFrame) -> DataFrame:
    return evaluate_once(
        reports,
        lowered_main=F.lower("main_dg_code"),
        lowered_other=F.lower("other_dg_code"),
    )


def _mentions_ckd(codes: list[str] | tuple[str, ...], settings: Settings) -> Column:
    main_matches, other_matches = (
        matches_condition(F.col(column), codes, settings.ckd_phrases)
        for column in ("lowered_main", "lowered_other")
    )
    return main_matches | other_matches
