"""Jobs that transform raw extracts into the tables used for training and reporting.

A job that writes a table refuses to overwrite an existing one unless ``replace`` is set. The table can then be
queried by name in the ``publish_in`` catalog namespace or, if none is given, in the session that ran the job.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glomera.functions import model_input
from glomera.operators import body, diagnoses, features, labs, profiling
from glomera.settings import DEFAULTS, Settings
from glomera.sources.store import open_output_table
from glomera.sources.workspace import resolve_output_folder
from glomera.study import PreparedStudy, open_study

logger = logging.getLogger(__name__)


def preparation_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    publish_in: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Write all five prepared tables, skipping those that are up to date, and return row and patient counts.

    If ``publish_in`` is set, the tables are also registered by name in that catalog namespace.
    Names that already refer to other tables are overwritten only if ``replace`` is set.
    """
    study = PreparedStudy(spark, source, resolve_output_folder(spark, output), settings)
    table_counts = []
    for name, table in study.tables().items():
        table_counts.append(
            profiling.count_rows_and_patients(table).select(
                F.lit(name).alias("table_name"), "*"
            )
        )
        if publish_in:
            study.stored_table(name).publish_as(f"{publish_in}.{name}", replace)
    return reduce(DataFrame.unionByName, table_counts)


def diagnoses_build(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replace: bool = False,
    settings: Settings = DEFAULTS,
    publish_in: str | None = None,
) -> DataFrame:
    """Write ``diagnoses``: three-character codes per patient and year, extracted from free text."""
    study = open_study(spark, source, settings).require("dg_from_report", "mkn_10")
    stored = open_output_table(spark, output, "diagnoses", replace, publish_in).write(
        study.diagnoses
    )
    counts = diagnoses.case_count(stored, settings).first()
    logger.info(
        "diagnoses holds %d rows; %d patients have %s", *counts, settings.ckd_code
    )
    return stored


def clean_labs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return typed lab results with one timestamp each, excluding body measurements and invalid rows."""
    return open_study(spark, source, settings).results


def lab_quality_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replace: bool = False,
    settings: Settings = DEFAULTS,
    publish_in: str | None = None,
) -> DataFrame:
    """Write invalid lab rows to ``lab_quarantine``, and count all rows by test, unit and outcome."""
    study = open_study(spark, source, settings).require("labs_all")
    quarantine = open_output_table(spark, output, "lab_quarantine", replace, publish_in)
    return labs.count_audit_outcomes(
        study.labs,
        quarantine.write(labs.find_invalid_rows(study.labs, settings)),
        settings,
    )


def lab_panels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replace: bool = False,
    settings: Settings = DEFAULTS,
    publish_in: str | None = None,
) -> DataFrame:
    """Write ``pivot_lab_data`` with one column per test, and return one row per sample with an array of tests."""
    study = open_study(spark, source, settings).require("labs_all")
    open_output_table(spark, output, "pivot_lab_data", replace, publish_in).write(
        study.wide_panels
    )
    return study.stored_panels


def stable_height(spark: SparkSession, source: str) -> DataFrame:
    """Return recorded body measurements with each height replaced by the patient's maximum height."""
    return body.with_max_height(open_study(spark, source).extract("bmi_dataset"))


def body_measures_from_labs(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract body measurements from the weight and height pairs in the lab results."""
    return body.body_measures_from_labs(
        body.extract_body_readings(open_study(spark, source).labs, settings), settings
    )


def body_measures(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all body measurements with missing heights imputed and the previous measurement date added."""
    return body.with_previous_measure_date(open_study(spark, source, settings).body)


def patient_bsa(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each patient's maximum body surface area by the Du Bois and Mosteller formulas."""
    return open_study(spark, source, settings).bsa


def year_labels(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each patient with a diagnosis in the label year by whether any of that year's diagnoses is CKD."""
    return open_study(spark, source, settings).labels


def labeled_dataset(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replace: bool = False,
    settings: Settings = DEFAULTS,
    publish_in: str | None = None,
) -> DataFrame:
    """Write ``labeled_dataset`` (panels with label, sex and body measurement) and return it without test columns."""
    study = open_study(spark, source, settings).require(*PreparedStudy.EXTRACTS)
    stored = open_output_table(
        spark, output, "labeled_dataset", replace, publish_in
    ).write(study.wide_labeled)
    return stored.select(
        "patient",
        "entry",
        "n_tests",
        "ckd",
        "sex",
        "measure_date",
        "bmi",
        "weight_kg",
        "height",
    )


def egfr_results(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replace: bool = False,
    settings: Settings = DEFAULTS,
    publish_in: str | None = None,
) -> DataFrame:
    """Write ``nclp_patients``: eGFR results at minute granularity, with body surface area and risk band."""
    study = open_study(spark, source, settings).require("labs_all", "bmi_dataset")
    return open_output_table(spark, output, "nclp_patients", replace, publish_in).write(
        study.egfr
    )


def target_events(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct eGFR results that can serve as prediction targets."""
    return features.extract_target_events(open_study(spark, source, settings).egfr)


def training_features(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each eGFR result with the latest value of every feature as of its timestamp."""
    return open_study(spark, source, settings).training_rows


def latest_features(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each patient's current non-missing features, one row per feature."""
    return features.unpivot_features(
        open_study(spark, source, settings).current_features
    )


def sparse_features(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each patient's current non-missing features as a map, the format used in scoring requests."""
    current_features = open_study(spark, source, settings).current_features
    return current_features.select(
        "patient",
        "sex",
        model_input.build_feature_map(model_input.is_male()).alias("features"),
    )


def feature_labels(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the model's features in vector order, with human-readable labels."""
    study = open_study(spark, source, settings)
    labeled_features = features.with_feature_labels(
        features.build_feature_index(study.history, settings),
        study.extract("nclp_naming"),
    )
    return labeled_features.select("feature", "feature_no", "label")
