"""Jobs that build prepared tables with legacy behaviour, for comparison with the output of earlier tooling.

These behaviours are known defects, and no other job reproduces them unless ``Settings.legacy`` is set:

* timestamps use a 12-hour clock without an a.m./p.m. marker;
* BMI is weight divided by unsquared height, and imputed heights are in metres;
* diagnosis codes from the dictionary lookup are not case-normalized, and N19 is not mapped to N18;
* a missing eGFR is assigned to the healthy risk band;
* panels are range-joined to body measurements by validity interval, which duplicates some and drops others.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from glomera.operators import body, labeling
from glomera.settings import DEFAULTS, Settings
from glomera.sources.workspace import materialize
from glomera.study import Study


def diagnoses_as_written(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the legacy diagnoses table, in which codes from the dictionary lookup are not normalized."""
    return _open_legacy_study(spark, source, settings).diagnoses


def body_measures_as_written(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the legacy body measurements, with BMI from unsquared height and imputed heights in metres."""
    return body.with_previous_measure_date(
        _open_legacy_study(spark, source, settings).body
    )


def egfr_results_as_written(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the legacy eGFR table, with 12-hour timestamps and missing results classified as healthy."""
    return _open_legacy_study(spark, source, settings).egfr


def labeled_dataset_as_written(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the legacy labelled table, joining panels to every body measurement whose interval covers them."""
    study = _open_legacy_study(spark, source, settings)
    intervals = materialize(body.with_previous_measure_date(study.body))
    sex_records = study.extract("patient_sex")
    return labeling.join_panels_by_interval(
        study.panels.drop("tests"), study.labels, sex_records, intervals, study.crowded
    )


def _open_legacy_study(spark: SparkSession, source: str, settings: Settings) -> Study:
    return Study(spark, source, replace(settings, legacy=True))
