"""KDIGO staging of chronic kidney disease (CKD) by eGFR and albuminuria, and eGFR estimation from creatinine."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glomera.functions.clinical import age_in_years, egfr_from_creatinine, risk_band
from glomera.operators.kidney import extract_egfr_readings
from glomera.operators.labs import select_test, filter_valid_results
from glomera.operators.relational import join_attributes, drop_null_rows
from glomera.settings import DEFAULTS, Settings

# KDIGO categories in order of increasing severity, and the exclusive upper eGFR bounds (ml/min) for G2 to G5.
_CATEGORIES = {"g": ("G1", "G2", "G3a", "G3b", "G4", "G5"), "a": ("A1", "A2", "A3")}
_EGFR_THRESHOLDS = (90, 60, 45, 30, 15)
# Inclusive albumin-to-creatinine ratio (ACR) range for category A2, by unit.
_MODERATE_ACR_RANGES = {"mg/mmol": (3, 30), "g/mol": (3, 30), "mg/g": (30, 300)}
# Minimum stages that qualify as CKD.
_MIN_DISEASE_CATEGORY = {"g": "G3a", "a": "A2"}


def assign_guideline_stages(
    labs: DataFrame,
    urine: DataFrame,
    confirm_days: int = 90,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each patient's latest category and confirmed stage for eGFR (``g_``) and albuminuria (``a_``).

    Each day takes the category of its worst result. The confirmed stage is the mildest category since the anchor day,
    the last result day at least ``confirm_days`` before the latest one, and is null if there is no anchor day.
    Results are aggregated by day first to bound window size.
    """
    graded = _grade_egfr(labs, settings).unionByName(
        _grade_albuminuria(urine, settings)
    )
    by_day = graded.groupBy("patient", "kind", F.col("entry").cast("date").alias("day"))
    day = F.col("day")
    patient_kind_window = Window.partitionBy("patient", "kind")
    with_anchor = (
        by_day.agg(F.max("grade").alias("grade"))
        .withColumn(
            "old_day",
            F.when(
                F.datediff(F.max(day).over(patient_kind_window), day) >= confirm_days,
                day,
            ),
        )
        .withColumn("anchor", F.max("old_day").over(patient_kind_window))
    )

    agg_exprs, has_ckd = [], F.lit(False)
    for kind, categories in _CATEGORIES.items():
        is_kind = F.col("kind") == kind
        stage = F.min(F.when(is_kind & (day >= F.col("anchor")), F.col("grade")))
        for suffix, grade in {
            "latest": F.max_by("grade", F.when(is_kind, day)),
            "stage": stage,
        }.items():
            agg_exprs.append(
                F.get(F.lit(list(categories)), grade).alias(f"{kind}_{suffix}")
            )
        has_ckd |= (stage >= categories.index(_MIN_DISEASE_CATEGORY[kind])).eqNullSafe(
            True
        )
    return with_anchor.groupBy("patient").agg(*agg_exprs, has_ckd.alias("has_ckd"))


def estimate_egfr_from_creatinine(
    labs: DataFrame, sexes: DataFrame, people: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate eGFR for each blood creatinine sample of patients who have no eGFR rows.

    ``people`` has one row per ``resource_id`` (the patient ID as a string) with its ``birth_date``. Each sample's
    minimum creatinine is used. Rows where the formula does not apply are kept with a null ``egfr``.
    """
    tested_patients = (
        labs.filter(F.col("nclp") == settings.egfr_test).select("patient").distinct()
    )
    samples_without_egfr = join_attributes(
        get_creatinine_samples(labs, settings),
        tested_patients,
        ["patient"],
        "left_anti",
    )
    with_demographics = join_attributes(
        samples_without_egfr, build_demographics(sexes, people), ["patient"], "left"
    )
    age = age_in_years(F.col("born"), F.col("entry").cast("date"))
    with_age = with_demographics.select(
        "patient", "entry", "creatinine", "sex", age.alias("age")
    )
    estimated = with_age.withColumn(
        "egfr",
        egfr_from_creatinine(F.col("creatinine"), F.col("sex"), F.col("age"), settings),
    )
    return estimated.withColumn("risk_band", risk_band(F.col("egfr"), settings))


def get_creatinine_samples(labs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the minimum positive blood creatinine (umol/L) per sample as ``patient, entry, creatinine``."""
    is_creatinine = F.col("nclp").isin(*settings.creatinine_tests)
    blood_creatinine = labs.filter(
        is_creatinine & F.col("unit").isin(*settings.creatinine_units)
    )
    by_sample = (
        filter_valid_results(blood_creatinine, settings)
        .filter(F.col("lab_value") > 0)
        .groupBy("patient", "entry")
    )
    return by_sample.agg(F.min("lab_value").alias("creatinine"))


def get_valid_egfr(labs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return eGFR results with a non-null patient, timestamp and value."""
    return drop_null_rows(
        extract_egfr_readings(labs, settings), ["patient", "entry", "egfr"]
    )


def get_albumin_ratios(urine: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid albumin-to-creatinine ratios in their original units."""
    return filter_valid_results(
        select_test(urine, settings.albumin_ratio_test, list(_MODERATE_ACR_RANGES)),
        settings,
    )


def build_demographics(sexes: DataFrame, people: DataFrame) -> DataFrame:
    """Return ``patient, sex, born`` for every patient with a recorded sex or a FHIR resource matching their ID."""
    patient_id = F.col("resource_id").try_cast("long")
    birth_date = F.col("birth_date").try_cast("date")
    with_valid_id = people.filter(patient_id.cast("string") == F.col("resource_id"))
    return sexes.join(
        with_valid_id.select(patient_id.alias("patient"), birth_date.alias("born")),
        "patient",
        "full",
    )


def _grade_egfr(labs: DataFrame, settings: Settings) -> DataFrame:
    return _select_grade(
        get_valid_egfr(labs, settings),
        "g",
        sum((F.col("egfr") < threshold).cast("int") for threshold in _EGFR_THRESHOLDS),
    )


def _grade_albuminuria(urine: DataFrame, settings: Settings) -> DataFrame:
    acr = F.col("lab_value")
    grades_by_unit = (
        F.when(
            F.col("unit") == unit,
            (acr >= lower_bound).cast("int") + (acr > upper_bound).cast("int"),
        )
        for unit, (lower_bound, upper_bound) in _MODERATE_ACR_RANGES.items()
    )
    return _select_grade(
        get_albumin_ratios(urine, settings).filter(acr >= 0),
        "a",
        F.coalesce(*grades_by_unit),
    )


def _select_grade(results: DataFrame, kind: str, grade: Column) -> DataFrame:
    return results.select(
        "patient", "entry", F.lit(kind).alias("kind"), grade.alias("grade")
    )
