"""Kidney function (eGFR) readings, trends over time, and detection of undiagnosed patients."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glomera.functions.clinical import STANDARD_BSA, egfr_per_minute, risk_band
from glomera.functions.values import to_epoch_seconds
from glomera.operators.diagnoses import get_ckd_diagnosed_patients
from glomera.operators.labs import parse_lab_values, select_test
from glomera.operators.relational import join_attributes, drop_null_rows
from glomera.operators.timeline import ALL_SKEWED, Crowded, add_running_totals
from glomera.settings import DEFAULTS, Settings

_SECONDS_PER_YEAR = 365.25 * 24 * 3600


def extract_egfr_readings(labs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return all eGFR rows in an accepted unit, even unparseable ones, with per-minute ``egfr`` and ``risk_band``."""
    parsed = parse_lab_values(
        select_test(labs, settings.egfr_test, settings.egfr_units), settings
    )
    return with_risk_band(
        parsed.select("patient", "entry", "unit", "lab_value"), settings
    )


def with_risk_band(results: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add per-minute ``egfr`` and its ``risk_band`` to parsed eGFR results."""
    scaled = results.withColumn("egfr", egfr_per_minute(F.col("lab_value"), settings))
    return scaled.withColumn("risk_band", risk_band(F.col("egfr"), settings))


def join_bsa(readings: DataFrame, bsa: DataFrame) -> DataFrame:
    """Join body surface area to the readings, dropping patients without one.

    ``convert_gfr`` is informational and is never applied to ``egfr``.
    """
    joined = join_attributes(
        readings, drop_null_rows(bsa.select("patient", "bsa"), ["bsa"]), ["patient"]
    )
    convert_gfr = (F.col("bsa") / STANDARD_BSA).alias("convert_gfr")
    return joined.select(
        "patient", "entry", "unit", "lab_value", "bsa", convert_gfr, "egfr", "risk_band"
    )


def worst_bands(readings: DataFrame, bsa: DataFrame) -> DataFrame:
    """Return the worst ``risk_band`` of each patient in :func:`join_bsa`, aggregating before the join."""
    worst = readings.groupBy("patient").agg(F.max("risk_band").alias("risk_band"))
    return worst.join(drop_null_rows(bsa, ["bsa"]), "patient", "left_semi")


def build_egfr_series(egfr: DataFrame) -> DataFrame:
    """Deduplicate to one row per patient and timestamp, keeping the lowest eGFR."""
    return (
        drop_null_rows(egfr, ["entry", "egfr"])
        .groupBy("patient", "entry")
        .agg(F.min("egfr").alias("egfr"))
    )


def egfr_status(egfr: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize each patient's latest and worst eGFR, and when it was first low. Supports streaming input.

    Timestamp ties are broken by the lowest value. Results without a timestamp contribute only to the worst
    values and ``n_results``.
    """
    value, entry = F.col("egfr"), F.col("entry")
    recency = F.when(
        entry.isNotNull() & value.isNotNull(),
        F.struct(entry, (-value).alias("negated")),
    )
    summary = egfr.groupBy("patient").agg(
        F.max(recency).alias("last"),
        F.min(value).alias("min_egfr"),
        F.max("risk_band").alias("worst_band"),
        F.min(F.when(_is_low_egfr(settings), entry)).alias("first_low"),
        F.count("*").alias("n_results"),
    )
    last_egfr = -F.col("last.negated")
    return summary.withColumns(
        {
            "last_entry": F.col("last.entry"),
            "last_egfr": last_egfr,
            "last_band": risk_band(last_egfr, settings),
        }
    ).drop("last")


def find_worsened_patients(
    incoming: DataFrame, existing: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return patients whose incoming eGFR results put them in a worse risk band than their existing results."""
    incoming_status = egfr_status(incoming, settings).select(
        "patient", "min_egfr", "first_low", "worst_band"
    )
    existing_bands = existing.groupBy("patient").agg(
        F.max("risk_band").alias("known_band")
    )
    return incoming_status.join(existing_bands, "patient", "left").filter(
        F.col("worst_band") > F.zeroifnull("known_band")
    )


def compare_diagnosis_to_risk(
    diagnoses: DataFrame, egfr: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``patient, was_diagnosed, risk_band`` for patients with a CKD diagnosis, an at-risk eGFR, or both."""
    at_risk = (
        egfr.filter(F.col("risk_band") > 0)
        .groupBy("patient")
        .agg(F.max("risk_band").alias("risk_band"))
    )
    diagnosed_or_at_risk = get_ckd_diagnosed_patients(diagnoses, settings).join(
        at_risk, "patient", "full"
    )
    return diagnosed_or_at_risk.fillna(0, ["was_diagnosed", "risk_band"])


def count_diagnosis_gap(comparison: DataFrame) -> DataFrame:
    """Count the patients from :func:`compare_diagnosis_to_risk` by diagnosis status and risk band.

    Rows where ``was_diagnosed`` is 0 make up the diagnosis gap.
    """
    return comparison.groupBy("was_diagnosed", "risk_band").agg(
        F.count("*").alias("n_patients")
    )


def build_undiagnosed_worklist(
    diagnoses: DataFrame, egfr: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return patients with an at-risk eGFR but no CKD diagnosis, with an eGFR summary for clinical follow-up."""
    readings = (
        drop_null_rows(egfr, ["egfr"])
        .groupBy("patient", "entry")
        .agg(F.min("egfr").alias("egfr"), F.max("risk_band").alias("risk_band"))
    )
    low_entry = F.when(_is_low_egfr(settings), F.col("entry"))
    summary = readings.groupBy("patient").agg(
        F.max("risk_band").alias("risk_band"),
        F.min("egfr").alias("min_egfr"),
        F.count(low_entry).alias("n_low"),
        F.min(low_entry).alias("first_low"),
        F.max("entry").alias("last_entry"),
        F.max_by("egfr", "entry").alias("last_egfr"),
    )
    return summary.filter(F.col("risk_band") > 0).join(
        get_ckd_diagnosed_patients(diagnoses, settings), "patient", "left_anti"
    )


def compute_diagnosis_delay(
    coded_reports: DataFrame, egfr: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the days from each patient's first low eGFR to their first CKD diagnosis in the coded report lines."""
    first_low = (
        drop_null_rows(egfr.filter(_is_low_egfr(settings)), ["entry"])
        .groupBy("patient")
        .agg(F.min("entry").cast("date").alias("first_low_date"))
    )
    first_ckd = (
        coded_reports.filter(F.col("code") == settings.ckd_code)
        .groupBy("patient")
        .agg(F.min("report_date").alias("first_ckd_date"))
    )
    joined = first_low.join(first_ckd, "patient", "left")
    return joined.withColumn(
        "delay_days", F.datediff("first_ckd_date", "first_low_date")
    )


def low_egfr_episodes(
    series: DataFrame,
    chronic_days: int = 90,
    settings: Settings = DEFAULTS,
    crowded: Crowded = ALL_SKEWED,
) -> DataFrame:
    """Find episodes of consecutive low readings in the output of :func:`build_egfr_series`.

    An episode is chronic if it spans at least ``chronic_days``. Readings are grouped by the number of
    preceding normal readings (gaps and islands). Each episode shares a group with the normal reading that
    ends it, so a group without one is still open.
    """
    is_low = _is_low_egfr(settings)
    is_normal = (~is_low).cast("long")
    low_entry = F.when(is_low, F.col("entry"))
    duration_days = F.datediff(
        F.col("last_entry").cast("date"), F.col("first_entry").cast("date")
    )
    return (
        add_running_totals(series, crowded, normal_so_far=(F.sum, is_normal))
        .groupBy("patient", F.col("normal_so_far") - is_normal)
        .agg(
            F.min(low_entry).alias("first_entry"),
            F.max(low_entry).alias("last_entry"),
            F.count(low_entry).alias("n_points"),
            F.min("egfr").alias("min_egfr"),
            F.bool_and(is_low).alias("is_open"),
        )
        .filter(F.col("n_points") > 0)
        .withColumn("is_chronic", duration_days >= chronic_days)
        .select(
            "patient",
            "first_entry",
            "last_entry",
            "n_points",
            "min_egfr",
            "is_chronic",
            "is_open",
        )
    )


def egfr_trend(series: DataFrame, min_days: int = 3) -> DataFrame:
    """Compute the least-squares eGFR slope per year for patients measured on at least ``min_days`` distinct days."""
    slope = F.regr_slope("egfr", to_epoch_seconds(F.col("entry"))) * _SECONDS_PER_YEAR
    summary = series.groupBy("patient").agg(
        F.count("*").alias("n_points"),
        F.min("entry").alias("first_entry"),
        F.max("entry").alias("last_entry"),
        F.avg("egfr").alias("mean_egfr"),
        slope.alias("slope_per_year"),
        F.count_distinct(F.col("entry").cast("date")).alias("n_days"),
    )
    return summary.filter(F.col("n_days") >= min_days).drop("n_days")


def count_risk_band_transitions(egfr: DataFrame) -> DataFrame:
    """Count year-over-year transitions between patients' worst annual risk bands."""
    patient_window = Window.partitionBy("patient").orderBy("lab_year")
    measured_next_year = (
        F.lead("lab_year").over(patient_window) == F.col("lab_year") + 1
    )
    cohort_window = Window.partitionBy("lab_year", "from_band")
    return (
        drop_null_rows(egfr, ["entry", "risk_band"])
        .groupBy("patient", F.year("entry").alias("lab_year"))
        .agg(F.max("risk_band").alias("from_band"))
        .withColumn(
            "to_band",
            F.when(measured_next_year, F.lead("from_band").over(patient_window)),
        )
        .groupBy("lab_year", "from_band", "to_band")
        .agg(F.count("*").alias("n_patients"))
        .withColumn(
            "patient_share",
            F.col("n_patients") / F.sum("n_patients").over(cohort_window),
        )
    )


def _is_low_egfr(settings: Settings) -> Column:
    return F.col("egfr") < settings.low_egfr
