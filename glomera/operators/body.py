"""Body measurements: weight, height, BMI and body surface area."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glomera.functions.clinical import (
    body_mass_index,
    bsa_du_bois,
    bsa_mosteller,
    impute_height,
)
from glomera.functions.values import finite_or_null, lab_number
from glomera.operators.relational import join_attributes, repeat_rows, drop_null_rows
from glomera.settings import DEFAULTS, Settings

BODY_COLUMNS = ("patient", "measure_date", "bmi", "weight_kg", "height")
# Measurements have no time of day, so same-day rows are sorted by value, ascending with nulls first.
_INTRADAY_SORT_COLUMNS = ("weight_kg", "height", "bmi")


def with_max_height(measurements: DataFrame) -> DataFrame:
    """Replace each recorded height with the patient's maximum height, or null if there is none."""
    cleaned = drop_null_rows(measurements, ["patient"]).withColumns(
        {name: finite_or_null(F.col(name)) for name in ("bmi", "weight_kg", "height")}
    )
    max_heights = cleaned.groupBy("patient").agg(F.max("height").alias("height"))
    return join_attributes(
        cleaned.drop("height"), max_heights, ["patient"], "left"
    ).select(*BODY_COLUMNS)


def extract_body_readings(labs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Extract dated weights and heights from raw labs as ``patient, entry_date, entry_time, analyte, lab_value``."""
    body_labs = drop_null_rows(
        labs.filter(F.col("nclp").isin(*settings.body_tests)), ["patient", "entry_date"]
    )
    lab_value = lab_number(F.col("value_number")).alias("lab_value")
    return body_labs.select("patient", "entry_date", "entry_time", "analyte", lab_value)


def body_measures_from_labs(
    readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot :func:`extract_body_readings` output to one row per sample with both a weight and a nonzero height."""

    def coalesce_analytes(analytes: Sequence[str]) -> Column:
        return F.coalesce(
            *(
                F.max(F.when(F.col("analyte") == name, F.col("lab_value")))
                for name in analytes
            )
        )

    weight = F.col("weight_kg")
    height = F.col("height")
    return (
        readings.groupBy(
            "patient", F.col("entry_date").alias("measure_date"), "entry_time"
        )
        .agg(
            coalesce_analytes(settings.weight_analytes).alias("weight_kg"),
            coalesce_analytes(settings.height_analytes).alias("height"),
        )
        .filter(weight.isNotNull() & (height != 0))
        .withColumn("bmi", body_mass_index(weight, height, settings))
        .select(*BODY_COLUMNS)
    )


def merge_body_measures(
    measurements: DataFrame, readings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing heights in the recorded measurements and union them with those derived from labs."""
    height = impute_height(F.col("height"), F.col("weight_kg"), F.col("bmi"), settings)
    recorded = with_max_height(measurements).withColumn("height", height)
    return recorded.unionByName(body_measures_from_labs(readings, settings))


def with_previous_measure_date(measurements: DataFrame) -> DataFrame:
    """Add ``date_lagged``: the date of the patient's previous row, defaulting to the current row's date.

    Only the first row of a day can lag to a different date, so the window runs over each patient's distinct
    dates instead of all their rows. This bounds the window partition size by the number of calendar days.
    """
    day_keys = ["patient", "measure_date"]
    distinct_rows = measurements.groupBy(
        *day_keys, F.struct(*_INTRADAY_SORT_COLUMNS).alias("reading")
    ).count()
    previous_date = F.lag("measure_date").over(
        Window.partitionBy("patient").orderBy("measure_date")
    )
    first_of_day = (
        distinct_rows.groupBy(*day_keys)
        .agg(F.min("reading").alias("reading"))
        .withColumn("previous", previous_date)
    )
    expanded = repeat_rows(
        distinct_rows.join(first_of_day, [*day_keys, "reading"], "left"), "count"
    )
    date_lagged = F.coalesce(
        F.when(F.col("copy_no") == 0, F.col("previous")), "measure_date"
    )
    return expanded.select(
        *day_keys, "reading.*", date_lagged.alias("date_lagged")
    ).select(*BODY_COLUMNS, "date_lagged")


def get_latest_daily_measures(measurements: DataFrame) -> DataFrame:
    """Return the last measurement per patient and day, effective from ``entry`` (the start of that day)."""
    return (
        drop_null_rows(measurements, ["measure_date"])
        .groupBy("patient", "measure_date")
        .agg(F.max(F.struct(*_INTRADAY_SORT_COLUMNS)).alias("last"))
        .select("patient", "measure_date", "last.*")
        .select(
            *BODY_COLUMNS, F.col("measure_date").cast("timestamp_ntz").alias("entry")
        )
    )


def compute_patient_bsa(measurements: DataFrame) -> DataFrame:
    """Compute each patient's maximum body surface area (Du Bois and Mosteller) and valid measurement count."""
    weight = F.col("weight_kg")
    height = F.col("height")
    return (
        measurements.filter((weight >= 0) & (height >= 0))
        .groupBy("patient")
        .agg(
            F.max(finite_or_null(bsa_du_bois(height, weight))).alias("bsa"),
            F.max(finite_or_null(bsa_mosteller(height, weight))).alias("bsa_mosteller"),
            F.count("*").alias("n_measures"),
        )
    )
