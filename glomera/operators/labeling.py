"""Enrich lab panels with the patient's label, sex and body measurement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.operators.body import get_latest_daily_measures
from glomera.operators.relational import join_attributes, drop_null_rows, salted_join
from glomera.operators.timeline import ALL_SKEWED, Crowded, as_of


def resolve_patient_sex(sex_records: DataFrame) -> DataFrame:
    """Return one ``patient, sex`` row per patient with a recorded sex, resolving conflicts to the minimum value."""
    return (
        drop_null_rows(sex_records, ["patient", "sex"])
        .groupBy("patient")
        .agg(F.min("sex").alias("sex"))
    )


def build_labeled_panels(
    panels: DataFrame,
    labels: DataFrame,
    sexes: DataFrame,
    body: DataFrame,
    crowded: Crowded = ALL_SKEWED,
) -> DataFrame:
    """Return one row per panel with the patient's label, sex and the body measurement in effect on that day."""
    attributes = labels.join(sexes, "patient", "full")
    joined = as_of(
        panels, crowded, attributes=attributes, measure=get_latest_daily_measures(body)
    )
    return joined.select(*panels.columns, "attributes.*", "measure.*")


def join_panels_by_interval(
    panels: DataFrame,
    labels: DataFrame,
    sex_records: DataFrame,
    intervals: DataFrame,
    crowded: Crowded = ALL_SKEWED,
) -> DataFrame:
    """Run the legacy range join: one row per panel, sex record and measurement valid at the panel's time.

    A measurement is valid from ``date_lagged`` up to its own date or, if the two are equal, indefinitely from
    then on. Bounded intervals never overlap, so an as-of join finds the only one that can contain a panel.
    Each panel is then joined to that interval and the open-ended ones, rather than the patient's full history.
    """
    dated_intervals = drop_null_rows(intervals, ["measure_date"])
    start, end = (
        F.col(name).cast("timestamp_ntz") for name in ("date_lagged", "measure_date")
    )
    measure_days = dated_intervals.select(
        "patient", end.alias("entry"), F.col("measure_date").alias("day")
    ).distinct()

    def interval_key(start_date: Column) -> Column:
        return F.struct(start_date.cast("date").alias("closed_from"))

    matched_panels = drop_null_rows(
        as_of(panels, crowded, measured=measure_days), ["measured"]
    )
    candidate_keys = F.explode(
        F.array(interval_key(F.col("measured.day")), interval_key(F.lit(None)))
    )
    attributes = labels.join(
        drop_null_rows(sex_records, ["patient"]), "patient", "full"
    )
    keyed_intervals = join_attributes(
        dated_intervals, attributes, ["patient"], "left"
    ).withColumn("interval", interval_key(F.when(start < end, F.col("date_lagged"))))
    joined = salted_join(
        matched_panels.withColumn("interval", candidate_keys).drop("measured"),
        keyed_intervals,
        ["patient", "interval"],
    )
    return joined.filter(F.col("entry") >= start).select(
        *panels.columns,
        "ckd",
        "sex",
        "measure_date",
        "date_lagged",
        "bmi",
        "weight_kg",
        "height"
    )
