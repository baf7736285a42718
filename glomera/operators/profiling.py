"""Profiling and inspection helpers for patient-level tables."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.functions.values import finite_or_null
from glomera.operators.relational import (
    join_attributes,
    drop_null_rows,
    aggregate_to_rows,
)


def profile_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, non-null and distinct counts per column in a single scan. Null counts as a distinct value.

    For double columns, NaN and infinities are treated as null and the distinct count is skipped.
    """

    def build_column_stats(column: str) -> Column:
        is_double = dict(rows.dtypes)[column] == "double"
        n_rows = F.count("*")
        n_filled = F.count(finite_or_null(F.col(column)) if is_double else column)
        n_distinct = (
            F.lit(None)
            if is_double
            else F.count_distinct(column) + (n_filled < n_rows).cast("long")
        )
        return F.struct(
            F.lit(column).alias("column_name"),
            n_rows.alias("n_rows"),
            n_filled.alias("n_filled"),
            n_distinct.cast("long").alias("n_distinct"),
        )

    return aggregate_to_rows(rows, map(build_column_stats, columns))


def count_rows_and_patients(rows: DataFrame) -> DataFrame:
    """Return a single row with the row count (``n_rows``) and distinct non-null patient count (``n_patients``)."""
    return rows.agg(
        F.count("*").alias("n_rows"), F.count_distinct("patient").alias("n_patients")
    )


def find_most_frequent_patient(rows: DataFrame) -> int | None:
    """Return the patient with the most rows, breaking ties by smallest ID, or ``None`` if no row has a patient."""
    counts = drop_null_rows(rows, ["patient"]).groupBy("patient").count()
    top_row = counts.orderBy(F.desc("count"), "patient").first()
    return top_row.patient if top_row else None


def filter_patient_rows(
    rows: DataFrame, patient: int | None, **filters: Any
) -> DataFrame:
    """Return one patient's rows that match the given column values. Filters set to ``None`` are ignored."""
    return filter_by_values(rows.filter(F.col("patient") == F.lit(patient)), **filters)


def filter_by_values(rows: DataFrame, **filters: Any) -> DataFrame:
    """Return the rows that match all given column values. Filters set to ``None`` are ignored."""
    for column, value in filters.items():
        if value is not None:
            rows = rows.filter(F.col(column) == F.lit(value))
    return rows


def trace_entries(
    labeled: DataFrame, egfr: DataFrame, bsa: DataFrame, egfr_test: int
) -> DataFrame:
    """Full outer join labeled panels with eGFR results by patient and timestamp, keeping null timestamps."""
    panel_egfr = F.get(F.filter("tests", lambda test: test.nclp == egfr_test), 0)
    panels = labeled.select(
        "patient",
        "entry",
        "n_tests",
        "ckd",
        "sex",
        "bmi",
        panel_egfr.lab_value.alias("panel_value"),
    )
    egfr_summary = egfr.groupBy("patient", "entry").agg(
        F.count("*").alias("n_results"),
        F.min("egfr").alias("egfr"),
        F.min_by("risk_band", "egfr").alias("risk_band"),
    )
    joined = panels.join(egfr_summary, ["patient", "entry"], "full").fillna(
        0, ["n_results"]
    )
    in_labeled = F.col("n_tests").isNotNull().alias("in_labeled")
    with_bsa = join_attributes(
        joined, bsa.select("patient", "bsa"), ["patient"], "left"
    )
    return with_bsa.select("patient", "entry", in_labeled, *joined.columns[2:], "bsa")
