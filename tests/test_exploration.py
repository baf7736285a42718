"""Tests for exploratory job behavior not covered by the SQL definitions: ordering, parameters, estimates, empty input."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from glomera.cli import discover_jobs
from glomera.operators import lab_statistics
from glomera.plans import conditions, coverage, reports, sql
from tests.support import (
    to_sorted_rows,
    assert_same_rows,
    parse_timestamp,
    run_definition,
    report_row,
    write_source,
)

# On empty input these jobs return zero-valued rows or a fixed set of rows; all other jobs return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "alert_threshold_curve": 20,
    "case_count": 1,
    "codes_per_disease": 1,
    "cohort_coverage": 1,
    "cohort_funnel": 7,
    "disease_code_usage": 1,
    "feature_labels": 2,
    "lab_coverage": 12,
    "report_profile": 4,
}


@pytest.mark.parametrize("name", sorted(sql.names() & set(discover_jobs())))
def test_job_handles_empty_source(spark, tmp_path, name):
    assert len(
        discover_jobs()[name](spark, write_source(tmp_path)).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_report_rows_are_sorted(spark, awkward_source):
    for job, column in [
        (reports.reports_per_year, "dg_year"),
        (reports.visit_histogram, "n_events"),
        (reports.patient_timeline, "report_date"),
    ]:
        actual = [(row[column],) for row in job(spark, awkward_source).collect()]
        assert actual == to_sorted_rows(actual)


def test_filtered_timeline_preserves_visit_numbers(spark, tmp_path):
    report_rows = [
        report_row(1, None, "A"),
        report_row(1, "2020-01-02", "B"),
        report_row(1, "2020-01-02", "C"),
        report_row(2, None, "B"),
    ]
    source = write_source(tmp_path, dg_from_report=report_rows)
    report_date = parse_timestamp("2020-01-02").date()
    assert (
        reports.patient_timeline(spark, source, report_date="2020-01-02").count() == 2
    )
    assert_same_rows(
        reports.patient_timeline(spark, source, 1, report_date, "B"),
        [(1, 2, report_date, "B", None)],
    )
    assert_same_rows(
        reports.patient_timeline(spark, source, patient=2), [(2, 1, None, "B", None)]
    )


def test_frequent_code_sets_apply_exact_min_support(spark, tmp_path):
    patients_by_code = {
        "A00": range(7),
        "B00": range(7),
        "C00": range(1, 7),
        "D00": range(700),
        "N18": range(2),
    }
    report_rows = [
        report_row(patient, None, code)
        for code, patients in patients_by_code.items()
        for patient in patients
    ]
    code_sets_df = conditions.frequent_code_sets(
        spark, write_source(tmp_path, dg_from_report=report_rows)
    )
    itemsets = ["a00", "b00", "a00 b00", "a00 d00", "b00 d00", "a00 b00 d00"]
    expected = [(codes.split(), 7, 2) for codes in itemsets] + [(["d00"], 700, 2)]
    assert_same_rows(code_sets_df.select("codes", "n_patients", "n_ckd"), expected)


def test_small_patient_counts_are_exact(spark, awkward_source):
    patients_by_group = defaultdict(list)
    for patient, entry, nclp, _ in to_sorted_rows(
        run_definition(awkward_source, "clean_labs")
    ):
        for key in [(nclp, entry.year), (nclp, None), (None, entry.year), (None, None)]:
            patients_by_group[key].append(patient)
    expected = [
        (*key, len(patients), len(set(patients)))
        for key, patients in patients_by_group.items()
    ]
    assert_same_rows(coverage.approx_patient_counts(spark, awkward_source), expected)


def test_large_patient_counts_are_within_tolerance_and_ignore_duplicates_and_partitioning(
    spark,
):
    results_df = spark.range(150_000).selectExpr(
        "id AS patient",
        "int(id < 20000) AS nclp",
        "TIMESTAMP_NTZ '2020-01-01 00:00:00' AS entry",
    )
    estimates_df = lab_statistics.estimate_patient_counts(results_df)
    assert all(
        row.approx_patients == pytest.approx(row.n_rows, rel=0.03)
        for row in estimates_df.collect()
    )
    for input_df in (
        results_df.union(results_df).repartition(5),
        results_df.coalesce(1),
    ):
        assert_same_rows(
            lab_statistics.estimate_patient_counts(input_df).drop("n_rows"),
            estimates_df.drop("n_rows"),
        )


def test_quartiles_are_observed_values_within_rank_tolerance(spark, medium_source):
    values_by_group = defaultdict(list)
    for row in (
        run_definition(medium_source, "clean_labs").sort_by("lab_value").to_pylist()
    ):
        values_by_group[row["nclp"], row["entry"].year].append(row["lab_value"])
    summaries = coverage.approx_lab_quantiles(spark, medium_source).collect()
    assert len(summaries) == len(values_by_group)
    for row in summaries:
        values = values_by_group[row.nclp, row.lab_year]
        assert (row.n_rows, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for probability, quartile in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            assert quartile in values
            assert (
                bisect_left(values, quartile) <= (probability + 0.01) * len(values) + 1
            )
            assert (
                bisect_right(values, quartile) >= (probability - 0.01) * len(values) - 1
            )
