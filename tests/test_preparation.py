"""Tests for the preparation pipeline: stored tables, restarts and hand-computed cases."""

import logging
from pathlib import Path

import pytest

from glomera import Settings
from glomera.plans import legacy, preparation
from glomera.sources import files
from glomera.sources.extracts import MissingInputError
from glomera.sources.store import StoredTable, TableExistsError
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    run_definition,
    lab_row,
    measurement_row,
    report_row,
    write_source,
)

DEFINITIONS = {
    "diagnoses": "diagnoses_build",
    "pivot_lab_data": "lab_panels",
    "labeled_dataset": "labeled_dataset",
    "nclp_patients": "egfr_results",
    "training_features": "training_features",
}


def list_completed_versions(output_dir: Path) -> set[Path]:
    return {marker.parent for marker in output_dir.glob("*/*/_COMPLETE")}


def unpivot_non_null(wide_df):
    code_columns = [
        column for column in wide_df.columns if column.removeprefix("-").isdigit()
    ]
    long_df = wide_df.unpivot(
        ["patient", "entry"], code_columns, "nclp", "lab_value"
    ).dropna()
    return long_df.withColumn("nclp", long_df.nclp.cast("int"))


@pytest.fixture
def unpublished_afterwards(spark):
    """Drop the published tables on teardown, since later tests share the catalog."""
    yield
    for name in DEFINITIONS:
        spark.sql(f"DROP TABLE IF EXISTS default.{name}")


def test_changed_input_or_settings_invalidate_stored_tables(spark, tmp_path):
    def run_and_count_rows(settings=Settings()):
        counts_df = preparation.preparation_run(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), settings
        )
        return {row.table_name: row.n_rows for row in counts_df.collect()}

    write_source(tmp_path / "in")
    assert run_and_count_rows() == dict.fromkeys(DEFINITIONS, 0)
    write_source(
        tmp_path / "in",
        labs_all=[lab_row(1, "2020-01-01", 5, "1")],
        bmi_dataset=[measurement_row(1, None)],
    )
    assert (
        run_and_count_rows()["pivot_lab_data"],
        run_and_count_rows()["nclp_patients"],
    ) == (1, 0)
    assert run_and_count_rows(Settings(egfr_test=5))["nclp_patients"] == 1


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    source = write_source(tmp_path / "in")
    Path(source, "patient_sex.parquet").unlink()
    with pytest.raises(MissingInputError, match="patient_sex"):
        preparation.preparation_run(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_diagnoses_build_logs_counts_and_requires_replace_to_overwrite(
    spark, tmp_path, caplog
):
    report_rows = [
        report_row(1, "2020-01-01", "N19: a", "I10"),
        report_row(1, "2021-01-01", "N18"),
        report_row(2, None, None, "a"),
    ]
    source = write_source(tmp_path / "in", dg_from_report=report_rows)
    output = str(tmp_path / "out")
    with caplog.at_level(logging.INFO, "glomera"):
        preparation.diagnoses_build(spark, source, output)
    assert "4 rows; 2 patients have n18" in caplog.text
    with pytest.raises(TableExistsError):
        preparation.diagnoses_build(spark, source, output)
    assert preparation.diagnoses_build(spark, source, output, replace=True).count() == 4


def test_panel_to_measurement_join_in_default_and_legacy_datasets(spark, tmp_path):
    source = write_source(
        tmp_path,
        labs_all=[
            lab_row(1, day, 1, "1")
            for day in ("2020-01-05", "2020-01-25", "2020-02-06")
        ],
        bmi_dataset=[
            measurement_row(1, day)
            for day in ("2020-01-10", "2020-01-20", "2020-01-30")
        ],
    )
    day_exprs = ("day(entry)", "day(measure_date)")
    assert_same_rows(
        preparation.labeled_dataset(spark, source).selectExpr(*day_exprs),
        [(5, None), (25, 20), (6, 30)],
    )
    assert_same_rows(
        legacy.labeled_dataset_as_written(spark, source).selectExpr(*day_exprs),
        [(25, 10), (25, 30), (6, 10)],
    )


def test_training_features_are_point_in_time_correct(spark, tmp_path):
    history_rows = [
        lab_row(1, "2020-01-01", 1, "1"),
        lab_row(1, "2020-01-01", 2, "2"),
        lab_row(1, "2020-01-02", 1, "3"),
    ]
    leakage_rows = [
        lab_row(1, "2020-01-04", 2, "9"),
        lab_row(1, "2020-01-02", 8574, "70"),
    ]
    source = write_source(
        tmp_path,
        labs_all=[
            *history_rows,
            *leakage_rows,
            lab_row(1, "2020-01-02", 17339, "1"),
            lab_row(1, "2020-01-03", 17339, "0.5"),
        ],
        bmi_dataset=[measurement_row(1, "2020-01-03", bmi=30.0)],
        patient_sex=[(1, "F")],
    )
    assert_same_rows(
        preparation.training_features(spark, source),
        [
            (
                1,
                parse_timestamp("2020-01-02 08:00"),
                60.0,
                "F",
                None,
                [(1, 3.0), (2, 2.0)],
            ),
            (
                1,
                parse_timestamp("2020-01-03 08:00"),
                30.0,
                "F",
                30.0,
                [(1, 3.0), (2, 2.0)],
            ),
        ],
    )


def test_pivot_table_supports_many_lab_codes(spark, tmp_path):
    rows = [lab_row(code % 3, "2020-01-01", code, str(code)) for code in range(-1, 700)]
    preparation.lab_panels(
        spark, write_source(tmp_path / "in", labs_all=rows), str(tmp_path / "out")
    )
    wide_df = StoredTable(spark, str(tmp_path / "out" / "pivot_lab_data")).read()
    expected = [
        (code % 3, parse_timestamp("2020-01-01 08:00"), code, float(code))
        for code in range(-1, 700)
    ]
    assert_same_rows(unpivot_non_null(wide_df), expected)


def test_sparse_feature_map_matches_latest_features(spark, awkward_source):
    entries_df = preparation.sparse_features(spark, awkward_source).selectExpr(
        "patient", "explode(features)"
    )
    assert_same_rows(
        entries_df,
        run_definition(awkward_source, "latest_features").drop_columns("observed_at"),
    )
