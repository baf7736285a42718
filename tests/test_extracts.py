"""Tests that extracts are read consistently from directories and catalogs, and that missing input is detected."""

import pyarrow.parquet as pq
import pytest
from glomera.sources.extracts import (
    MissingInputError,
    check_extracts,
    conform_to_schema,
    compute_fingerprint,
    scan_table,
)
from tests.support import assert_same_rows, lab_row, write_source

HOSPITAL_HEADERS = {
    "labs_all": [
        "Patient",
        "EntryDate",
        "EntryTime",
        "NCLP",
        "Analyte",
        "ValueNumber",
        "Unit",
    ],
    "bmi_dataset": ["Patient", "date", "BMI", "Weight (kg)", "Height"],
    "dg_from_report": ["Patient", "Date", "mainDgCode", "OtherDgCode"],
    "mkn_10": ["KodSTeckou", "Nazev", "NazevPlny"],
}


def test_conform_to_schema_casts_types_and_reports_missing_columns(spark):
    df = spark.createDataFrame([("7", "F", 1)], "PATIENT string, Sex string, other int")
    assert_same_rows(conform_to_schema(df, "patient_sex"), [(7, "F")])
    with pytest.raises(MissingInputError, match="sex"):
        conform_to_schema(df.drop("Sex"), "patient_sex")


def test_file_with_missing_column_is_rejected(spark, tmp_path):
    source = write_source(tmp_path)
    pq.write_table(
        pq.read_table(tmp_path / "labs_all.parquet").drop_columns("unit"),
        tmp_path / "labs_all.parquet",
    )
    with pytest.raises(MissingInputError, match="unit"):
        check_extracts(spark, source, ["mkn_10", "labs_all"])


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    def get_fingerprint():
        return compute_fingerprint(scan_table(spark, str(tmp_path), "labs_all"))

    write_source(tmp_path)
    initial_fingerprint = get_fingerprint()
    assert get_fingerprint() == initial_fingerprint
    write_source(tmp_path, labs_all=[lab_row(1, "2020-01-01", 1, "1")])
    assert get_fingerprint() != initial_fingerprint
