"""Tests for the command-line interface."""

import pytest

from glomera import Settings, Training, cli
from tests.support import assert_same_rows, report_row, write_source


def test_runs_job_with_settings_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    rows = [
        report_row(1, "2020-01-01", "E11"),
        report_row(2, "2020-01-01", "N18"),
        report_row(3, "2022-01-01", "E11"),
    ]
    source = write_source(tmp_path / "in", dg_from_report=rows)
    settings_path = tmp_path / "diabetes.toml"
    settings_path.write_text(
        'label_year = 2020\nlabel_codes = ["e11"]\n[training]\ntrees = 50\n'
    )
    assert cli.read_settings(settings_path) == Settings(
        label_year=2020, label_codes=("e11",), training=Training(trees=50)
    )
    cli.main(
        [
            "year_labels",
            "--source",
            source,
            "--settings",
            str(settings_path),
            "--result",
            str(tmp_path / "labels"),
        ]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "labels")), [(1, 1), (2, 0)])


def test_options_match_job_parameters():
    parser = cli.build_parser()
    assert (
        parser.parse_args(
            ["patient_timeline", "--source", "x", "--patient", "7"]
        ).patient
        == 7
    )
    assert (
        parser.parse_args(["lab_panels", "--source", "x", "--replace"]).replace is True
    )
    with pytest.raises(SystemExit):
        parser.parse_args(["reports_per_day", "--source", "x", "--replace"])
    assert all(name in parser.format_help() for name in cli.discover_jobs())
