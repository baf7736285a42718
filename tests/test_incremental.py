"""Tests that incremental jobs converge to the batch result regardless of arrival order or interruptions."""

import os
import random
import re
import time
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from glomera.cli import discover_jobs
from glomera.plans import incremental
from glomera.sources import files
from glomera.sources.schemas import EXTRACTS
from glomera.sources.store import StoredTable
from glomera.streaming.diagnosis_loads import IncrementalDiagnoses
from glomera.streaming.feeds import Destination, iter_pending_loads
from tests.support import (
    make_arrow_extract,
    assert_matches_definition,
    assert_same_rows,
    parse_timestamp,
    extract,
    lab_row,
    read_rows,
    report_row,
    write_source,
)

TABLE_BY_JOB = {
    "diagnoses_merge": "current_diagnoses",
    "fhir_patient_upsert": "fhir_current_patients",
    "stream_daily_lab_counts": "daily_lab_counts",
    "stream_egfr_status": "egfr_status",
    "stream_lab_panels": "current_panels",
    "stream_patient_scores": "patient_scores",
    "stream_unanswered_low_egfr": "low_egfr_follow_up",
}
STREAMING_JOBS = [name for name in TABLE_BY_JOB if name.startswith("stream_")]


def append_source_files(
    source_dir: Path, file_stem: str, days_old: int = 0, **tables
) -> str:
    """Append one Parquet file to the directory of each named extract and return the source path."""
    for name, rows in tables.items():
        (source_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        path = source_dir / f"{name}.parquet" / f"{file_stem}.parquet"
        pq.write_table(make_arrow_extract(name, rows), path)
        os.utime(path, (time.time() - days_old * 86_400,) * 2)
    return str(source_dir)


def shuffle_and_split(
    source: str, table_name: str, num_splits: int
) -> list[list[tuple]]:
    rows = read_rows(source, table_name)
    random.Random(1).shuffle(rows)
    return [rows[index::num_splits] for index in range(num_splits)]


def run_until_interrupted(job, monkeypatch, at_write: int, finish_it: bool) -> None:
    """Run a job and inject a failure at write ``at_write``: after its commit if ``finish_it``, otherwise before."""
    original_touch, marker_paths = files.touch, []

    def touch_or_fail(session, path):
        marker_paths.append(path)
        if len(marker_paths) < at_write or finish_it:
            original_touch(session, path)
        if len(marker_paths) == at_write:
            raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(files, "touch", touch_or_fail)
        job()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_recovers_from_failures_and_ingests_backdated_files(
    spark, awkward_source, tmp_path, monkeypatch, name
):
    streaming_splits = {
        table: shuffle_and_split(awkward_source, table, 3)
        for table in ("labs_all", "dg_from_report")
    }
    static_tables = {
        table: read_rows(awkward_source, table)
        for table in EXTRACTS
        if table not in streaming_splits
    }
    source = append_source_files(tmp_path / "in", "all", **static_tables)

    def run_job():
        return getattr(incremental, name)(
            spark, source, str(tmp_path / "out"), publish_in=name
        )

    spark.sql(f"CREATE NAMESPACE {name}")
    for part in (0, 1):
        append_source_files(
            tmp_path / "in",
            f"part{part}",
            **{table: splits[part] for table, splits in streaming_splits.items()},
        )
    run_until_interrupted(run_job, monkeypatch, at_write=2, finish_it=True)
    run_until_interrupted(run_job, monkeypatch, at_write=1, finish_it=False)
    append_source_files(
        tmp_path / "in",
        "part2",
        days_old=400,
        **{table: splits[2] for table, splits in streaming_splits.items()},
    )
    assert_matches_definition(run_job(), awkward_source, name)
    assert_matches_definition(
        spark.table(f"{name}.{TABLE_BY_JOB[name]}"), awkward_source, name
    )
    assert_matches_definition(run_job(), awkward_source, name)
    assert_matches_definition(
        StoredTable(spark, f"{tmp_path}/out/{TABLE_BY_JOB[name]}").read(),
        awkward_source,
        name,
    )


@pytest.mark.parametrize("name", sorted(TABLE_BY_JOB.keys() - STREAMING_JOBS))
def test_incremental_table_is_complete_when_read_by_path_or_name(
    spark, awkward_source, tmp_path, name
):
    spark.sql(f"CREATE NAMESPACE {name}")
    discover_jobs()[name](spark, awkward_source, str(tmp_path), publish_in=name)
    assert_matches_definition(
        spark.table(f"{name}.{TABLE_BY_JOB[name]}"), awkward_source, name
    )
    assert_matches_definition(
        StoredTable(spark, f"{tmp_path}/{TABLE_BY_JOB[name]}").read(),
        awkward_source,
        name,
    )


def test_stream_ingests_backdated_file_added_to_catalog_table(spark, tmp_path):
    source_dir = append_source_files(
        tmp_path / "in", "new", labs_all=[lab_row(1, "2020-01-01", 17339, "1")]
    )
    spark.sql("CREATE NAMESPACE late_files")
    spark.sql(
        f"CREATE TABLE late_files.labs_all USING parquet LOCATION '{source_dir}/labs_all.parquet'"
    )
    incremental.stream_egfr_status(spark, "catalog:late_files", str(tmp_path / "out"))
    append_source_files(
        tmp_path / "in",
        "restored",
        days_old=15_000,
        labs_all=[lab_row(2, "2020-01-01", 17339, "0.3")],
    )
    status_df = incremental.stream_egfr_status(
        spark, "catalog:late_files", str(tmp_path / "out")
    )
    assert_same_rows(status_df.select("patient", "last_egfr"), [(1, 60.0), (2, 18.0)])


@pytest.mark.parametrize(
    "name", ["stream_patient_scores", "stream_unanswered_low_egfr"]
)
def test_single_patient_batch_reads_only_matching_bucket(
    spark, small_source, tmp_path, written, name
):
    source = append_source_files(
        tmp_path / "in",
        "all",
        **{table: read_rows(small_source, table) for table in EXTRACTS},
    )
    patient = (
        getattr(incremental, name)(spark, source, str(tmp_path / "out")).first().patient
    )
    append_source_files(
        tmp_path / "in", "news", labs_all=[lab_row(patient, "2023-01-01", 17339, "0.3")]
    )
    written.clear()
    getattr(incremental, name)(spark, source, str(tmp_path / "out"))
    input_paths = " ".join(path for df in written for path in df.inputFiles())
    assert len(set(re.findall(r"bucket=\d+", input_paths))) == 1
    assert (
        "all.parquet/all" not in input_paths
        and "bmi_dataset" not in input_paths
        and "patient_sex" not in input_paths
    )


def test_replaced_file_with_same_row_counts_is_loaded(spark, tmp_path):
    for code in ("I10", "N18"):
        source = write_source(
            tmp_path / "in", dg_from_report=[report_row(1, "2020-01-01", code)]
        )
        merged_df = incremental.diagnoses_merge(spark, source, str(tmp_path / "out"))
    assert_same_rows(merged_df.select("code"), [("i10",), ("n18",)])


def test_single_file_source_streams_in_batches_and_rejects_changes(spark, tmp_path):
    rows = [lab_row(1, f"2020-0{month}-01", 17339, "1") for month in (1, 2, 3)]
    source = write_source(tmp_path / "in", labs_all=rows)
    output = tmp_path / "out"
    assert (
        incremental.stream_egfr_status(spark, source, str(output)).first().n_results
        == 3
    )
    assert len(list(output.glob("egfr_status/*/_COMPLETE"))) == 3
    write_source(tmp_path / "in", labs_all=rows * 2)
    with pytest.raises(ValueError, match="changed"):
        incremental.stream_egfr_status(spark, source, str(output))


def test_follow_up_status_updates_with_event_time_and_late_reports(spark, tmp_path):
    def ingest_and_get_status(file_stem, labs, reports):
        source = append_source_files(
            tmp_path / "in", file_stem, labs_all=labs, dg_from_report=reports
        )
        (follow_up,) = incremental.stream_unanswered_low_egfr(
            spark, source, str(tmp_path / "out")
        ).collect()
        return follow_up.status

    assert (
        ingest_and_get_status(
            "a",
            [lab_row(1, "2021-01-01", 17339, "0.5")],
            [report_row(2, "2021-04-01", "N18")],
        )
        == "waiting"
    )
    assert (
        ingest_and_get_status("b", [], [report_row(None, "2021-04-02", None)])
        == "overdue"
    )
    assert (
        ingest_and_get_status("c", [], [report_row(1, "2021-04-01", None, "susp. CKD")])
        == "answered"
    )


@pytest.mark.parametrize("at_write", [4, 5, 6])
def test_diagnoses_merge_resumes_after_interruption(
    spark, awkward_source, tmp_path, monkeypatch, at_write
):
    def run_job():
        return incremental.diagnoses_merge(
            spark, awkward_source, str(tmp_path), loads=2
        )

    run_until_interrupted(run_job, monkeypatch, at_write, finish_it=False)
    assert_matches_definition(run_job(), awkward_source, "diagnoses_merge")


def test_diagnoses_merge_is_idempotent_and_order_independent(
    spark, awkward_source, tmp_path
):
    catalog_df = extract(spark, "mkn_10", read_rows(awkward_source, "mkn_10"))
    table = IncrementalDiagnoses(
        spark, catalog_df, Destination.under(spark, str(tmp_path), "diagnoses")
    )
    first_batch, second_batch = shuffle_and_split(awkward_source, "dg_from_report", 2)
    for load_id, rows in [
        ("a", first_batch),
        ("b", second_batch),
        ("b", second_batch),
        ("a-again", first_batch),
    ]:
        table.merge(load_id, extract(spark, "dg_from_report", rows))
    assert table.done() == ["a", "b", "a-again"]
    assert_matches_definition(table.read(), awkward_source, "diagnoses_merge")


def test_pending_loads_exclude_rows_covered_by_completed_loads(spark):
    def count_pending_rows(days, completed_loads):
        df = spark.createDataFrame(
            [(day and date(2020, 1, day),) for day in days], "loaded date"
        )
        return {
            load_id: load_df.count()
            for load_id, load_df in iter_pending_loads(
                df, "loaded", "here", completed_loads, count=2
            )
        }

    initial_loads = count_pending_rows([None, 1, 1, 2, 3], completed_loads=[])
    assert list(initial_loads.values()) == [3, 2]
    assert count_pending_rows([None, 1, 1, 2, 3], initial_loads) == {}
    assert list(count_pending_rows([None, 1, 1, 2, 3, 9], initial_loads).values()) == [
        1
    ]
    assert list(count_pending_rows([None, 1, 1, 2, 3, 3], initial_loads).values()) == [
        1,
        2,
    ]


def test_new_description_backfills_code_for_earlier_free_text(spark, tmp_path):
    report_rows = [
        report_row(1, "2018-01-01", None, "vysoký tlak"),
        report_row(2, "2021-01-01", "I10: vysoký tlak"),
    ]
    merged_df = incremental.diagnoses_merge(
        spark, write_source(tmp_path, dg_from_report=report_rows)
    )
    mapping_date = parse_timestamp("2021-01-01").date()
    assert_same_rows(
        merged_df, [(1, 2018, "i10", mapping_date), (2, 2021, "i10", mapping_date)]
    )
