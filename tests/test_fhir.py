"""FHIR jobs beyond their SQL definitions. All documents here, broken ones included, are made up for the tests."""

import gzip
import json

from glomera.plans import fhir
from glomera.sources.store import StoredTable
from glomera.sources.fhir_files import read_fhir_files
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    parse_timestamp,
    run_definition,
    read_rows,
    write_source,
)


def patient(resource_id, **fields) -> dict:
    return {"resourceType": "Patient", "id": resource_id, **fields}


def make_bundle(*resources) -> dict:
    return {
        "resourceType": "Bundle",
        "entry": [{"resource": resource} for resource in resources],
    }


def make_export_rows(*payloads, first_line=0) -> list[tuple]:
    serialized = [
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    ]
    return [
        (line_id, parse_timestamp("2022-01-01"), text)
        for line_id, text in enumerate(serialized, start=first_line)
    ]


def test_invalid_records_are_quarantined_with_reject_reason(spark, tmp_path):
    invalid_patients = [
        patient(""),
        patient("1", gender="M"),
        patient("1", birthDate="2021-02-29"),
        patient("1", name="x"),
    ]
    documents = make_export_rows(
        make_bundle(patient("1"), *invalid_patients, patient("1", telecom=[1])),
        '{"resourceType": "Pat',
        None,
    )
    ingested_df = fhir.fhir_patients_ingest(
        spark, write_source(tmp_path / "in", fhir_export=documents), str(tmp_path)
    )
    assert_same_rows(ingested_df, [(0, 0, "1", None, None, None, None)])
    rejects = sorted(
        StoredTable(spark, str(tmp_path / "fhir_rejects")).read().collect()
    )
    expected_reasons = [
        "missing_id",
        "bad_gender",
        "bad_birth_date",
        "bad_name",
        "bad_telecom",
    ] + ["malformed_payload"] * 2
    assert [row.problem for row in rejects] == expected_reasons
    assert [json.loads(row.content) for row in rejects[:4]] == invalid_patients
    assert rejects[5].content == '{"resourceType": "Pat'


def test_ndjson_and_bundle_files_yield_same_patients(spark, tmp_path):
    patients = [
        patient(str(index), name=[{"family": "Nováková", "given": ["A", "B"]}])
        for index in range(3)
    ]
    ndjson = "\n".join(map(json.dumps, patients)) + "\n\n"
    for folder in ("lines", "packed", "bundles"):
        (tmp_path / folder).mkdir()
    (tmp_path / "lines" / "Patient.ndjson").write_text(ndjson)
    (tmp_path / "packed" / "Patient.jsonl.gz").write_bytes(
        gzip.compress(ndjson.encode())
    )
    (tmp_path / "bundles" / "page.json").write_text(
        json.dumps(make_bundle(*patients), indent=2)
    )
    expected = [(str(index), [(None, "Nováková", ["A", "B"])]) for index in range(3)]
    for folder in ("lines", "packed", "bundles"):
        ingested_df = fhir.fhir_patients_ingest(spark, "", files=str(tmp_path / folder))
        assert_same_rows(ingested_df.select("resource_id", "names"), expected)
    combined_df = fhir.fhir_patients_ingest(spark, "", files=str(tmp_path))
    assert combined_df.select("line_id", "entry_no").distinct().count() == 9


def test_flattened_fields_reconstruct_original_resource(spark, awkward_source):
    reconstructed = {}
    for row in fhir.fhir_patient_fields(spark, awkward_source).collect():
        assert (row.scalar_text is None) != (row.nested_json is None)
        value = json.loads(row.nested_json) if row.nested_json else row.scalar_text
        reconstructed[row.line_id, row.entry_no, row.resource_id, row.field_name] = (
            value
        )
    assert reconstructed == {
        (row["line_id"], row["entry_no"], row["resource_id"], name): (
            json.dumps(value) if isinstance(value, int | float) else value
        )
        for row in run_definition(awkward_source, "fhir_valid_patients").to_pylist()
        for name, value in json.loads(row["resource"]).items()
        if value is not None
    }


def test_scalar_fields_preserve_original_formatting(spark, tmp_path):
    fields_json = r'"a": 1.50, "b": -1E+3, "c": "x\"1\\", "d.e": "ř", "f": "[1]", "g": [2.50, "3"], "h": null'
    source = write_source(
        tmp_path,
        fhir_export=make_export_rows(
            '{"resourceType": "Patient", "id": "1", ' + fields_json + "}"
        ),
    )
    fields_df = fhir.fhir_patient_fields(spark, source).filter(
        "field_name NOT IN ('id', 'resourceType')"
    )
    scalars = [
        ("a", "1.50"),
        ("b", "-1E+3"),
        ("c", 'x"1\\'),
        ("d.e", "ř"),
        ("f", "[1]"),
    ]
    expected = [(*scalar, None) for scalar in scalars] + [("g", None, '[2.5,"3"]')]
    assert_same_rows(
        fields_df.select("field_name", "scalar_text", "nested_json"), expected
    )


def test_upsert_is_idempotent_and_independent_of_batching(
    spark, awkward_source, tmp_path
):
    duplicate_source = write_source(
        tmp_path / "again", fhir_export=read_rows(awkward_source, "fhir_export")
    )
    for source, num_loads in [
        (awkward_source, 3),
        (awkward_source, 3),
        (duplicate_source, 1),
    ]:
        patients_df = fhir.fhir_patient_upsert(spark, source, str(tmp_path), num_loads)
        assert_matches_definition(patients_df, awkward_source, "fhir_patient_upsert")
    assert len(list(tmp_path.glob("*/*/_COMPLETE"))) == 4


def test_upsert_ignores_stale_and_invalid_versions(spark, tmp_path):
    def make_version(version_id, last_updated, **fields):
        return patient(
            "1", meta={"versionId": version_id, "lastUpdated": last_updated}, **fields
        )

    first_source = write_source(
        tmp_path / "a",
        fhir_export=make_export_rows(make_version("2", "2022-01-01T10:30:00Z")),
    )
    late_resources = [
        make_version("1", "2022-01-01T11:00:00+01:00"),
        make_version("3", "2023-01-01T00:00:00Z", gender="?"),
        patient("2"),
    ]
    second_source = write_source(
        tmp_path / "b", fhir_export=make_export_rows(*late_resources, first_line=10)
    )
    fhir.fhir_patient_upsert(spark, first_source, str(tmp_path / "out"))
    patients_df = fhir.fhir_patient_upsert(spark, second_source, str(tmp_path / "out"))
    expected = [("1", "2", parse_timestamp("2022-01-01 10:30")), ("2", None, None)]
    assert_same_rows(
        patients_df.select("resource_id", "version_id", "last_updated"), expected
    )


def test_numeric_version_id_preserves_original_formatting(spark, tmp_path):
    payload = '{"resourceType": "Patient", "id": "1", "meta": {"versionId": 1.10}}'
    patients_df = fhir.fhir_patient_upsert(
        spark, write_source(tmp_path, fhir_export=make_export_rows(payload))
    )
    assert_same_rows(patients_df.select("version_id"), [("1.10",)])


def test_payload_cannot_inject_end_of_document_sentinel(spark, tmp_path):
    # Deliberately malformed for the test.
    payloads = [
        '{"resourceType":"Patient","id":"2"}' + suffix
        for suffix in (',"end of document"] junk', "] junk", ",1")
    ]
    assert fhir.fhir_patients_ingest(
        spark, write_source(tmp_path, fhir_export=make_export_rows(*payloads))
    ).isEmpty()


def test_line_ids_are_independent_of_file_splits(spark, tmp_path, configure):
    for name, num_lines in [("a", 3), ("b", 200)]:
        (tmp_path / f"{name}.ndjson").write_text(
            "".join(f'"{name}{line:03}"\n' for line in range(num_lines))
        )
    configure({"spark.sql.files.maxPartitionBytes": "300"})
    rows = sorted(
        read_fhir_files(spark, str(tmp_path)).collect(), key=lambda row: row.payload
    )
    assert [row.line_id for row in rows] == list(range(203))
