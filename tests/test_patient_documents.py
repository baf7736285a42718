"""Tests that documents that cannot contain a Patient resource are filtered out before parsing."""

from glomera.operators import fhir
from glomera.sources.workspace import materialize
from tests.support import assert_same_rows, first_plan


def test_prefilter_runs_before_parsing_and_keeps_unicode_escaped_patients(spark):
    # Synthetic test documents.
    payloads = [
        '{"resourceType": "Patient", "id": "plain"}',
        r'{"resourceType": "\u0050atient", "id": "first"}',
        r'{"resourceType": "Patie\u006Et", "id": "inner"}',
        '{"resourceType": "Bundle", "entry": [{"resource": {"resourceType": "Patient", "id": "bundled"}}]}',
        '{"resourceType": "Observation", "id": "other", "subject": {"reference": "Patient/1"}}',
        '{"resourceType": "Observation", "id": "Patient"}',
        None,
    ]
    export_df = materialize(
        spark.createDataFrame(list(enumerate(payloads)), "line_id long, payload string")
    )
    patient_ids_df = fhir.extract_patient_summaries(export_df).select("resource_id")
    assert_same_rows(patient_ids_df, [("plain",), ("first",), ("inner",), ("bundled",)])
    assert "Contains(payload" in first_plan(patient_ids_df).rpartition("Generate ")[2]
