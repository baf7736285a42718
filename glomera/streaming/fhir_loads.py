"""Maintain the latest FHIR version of each patient from duplicate and out-of-order exports."""

from pyspark.sql import DataFrame

from glomera.operators import fhir
from glomera.sources.combining import MergeRule
from glomera.sources.store import MergedTable
from glomera.streaming.feeds import Destination, iter_pending_loads


def upsert_patients(
    export: DataFrame, source_id: str, destination: Destination, n_loads: int
) -> DataFrame:
    """Merge the unprocessed rows of the export from ``source_id`` in up to ``n_loads`` loads, and return the table."""
    rule = MergeRule("greatest", ["resource_id"], fhir.RECENCY_COLUMNS)
    table = destination.published(
        MergedTable(export.sparkSession, destination.folder, rule, fhir.SUMMARY_SCHEMA)
    )
    for load_id, documents in iter_pending_loads(
        export, "exported_at", source_id, table.loads(), n_loads
    ):
        table.merge(
            load_id,
            fhir.get_latest_patient_versions(fhir.extract_patient_summaries(documents)),
        )
    return table.read()
