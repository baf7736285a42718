"""Tests that published tables are complete when read by name and that nothing is overwritten implicitly."""

import math

import pyarrow.parquet as pq
import pytest
from glomera.plans.publishing import catalog_publish
from glomera.sources.store import open_output_table
from tests.support import run_definition

DEFINITIONS = {
    "diagnoses": "diagnoses_build",
    "labeled_dataset": "labeled_dataset",
    "nclp_patients": "egfr_results",
    "egfr_status": "stream_egfr_status",
    "fhir_current_patients": "fhir_patient_upsert",
}


def expected_profile(source):
    tables = {name: run_definition(source, job) for name, job in DEFINITIONS.items()}
    for name, table in (
        tables | {"bmi_dataset": pq.read_table(f"{source}/bmi_dataset.parquet")}
    ).items():
        for column, values in table.to_pydict().items():
            is_double = table[column].type == "double"
            valid_values = [
                value
                for value in values
                if value is not None and (not is_double or math.isfinite(value))
            ]
            yield name, column, len(values), len(valid_values), (
                None if is_double else len(set(values))
            )


def test_published_table_is_not_shadowed_by_earlier_output(spark, tmp_path):
    open_output_table(spark, str(tmp_path / "earlier"), "visits").write(spark.range(1))
    open_output_table(
        spark, str(tmp_path / "later"), "visits", publish_in="default"
    ).write(spark.range(2))
    assert spark.table("visits").count() == 2
    spark.range(3).createOrReplaceTempView("visits")
    open_output_table(
        spark, str(tmp_path / "later"), "visits", replace=True, publish_in="default"
    ).write(spark.range(4))
    assert (spark.table("visits").count(), spark.table("default.visits").count()) == (
        3,
        4,
    )
