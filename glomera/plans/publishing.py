"""Publish the prepared and incrementally maintained tables to the catalog for SQL users."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glomera.operators.profiling import profile_columns
from glomera.settings import DEFAULTS, Settings
from glomera.sources.catalog import check_name_available, create_namespace
from glomera.sources.workspace import resolve_output_folder
from glomera.streaming.feeds import Destination, stream_extract
from glomera.streaming.fhir_loads import upsert_patients
from glomera.streaming.lab_feed import maintain_egfr_status
from glomera.study import PreparedStudy

_SNAPSHOT_TABLES = ("bmi_dataset", "diagnoses", "labeled_dataset", "nclp_patients")
_INCREMENTAL_TABLES = ("egfr_status", "fhir_current_patients")


def catalog_publish(
    spark: SparkSession,
    source: str,
    namespace: str | None = None,
    output: str | None = None,
    replace: bool = False,
    loads: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish six tables to a catalog namespace (a new one by default), then read each back by name and profile it.

    Four are full snapshots registered as external tables. Two are built incrementally over ``loads`` loads and
    registered as views that expose the full current table after each load. Rerunning with the same ``output``
    refreshes the job's own tables. Other tables with the same names are overwritten only if ``replace`` is set.
    """
    study = PreparedStudy(
        spark, source, resolve_output_folder(spark, output), settings
    ).require("fhir_export")
    namespace = namespace or f"screening_{uuid.uuid4().hex[:12]}"
    create_namespace(spark, namespace, f"{study.output}/catalog")
    table_names = _SNAPSHOT_TABLES + _INCREMENTAL_TABLES
    destinations = {
        name: Destination.under(spark, study.output, name, namespace, replace)
        for name in table_names
    }
    for destination in destinations.values():
        check_name_available(spark, destination.name, destination.folder, replace)

    study.stored_table("bmi_dataset").ensure(
        study.label, lambda: study.extract("bmi_dataset")
    )
    study.tables(*_SNAPSHOT_TABLES[1:])
    for name in _SNAPSHOT_TABLES:
        study.stored_table(name).publish_as(destinations[name].name, replace)
    status_destination, patients_destination = (
        destinations[name] for name in _INCREMENTAL_TABLES
    )
    maintain_egfr_status(
        stream_extract(spark, source, "labs_all", status_destination.state, loads),
        status_destination,
        settings,
    )
    upsert_patients(study.extract("fhir_export"), source, patients_destination, loads)

    profiles = []
    for name, destination in destinations.items():
        table = spark.table(destination.name)
        non_test_columns = [
            column for column in table.columns if not column.lstrip("-").isdigit()
        ]
        profiles.append(
            profile_columns(table, non_test_columns).select(
                F.lit(name).alias("table_name"), "*"
            )
        )
    return reduce(DataFrame.unionByName, profiles)
