"""Jobs that read a FHIR export from the ``fhir_export`` extract, or from a folder of JSON files given as ``files``."""

from pyspark.sql import DataFrame, SparkSession

from glomera.operators import fhir, kidney, labs
from glomera.settings import DEFAULTS, Settings
from glomera.sources.fhir_files import fingerprint_files, read_fhir_files
from glomera.sources.store import open_output_table
from glomera.sources.workspace import resolve_output_folder
from glomera.streaming.feeds import Destination
from glomera.streaming.fhir_loads import upsert_patients
from glomera.study import open_study


def fhir_patients_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    replace: bool = False,
    files: str | None = None,
    publish_in: str | None = None,
) -> DataFrame:
    """Write valid Patient resources as typed rows to ``fhir_patients``, and invalid records to ``fhir_rejects``."""
    output = resolve_output_folder(spark, output)
    table = open_output_table(spark, output, "fhir_patients", replace, publish_in)
    patients, rejects = fhir.split_valid_and_rejected_patients(
        _load_export(spark, source, files)
    )
    open_output_table(spark, output, "fhir_rejects", replace=True).write(rejects)
    return table.write(patients)


def fhir_patient_upsert(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loads: int = 2,
    files: str | None = None,
    publish_in: str | None = None,
) -> DataFrame:
    """Upsert each patient's latest version into ``fhir_current_patients``, regardless of export arrival order."""
    destination = Destination.under(spark, output, "fhir_current_patients", publish_in)
    # An export may overwrite the previous export's files, so identify it by content rather than by path.
    source_id = fingerprint_files(spark, files) if files else source
    return upsert_patients(
        _load_export(spark, source, files), source_id, destination, loads
    )


def fhir_family_search(
    spark: SparkSession, source: str, family: str = "drumel", files: str | None = None
) -> DataFrame:
    """Find patients whose latest version has a family name starting with ``family``, and flag the first match."""
    return fhir.search_by_family_name(
        fhir.get_latest_patient_versions(
            fhir.extract_valid_patients(_load_export(spark, source, files))
        ),
        family,
    )


def fhir_patient_fields(
    spark: SparkSession, source: str, files: str | None = None
) -> DataFrame:
    """Flatten each valid Patient resource into field-value pairs."""
    return fhir.explode_patient_fields(_load_export(spark, source, files))


def fhir_observation_labs(
    spark: SparkSession,
    source: str,
    system: str = fhir.NCLP_SYSTEM,
    files: str | None = None,
) -> DataFrame:
    """Convert final Observations to lab results, so that a FHIR feed can be used as screening input."""
    return fhir.extract_lab_observations(_load_export(spark, source, files), system)


def fhir_new_risks(
    spark: SparkSession,
    source: str,
    files: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find patients whose FHIR Observations show worse kidney function than any of their lab extract results."""
    observations = fhir.extract_lab_observations(_load_export(spark, source, files))
    incoming_egfr = kidney.with_risk_band(
        labs.select_test(observations, settings.egfr_test, settings.egfr_units),
        settings,
    )
    return kidney.find_worsened_patients(
        incoming_egfr,
        kidney.extract_egfr_readings(open_study(spark, source).labs, settings),
        settings,
    )


def fhir_sex_agreement(
    spark: SparkSession, source: str, files: str | None = None
) -> DataFrame:
    """Compare FHIR gender with recorded sex, to find conflicts and missing values that the export could fill."""
    patients = fhir.get_latest_patient_versions(
        fhir.extract_valid_patients(_load_export(spark, source, files))
    )
    return fhir.count_sex_agreement(
        patients, open_study(spark, source).extract("patient_sex")
    )


def _load_export(spark: SparkSession, source: str, files: str | None) -> DataFrame:
    return (
        read_fhir_files(spark, files)
        if files
        else open_study(spark, source).extract("fhir_export")
    )
