"""FHIR exports: parse documents, validate Patients and convert Observations to lab rows."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.functions import variant
from glomera.functions.values import finite_or_null
from glomera.operators.relational import evaluate_once, drop_null_rows
from glomera.sources.workspace import materialize

NCLP_SYSTEM = "urn:example:nclp"
PATIENT_COLUMNS = (
    "line_id",
    "entry_no",
    "resource_id",
    "gender",
    "birth_date",
    "names",
    "telecoms",
)
# Sort key that orders a patient's versions from oldest to newest.
RECENCY_COLUMNS = ("last_updated", "line_id", "entry_no")
SUMMARY_SCHEMA = (
    "resource_id string, line_id bigint, entry_no int, version_id string, last_updated timestamp_ntz, "
    "gender string, birth_date string, family string"
)

# The supported subset of the FHIR Patient schema: gender codes, HumanName and ContactPoint.
_GENDERS = ("male", "female", "other", "unknown")
_NAME_FIELDS = {"use": "string", "family": "string", "given": "array<string>"}
_TELECOM_FIELDS = {"system": "string", "value": "string", "use": "string"}
# The variant types compatible with each declared type; VOID is JSON null.
_COMPATIBLE_VARIANT_TYPES = {
    "string": ("STRING", "VOID"),
    "array<string>": ("ARRAY<STRING>", "ARRAY<VOID>", "VOID"),
}


def explode_resources(export: DataFrame, with_spelling: bool = False) -> DataFrame:
    """Explode an export to one row per resource: ``line_id, entry_no, resource, resource_type``.

    A Bundle yields its entries, without expanding nested Bundles; any other document is a single resource.
    A malformed document yields one row that is flagged ``is_malformed`` and retains its ``payload``.
    Parsing normalizes number formatting, so ``with_spelling`` adds ``spelled``: the resource with numbers
    quoted to preserve their original text.
    """
    payload = F.col("payload")
    documents = {"resource": variant.try_parse_document(payload)}
    if with_spelling:
        documents["spelled"] = F.try_parse_json(variant.quote_numbers(payload))
    is_malformed = F.col("resource").isNull()
    entries = F.arrays_zip(
        *(_extract_resources(F.col(name)).alias(name) for name in documents)
    )
    return (
        evaluate_once(export, **documents)
        .withColumns(
            {"is_malformed": is_malformed, "payload": F.when(is_malformed, payload)}
        )
        .select(
            "line_id",
            "is_malformed",
            "payload",
            F.posexplode(entries).alias("entry_no", "entry"),
        )
        .select("line_id", "entry_no", "entry.*", "is_malformed", "payload")
        .withColumn(
            "resource_type", variant.text(_get_resource_field("$.resourceType"))
        )
    )


def validate_patients(resources: DataFrame) -> DataFrame:
    """Validate the Patients and malformed documents from :func:`explode_resources` and add typed columns.

    ``problem`` names the first failed check and is null for valid rows.
    """
    candidates = resources.filter(
        F.col("is_malformed") | (F.col("resource_type") == "Patient")
    )
    gender, birth_date, names, telecoms = map(
        _get_resource_field, ("$.gender", "$.birthDate", "$.name", "$.telecom")
    )
    resource_id = variant.text(_get_resource_field("$.id"))
    checks = {
        "malformed_payload": ~F.col("is_malformed"),
        "missing_id": resource_id != "",
        "bad_gender": variant.is_missing_or_null(gender)
        | variant.text(gender).isin(*_GENDERS),
        "bad_birth_date": variant.is_missing_or_null(birth_date)
        | variant.is_partial_date(variant.text(birth_date)),
        "bad_name": variant.is_missing_or_null(names)
        | _matches_array_schema(names, _NAME_FIELDS),
        "bad_telecom": variant.is_missing_or_null(telecoms)
        | _matches_array_schema(telecoms, _TELECOM_FIELDS),
    }
    problem = F.coalesce(
        *(F.when(~passed.eqNullSafe(True), name) for name, passed in checks.items())
    )
    return evaluate_once(candidates, problem=problem).withColumns(
        {
            "resource_id": resource_id,
            "gender": gender.try_cast("string"),
            "birth_date": birth_date.try_cast("string"),
            "names": names.try_cast(_struct_array_ddl(_NAME_FIELDS)),
            "telecoms": telecoms.try_cast(_struct_array_ddl(_TELECOM_FIELDS)),
            "last_updated": variant.parse_utc_timestamp(
                variant.text(_get_resource_field("$.meta.lastUpdated"))
            ),
        }
    )


def extract_valid_patients(export: DataFrame) -> DataFrame:
    """Return every valid Patient resource with ``last_updated``, including duplicates and older versions."""
    valid = validate_patients(explode_resources(export)).filter(
        F.col("problem").isNull()
    )
    return valid.select(*PATIENT_COLUMNS, "last_updated")


def extract_patient_summaries(export: DataFrame) -> DataFrame:
    """Flatten every valid Patient resource to a row of :data:`SUMMARY_SCHEMA`.

    ``version_id`` preserves the source text, and ``family`` comes from the first entry in ``names``.
    """
    candidates = export.filter(variant.may_contain_string(F.col("payload"), "Patient"))
    valid = validate_patients(explode_resources(candidates, with_spelling=True)).filter(
        F.col("problem").isNull()
    )
    version = variant.scalar_text(
        variant.get_path(F.col("spelled"), "$.meta.versionId")
    ).alias("version_id")
    family = F.get("names", 0).family.alias("family")
    return valid.select(
        "resource_id",
        "line_id",
        "entry_no",
        version,
        "last_updated",
        "gender",
        "birth_date",
        family,
    )


def split_valid_and_rejected_patients(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once and return the valid Patients and the rejected records with their ``problem`` and ``content``."""
    is_valid = F.col("problem").isNull()
    content = F.when(F.col("is_malformed"), F.col("payload")).when(
        ~is_valid, F.to_json("resource")
    )
    columns = (*PATIENT_COLUMNS, "problem", content.alias("content"))
    validated = materialize(
        validate_patients(explode_resources(export)).select(*columns)
    )
    return (
        validated.filter(is_valid).select(*PATIENT_COLUMNS),
        validated.filter(~is_valid).select("line_id", "entry_no", "problem", "content"),
    )


def get_latest_patient_versions(patients: DataFrame) -> DataFrame:
    """Return the latest version of each patient. Null timestamps rank as oldest; ties go to the later line."""
    recency = F.struct(*RECENCY_COLUMNS)
    latest = patients.groupBy("resource_id").agg(
        F.max_by(F.struct(*patients.columns), recency).alias("newest")
    )
    return latest.select("newest.*")


def search_by_family_name(patients: DataFrame, family: str) -> DataFrame:
    """Find patients with a family name starting with ``family``, ignoring case; ``is_first`` flags the smallest id."""
    matching_names = F.filter(
        "names.family", lambda name: F.lower(name).startswith(F.lower(F.lit(family)))
    )
    candidates = patients.select(
        "resource_id", F.get(matching_names, 0).alias("family"), "gender", "birth_date"
    )
    matches = materialize(drop_null_rows(candidates, ["family"]))
    return matches.withColumn(
        "is_first", F.col("resource_id") == matches.agg(F.min("resource_id")).scalar()
    )


def explode_patient_fields(export: DataFrame) -> DataFrame:
    """Return one row per non-null top-level field of each valid Patient, as ``scalar_text`` or ``nested_json``."""
    patients = validate_patients(explode_resources(export, with_spelling=True)).filter(
        F.col("problem").isNull()
    )
    verbatim_fields = F.col("spelled").try_cast("map<string,variant>")
    fields = patients.withColumn("spelled", verbatim_fields).select(
        "line_id",
        "entry_no",
        "resource_id",
        "spelled",
        F.explode(F.col("resource").try_cast("map<string,variant>")).alias(
            "field_name", "value"
        ),
    )
    value = F.col("value")
    return fields.filter(~variant.is_missing_or_null(value)).select(
        "line_id",
        "entry_no",
        "field_name",
        "resource_id",
        F.when(
            ~variant.is_nested(value),
            F.col("spelled")[F.col("field_name")].cast("string"),
        ).alias("scalar_text"),
        F.when(variant.is_nested(value), F.to_json(value)).alias("nested_json"),
    )


def extract_lab_observations(export: DataFrame, system: str = NCLP_SYSTEM) -> DataFrame:
    """Return ``final`` Observations with a patient, a timestamp, a test code from ``system`` and a numeric value."""
    final_observations = explode_resources(export).filter(
        (F.col("resource_type") == "Observation")
        & (variant.text(_get_resource_field("$.status")) == "final")
    )
    codings = variant.get_array_elements(_get_resource_field("$.code.coding"))
    matching_codings = F.filter(
        codings,
        lambda coding: variant.text(variant.get_path(coding, "$.system")) == system,
    )
    coded = evaluate_once(
        final_observations, code=variant.get_path(F.get(matching_codings, 0), "$.code")
    )
    subject = variant.text(_get_resource_field("$.subject.reference"))
    required_columns = {
        "patient": F.regexp_extract(subject, r"^Patient/(\d+)\z", 1).try_cast("long"),
        "entry": variant.parse_local_timestamp(
            variant.text(_get_resource_field("$.effectiveDateTime"))
        ),
        "nclp": F.regexp_extract(
            variant.scalar_text(F.col("code")), r"^\d+\z", 0
        ).try_cast("int"),
        "lab_value": finite_or_null(
            variant.number(_get_resource_field("$.valueQuantity.value"))
        ),
    }
    return drop_null_rows(
        evaluate_once(coded, **required_columns), list(required_columns)
    ).select(
        "line_id",
        "entry_no",
        variant.scalar_text(_get_resource_field("$.id")).alias("observation_id"),
        *required_columns,
        variant.scalar_text(_get_resource_field("$.valueQuantity.unit")).alias("unit"),
    )


def count_sex_agreement(patients: DataFrame, sex_records: DataFrame) -> DataFrame:
    """Count patients by presence in each source, FHIR gender and recorded sex.

    ``patients`` must have one row per patient.
    """
    sexes = (
        drop_null_rows(sex_records, ["patient"])
        .groupBy(F.col("patient").cast("string").alias("person"))
        .agg(F.min("sex").alias("sex"))
    )
    return (
        patients.join(sexes, F.col("resource_id") == F.col("person"), "full")
        .groupBy(
            F.col("resource_id").isNotNull().alias("in_fhir"),
            F.col("person").isNotNull().alias("in_sex_table"),
            "gender",
            "sex",
        )
        .agg(F.count("*").alias("n_patients"))
    )


def _get_resource_field(path: str) -> Column:
    return variant.get_path(F.col("resource"), path)


def _extract_resources(document: Column) -> Column:
    is_bundle = variant.text(variant.get_path(document, "$.resourceType")) == "Bundle"
    entries = F.try_variant_get(document, "$.entry", "array<struct<resource:variant>>")
    return F.when(is_bundle, entries.getField("resource")).otherwise(F.array(document))


def _struct_array_ddl(fields: Mapping[str, str]) -> str:
    return f"array<struct<{','.join(f'{name}:{data_type}' for name, data_type in fields.items())}>>"


def _matches_array_schema(value: Column, fields: Mapping[str, str]) -> Column:
    def matches_schema(element: Column) -> Column:
        checks = (
            F.coalesce(
                F.schema_of_variant(variant.get_path(element, f"$.{name}")),
                F.lit("VOID"),
            ).isin(*_COMPATIBLE_VARIANT_TYPES[data_type])
            for name, data_type in fields.items()
        )
        return reduce(and_, checks, variant.is_object(element))

    return F.forall(variant.get_array_elements(value), matches_schema)
