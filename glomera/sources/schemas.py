"""Declared schemas of the raw extracts. All columns are nullable and rows may be duplicated."""

_LAB_RESULT_SCHEMA = {
    "patient": "bigint",
    "entry_date": "date",
    "entry_time": "string",
    "nclp": "int",
    "analyte": "string",
    "value_number": "string",
    "unit": "string",
    "load_date": "date",
}

EXTRACTS: dict[str, dict[str, str]] = {
    "labs_all": _LAB_RESULT_SCHEMA,
    "urine_labs": _LAB_RESULT_SCHEMA,
    "dg_from_report": {
        "patient": "bigint",
        "report_date": "date",
        "main_dg_code": "string",
        "other_dg_code": "string",
        "load_date": "date",
    },
    "bmi_dataset": {
        "patient": "bigint",
        "measure_date": "date",
        "bmi": "double",
        "weight_kg": "double",
        "height": "double",
        "load_date": "date",
    },
    "patient_sex": {"patient": "bigint", "sex": "string"},
    "fhir_export": {
        "line_id": "bigint",
        "exported_at": "timestamp_ntz",
        "payload": "string",
    },
    "mkn_10": {"kod_s_teckou": "string", "nazev": "string", "nazev_plny": "string"},
    "relevant_diseases": {"disease_name": "string", "code": "string"},
    "nclp_naming": {"nclp": "int", "nclp_name": "string"},
    "egfr_trees": {
        "tree_id": "bigint",
        "split_features": "array<string>",
        "split_borders": "array<double>",
        "leaf_values": "array<double>",
        "leaf_weights": "array<double>",
    },
}

# Alternative column names accepted in catalog tables. Matching already ignores case and underscores.
HEADER_ALIASES: dict[str, tuple[str, ...]] = {
    "report_date": ("Date",),
    "measure_date": ("date",),
    "weight_kg": ("Weight (kg)", "Weight"),
    "disease_name": ("Name",),
}


def get_schema_ddl(name: str) -> str:
    """Return the schema of an extract as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in EXTRACTS[name].items()
    )
