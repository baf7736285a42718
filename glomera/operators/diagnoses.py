"""Map free-text diagnoses in reports to three-character ICD-10 codes.

Codes are assigned in two ways: by extracting an explicit code or CKD mention from the text and, for
secondary diagnoses, by matching the full text against a dictionary of descriptions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glomera.functions.diagnosis_text import (
    normalize_code,
    extract_diagnosis_code,
    extract_code_prefix,
    split_diagnosis,
)
from glomera.operators.relational import join_attributes, evaluate_once, drop_null_rows
from glomera.settings import DEFAULTS, Settings


def normalize_icd_catalog(catalog: DataFrame) -> DataFrame:
    """Select the ICD catalog columns and rename them to English: ``code, description, full_description``."""
    return catalog.select("kod_s_teckou", "nazev", "nazev_plny").toDF(
        "code", "description", "full_description"
    )


def extract_catalog_descriptions(catalog: DataFrame) -> DataFrame:
    """Return ``code, description`` rows for both the short and full description of each catalog entry."""
    descriptions = F.explode(F.array("description", "full_description")).alias(
        "description"
    )
    pairs = normalize_icd_catalog(catalog).select(
        extract_code_prefix(F.col("code")).alias("code"), descriptions
    )
    return drop_null_rows(pairs, ["code", "description"])


def parse_main_diagnoses(reports: DataFrame) -> DataFrame:
    """Split ``main_dg_code`` into ``code`` and ``description``, dropping rows that do not have both."""
    main_diagnosis = F.col("main_dg_code")
    parsed = reports.withColumns(
        {
            "code": extract_code_prefix(main_diagnosis),
            "description": split_diagnosis(main_diagnosis)[1],
        }
    )
    return drop_null_rows(parsed, ["description"]).drop("main_dg_code")


def get_distinct_main_diagnoses(reports: DataFrame) -> DataFrame:
    """Return the distinct ``code, description`` pairs recorded as main diagnoses."""
    return parse_main_diagnoses(reports.select("main_dg_code")).distinct()


def build_code_dictionary(reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct, unnormalized ``code, description`` pairs from the catalog and main diagnoses."""
    return (
        extract_catalog_descriptions(catalog)
        .unionByName(parse_main_diagnoses(reports.select("main_dg_code")))
        .distinct()
    )


def stack_diagnoses(reports: DataFrame) -> DataFrame:
    """Unpivot the main and secondary diagnoses into ``text``, producing two rows per report line."""
    text_cols = ("main_dg_code", "other_dg_code")
    return reports.withColumn("text", F.explode(F.array(*text_cols))).drop(*text_cols)


def extract_codes_from_text(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per ``code`` extracted from a report line's diagnosis text, dropping the text columns."""
    lowercased = evaluate_once(stack_diagnoses(reports), lowered=F.lower("text"))
    coded = evaluate_once(
        lowercased, code=extract_diagnosis_code(F.col("lowered"), settings)
    )
    return drop_null_rows(coded, ["code"]).drop("text", "lowered")


def match_codes_by_description(
    reports: DataFrame, dictionary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per ``code`` whose description equals a line's secondary diagnosis, dropping the text columns.

    The dictionary grows with the reports, so Spark decides whether to broadcast it based on its size.
    """
    secondary_diagnoses = reports.drop("main_dg_code").withColumnRenamed(
        "other_dg_code", "description"
    )
    code_lookup = dictionary.withColumn("code", normalize_code(F.col("code"), settings))
    return join_attributes(secondary_diagnoses, code_lookup, ["description"]).drop(
        "description"
    )


def coded_lines(
    reports: DataFrame, dictionary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union each report line's extracted and dictionary-matched codes, without deduplicating."""
    return extract_codes_from_text(reports, settings).unionByName(
        match_codes_by_description(reports, dictionary, settings)
    )


def get_distinct_yearly_codes(coded_reports: DataFrame) -> DataFrame:
    """Deduplicate coded report lines to ``patient, dg_year, code``, keeping null patients and years."""
    return coded_reports.select(
        "patient", F.year("report_date").alias("dg_year"), "code"
    ).distinct()


def year_labels(diagnoses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``patient, ckd`` per patient diagnosed in the label year; ``ckd`` is 1 if any code is a label code."""
    label_year_diagnoses = drop_null_rows(diagnoses, ["patient"]).filter(
        F.col("dg_year") == settings.label_year
    )
    is_label_code = F.col("code").isin(*settings.label_codes)
    return label_year_diagnoses.groupBy("patient").agg(
        F.bool_or(is_label_code).cast("int").alias("ckd")
    )


def get_ckd_diagnosed_patients(
    diagnoses: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct patients ever diagnosed with CKD, with ``was_diagnosed`` set to 1."""
    ckd_diagnoses = drop_null_rows(diagnoses, ["patient"]).filter(
        F.col("code") == settings.ckd_code
    )
    return (
        ckd_diagnoses.select("patient").distinct().withColumn("was_diagnosed", F.lit(1))
    )


def case_count(diagnoses: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row with the diagnoses row count and the number of distinct CKD patients."""
    ckd_patient = F.when(F.col("code") == settings.ckd_code, F.col("patient"))
    return diagnoses.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(ckd_patient).alias("n_ckd_patients"),
    )
