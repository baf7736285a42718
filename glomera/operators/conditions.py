"""Match coded diagnoses against the list of diseases known to cause CKD."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glomera.operators.relational import (
    join_attributes,
    lookup_strategy,
    drop_null_rows,
)
from glomera.settings import DEFAULTS, Settings
from glomera.sources.literals import create_literal_table
from glomera.sources.schemas import get_schema_ddl
from glomera.sources.workspace import materialize


def build_disease_list(diseases: DataFrame, *extra_rows: tuple[str, str]) -> DataFrame:
    """Append any extra ``disease_name, code`` rows to the disease list and lowercase the codes."""
    if extra_rows:
        diseases = diseases.unionByName(
            create_literal_table(
                diseases.sparkSession, extra_rows, get_schema_ddl("relevant_diseases")
            )
        )
    return diseases.withColumn("code", F.lower("code"))


def codes_per_disease(diseases: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Collect the sorted codes of each listed disease and of CKD itself, preserving duplicates."""
    disease_list = build_disease_list(
        diseases, (settings.ckd_disease_name, settings.ckd_code)
    )
    return disease_list.groupBy("disease_name").agg(
        F.sort_array(F.collect_list("code")).alias("codes")
    )


def disease_code_usage(disease_codes: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Count patients for each distinct code from :func:`codes_per_disease`, including zero counts."""
    codes = disease_codes.select(
        "disease_name", F.explode(F.array_distinct("codes")).alias("code")
    )
    matched = join_attributes(diagnoses, codes, ["code"], "left_semi")
    patient_counts = matched.groupBy("code").agg(
        F.count_distinct("patient").alias("n_patients")
    )
    return (
        codes.join(patient_counts, "code", "left")
        .select("disease_name", "code", "n_patients")
        .fillna(0)
    )


def flag_relevant_codes(
    patient_codes: DataFrame, diseases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join distinct ``patient, code`` pairs to every matching disease list row and flag CKD and diabetes.

    Unmatched disease list rows are kept with a null patient. They come from a separate anti join, because a
    full outer join could neither broadcast the list nor split a skewed join key.
    """
    disease_list = build_disease_list(diseases)
    joined = join_attributes(patient_codes, disease_list, ["code"], "left")
    unmatched_diseases = disease_list.join(
        patient_codes.select("code").distinct(), "code", "left_anti"
    )
    return joined.unionByName(unmatched_diseases, allowMissingColumns=True).select(
        "patient",
        "code",
        "disease_name",
        F.col("code").eqNullSafe(settings.ckd_code).cast("int").alias("is_ckd"),
        F.col("code")
        .eqNullSafe(settings.diabetes_code)
        .cast("int")
        .alias("is_diabetes_2"),
        F.col("disease_name").isNotNull().cast("int").alias("relevant"),
    )


def aggregate_patient_conditions(flagged_codes: DataFrame) -> DataFrame:
    """Aggregate :func:`flag_relevant_codes` output per patient; ``relevant`` remains a 0/1 flag."""
    return flagged_codes.groupBy("patient").agg(
        F.sum("is_ckd").alias("is_ckd"),
        F.sum("is_diabetes_2").alias("is_diabetes_2"),
        F.max("relevant").alias("relevant"),
    )


def build_comorbidity_table(conditions: DataFrame) -> DataFrame:
    """Count non-null patients for each combination of CKD and type 2 diabetes status."""
    return conditions.groupBy("is_ckd", "is_diabetes_2").agg(
        F.count("patient").alias("n_patients")
    )


def risk_profiles(
    diagnoses: DataFrame, diseases: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``patient, has_ckd, risk_diseases`` per diagnosed patient; the disease list bounds the array size."""
    joined = join_attributes(
        drop_null_rows(diagnoses, ["patient"]),
        _get_named_disease_codes(diseases),
        ["code"],
        "left",
    )
    return joined.groupBy("patient").agg(
        F.bool_or(F.col("code") == settings.ckd_code).alias("has_ckd"),
        F.sort_array(F.collect_set("disease_name")).alias("risk_diseases"),
    )


def compute_disease_odds_ratios(profiles: DataFrame, diseases: DataFrame) -> DataFrame:
    """Compute each named disease's 2x2 contingency table and odds ratio for CKD from :func:`risk_profiles`."""
    # Also count every patient under a null disease name to get the population totals in the same pass.
    counts = materialize(
        profiles.select(
            "has_ckd",
            F.explode(F.array_append("risk_diseases", None)).alias("disease_name"),
        )
        .groupBy("disease_name")
        .agg(
            F.count_if("has_ckd").alias("n_both"),
            F.count_if(~F.col("has_ckd")).alias("n_disease_only"),
        )
    )
    totals = (
        counts.filter(F.col("disease_name").isNull())
        .select("n_both", "n_disease_only")
        .first()
    )
    n_with_ckd, n_without_ckd = totals or (0, 0)
    n_both = F.col("n_both")
    n_disease_only = F.col("n_disease_only")
    n_ckd_only = n_with_ckd - n_both
    n_neither = n_without_ckd - n_disease_only
    odds_ratio = F.try_divide(
        n_both.cast("double") * n_neither, n_disease_only.cast("double") * n_ckd_only
    )
    return (
        drop_null_rows(diseases.select("disease_name").distinct(), ["disease_name"])
        .join(counts, "disease_name", "left")
        .fillna(0)
        .withColumns(
            {"n_ckd_only": n_ckd_only, "n_neither": n_neither, "odds_ratio": odds_ratio}
        )
    )


def compute_risk_group_test_coverage(
    diagnoses: DataFrame,
    diseases: DataFrame,
    lab_results: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count affected patients per risk disease and year, and how many of them had an eGFR test that year."""
    affected_patients = (
        join_attributes(
            drop_null_rows(diagnoses, ["patient", "dg_year"]),
            _get_named_disease_codes(diseases),
            ["code"],
        )
        .groupBy("patient", "dg_year")
        .agg(F.collect_set("disease_name").alias("names"))
    )
    tested_patients = (
        lab_results.filter(F.col("nclp") == settings.egfr_test)
        .groupBy("patient", F.year("entry").alias("dg_year"))
        .agg(F.count("*").alias("n_results"))
    )
    return (
        affected_patients.join(tested_patients, ["patient", "dg_year"], "left")
        .withColumn("disease_name", F.explode("names"))
        .groupBy("disease_name", "dg_year")
        .agg(F.count("*").alias("n_patients"), F.count("n_results").alias("n_tested"))
        .withColumn("tested_share", F.col("n_tested") / F.col("n_patients"))
    )


def count_yearly_cases(diagnoses: DataFrame) -> DataFrame:
    """Count diagnosed patients, new cases and cumulative cases per code and year."""
    years = F.col("years")
    return (
        drop_null_rows(diagnoses, ["patient", "dg_year"])
        .groupBy("patient", "code")
        .agg(F.collect_set("dg_year").alias("years"))
        .select(
            "code",
            F.array_min(years).alias("first_year"),
            F.explode(years).alias("dg_year"),
        )
        .groupBy("code", "dg_year")
        .agg(
            F.count("*").alias("n_patients"),
            F.count_if(F.col("dg_year") == F.col("first_year")).alias("n_new"),
        )
        .withColumn(
            "n_ever", F.sum("n_new").over(Window.partitionBy("code").orderBy("dg_year"))
        )
    )


def find_frequent_code_sets(
    diagnoses: DataFrame,
    min_percent: float = 1,
    min_patients: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find all frequent itemsets of non-CKD codes, with their patient counts and how many of those have CKD.

    Uses Apriori: each pass extends itemsets by one code, considering only codes that were frequent with the same
    prefix (Agrawal and Srikant, "Fast Algorithms for Mining Association Rules", 1994). A pass shuffles only partial
    counts. FP-growth would load all patients with a given code into one task's memory, and could not also count CKD.
    """
    is_ckd = F.col("code") == settings.ckd_code
    non_ckd_codes = F.sort_array(F.collect_set(F.when(~is_ckd, F.col("code"))))
    by_patient = drop_null_rows(diagnoses, ["patient"]).groupBy("patient")
    baskets = materialize(
        by_patient.agg(
            F.bool_or(is_ckd).alias("has_ckd"), non_ckd_codes.alias("options")
        ).drop("patient")
    )
    min_support = max(min_patients, baskets.count() * min_percent / 100)

    # One row per patient and frequent itemset they have, with the later-sorting codes that could extend it.
    patient_itemsets = baskets.withColumn("codes", F.array().cast("array<string>"))
    extended_codes = F.array_append("codes", F.col("code")).alias("codes")
    frequent_by_size = []
    while True:
        frequent = materialize(
            patient_itemsets.withColumn("code", F.explode("options"))
            .groupBy("codes", "code")
            .agg(F.count("*").alias("n_patients"), F.count_if("has_ckd").alias("n_ckd"))
            .filter(F.col("n_patients") >= min_support)
        )
        frequent_by_size.append(frequent)
        extensions = (
            frequent.groupBy("codes")
            .agg(F.collect_list("code").alias("viable"))
            .filter(F.size("viable") > 1)
        )
        if extensions.isEmpty():
            break
        patient_itemsets = (
            join_attributes(
                patient_itemsets, extensions.hint(lookup_strategy(frequent)), ["codes"]
            )
            .select(
                "has_ckd",
                "codes",
                F.array_intersect("options", "viable").alias("options"),
            )
            .select("*", F.posexplode("options").alias("position", "code"))
            .select(
                "has_ckd",
                extended_codes,
                F.slice("options", F.col("position") + 2, F.size("options")).alias(
                    "options"
                ),
            )
        )
    ckd_share = (F.col("n_ckd") / F.col("n_patients")).alias("ckd_share")
    itemsets = reduce(DataFrame.unionByName, frequent_by_size)
    return itemsets.select(
        extended_codes,
        F.size(extended_codes).alias("set_size"),
        "n_patients",
        "n_ckd",
        ckd_share,
    )


def _get_named_disease_codes(diseases: DataFrame) -> DataFrame:
    return drop_null_rows(build_disease_list(diseases), ["disease_name", "code"])
