"""Find free-text secondary diagnoses that exact matching misses, and suggest codes for them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glomera.functions.diagnosis_text import extract_diagnosis_code
from glomera.operators.relational import join_attributes, evaluate_once, drop_null_rows
from glomera.operators.text_search import find_contained_phrases, find_fuzzy_matches
from glomera.settings import DEFAULTS, Settings
from glomera.sources.workspace import materialize

NO_MATCH = "NA"


def find_uncoded_texts(
    reports: DataFrame, dictionary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct secondary diagnosis texts that map to no code, with line and patient counts."""
    texts = (
        drop_null_rows(reports, ["other_dg_code"])
        .groupBy("other_dg_code")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("patient").alias("n_patients"),
        )
    )
    lowercased = evaluate_once(texts, lowered=F.lower("other_dg_code"))
    without_explicit_code = lowercased.filter(
        extract_diagnosis_code(F.col("lowered"), settings).isNull()
    ).drop("lowered")
    return without_explicit_code.join(
        dictionary, F.col("other_dg_code") == F.col("description"), "left_anti"
    )


def match_codes_by_substring(reports: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Match each distinct secondary diagnosis text to the smallest code whose description it contains, or ``NA``."""
    text_counts = (
        drop_null_rows(reports, ["other_dg_code"])
        .groupBy(F.col("other_dg_code").alias("text"))
        .count()
    )
    texts = materialize(text_counts.withColumn("text_id", F.unhex(F.md5("text"))))
    phrases = dictionary.groupBy(F.col("description").alias("phrase")).agg(
        F.min("code").alias("code")
    )
    matches = (
        find_contained_phrases(texts, phrases)
        .groupBy("text_id")
        .agg(F.min("code").alias("code"))
    )
    return texts.join(matches, "text_id", "left").select(
        F.col("text").alias("other_dg_code"),
        F.coalesce("code", F.lit(NO_MATCH)).alias("matched_code"),
        F.col("count").alias("n_lines"),
    )


def match_codes_by_edit_distance(
    uncoded_texts: DataFrame,
    dictionary: DataFrame,
    max_distance: int = 2,
    min_length: int = 8,
) -> DataFrame:
    """Match each text from :func:`find_uncoded_texts` to the closest dictionary entry within ``max_distance`` edits.

    Matching is case-insensitive. Ties are broken by the smallest code, then description. Texts shorter than
    ``min_length`` are skipped because they match too many entries.
    """
    texts = uncoded_texts.filter(F.length("other_dg_code") >= min_length).withColumn(
        "text", F.lower("other_dg_code")
    )
    texts = materialize(texts.select("text", "other_dg_code", "n_lines"))
    phrases = dictionary.groupBy(F.lower("description").alias("phrase")).agg(
        F.min(F.struct("code", "description")).alias("entry")
    )
    best_matches = (
        join_attributes(
            find_fuzzy_matches(texts, phrases, max_distance), phrases, ["phrase"]
        )
        .groupBy("text")
        .agg(
            F.min(F.struct("distance", "entry.code", "entry.description")).alias(
                "nearest"
            )
        )
    )
    return texts.join(best_matches, "text").select(
        "other_dg_code",
        "nearest.description",
        "nearest.code",
        "nearest.distance",
        "n_lines",
    )
