"""Jobs for the individual diagnosis coding steps, uncoded text reporting and fallback matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glomera.operators import diagnoses, free_text
from glomera.settings import DEFAULTS, Settings
from glomera.sources.workspace import materialize
from glomera.study import open_study


def stack_diagnoses(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot diagnosis texts into two rows per report line, with patient and year."""
    texts = diagnoses.stack_diagnoses(open_study(spark, source).reports)
    return texts.select("patient", F.year("report_date").alias("dg_year"), "text")


def normalize_diagnoses(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct codes per patient and year extracted directly from diagnosis texts."""
    return diagnoses.get_distinct_yearly_codes(
        diagnoses.extract_codes_from_text(open_study(spark, source).reports, settings)
    )


def observed_descriptions(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct descriptions that doctors use for each code in main diagnoses."""
    return diagnoses.get_distinct_main_diagnoses(open_study(spark, source).reports)


def code_dictionary(spark: SparkSession, source: str) -> DataFrame:
    """Return the description-to-code dictionary built from the catalogue and observed descriptions."""
    return open_study(spark, source).dictionary


def code_by_description(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct codes per patient and year found by dictionary lookup of secondary diagnosis texts."""
    study = open_study(spark, source, settings)
    return diagnoses.get_distinct_yearly_codes(
        diagnoses.match_codes_by_description(study.reports, study.dictionary, settings)
    )


def uncoded_texts(
    spark: SparkSession, source: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return secondary diagnosis texts that match no code, with line and patient counts."""
    study = open_study(spark, source, settings)
    return free_text.find_uncoded_texts(study.reports, study.dictionary, settings)


def code_by_substring(spark: SparkSession, source: str) -> DataFrame:
    """Assign codes to secondary diagnosis texts by substring match against dictionary descriptions."""
    study = open_study(spark, source)
    return free_text.match_codes_by_substring(study.reports, study.dictionary)


def code_by_near_match(
    spark: SparkSession,
    source: str,
    max_distance: int = 2,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Suggest a code for each uncoded text within ``max_distance`` edits of a dictionary description."""
    study = open_study(spark, source, settings)
    dictionary = materialize(
        diagnoses.build_code_dictionary(study.reports, study.extract("mkn_10"))
    )
    uncoded = free_text.find_uncoded_texts(study.reports, dictionary, settings)
    return free_text.match_codes_by_edit_distance(uncoded, dictionary, max_distance)
