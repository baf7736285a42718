"""Rescore patients whenever lab rows arrive for them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glomera.models.boosting import EgfrModel
from glomera.models.deployed import DeployedModel
from glomera.operators.body import extract_body_readings, merge_body_measures
from glomera.operators.features import (
    current_features,
    get_last_daily_samples,
    get_latest_results,
)
from glomera.operators.labeling import resolve_patient_sex
from glomera.operators.labs import RESULT_COLUMNS, clean_labs
from glomera.operators.relational import join_attributes, drop_null_rows
from glomera.operators.screening import add_risk_band
from glomera.settings import DEFAULTS, Settings
from glomera.sources.store import MergedTable, UpsertTable
from glomera.streaming.feeds import Destination, run_available_now

_SCORE_SCHEMA = (
    "patient bigint, prediction double, risk_band double, last_entry timestamp_ntz"
)
_READING_KEYS = ("patient", "entry_date", "entry_time", "analyte")


def maintain_scores(
    labs: DataFrame,
    measurements: DataFrame,
    sex_records: DataFrame,
    model: DeployedModel | EgfrModel,
    destination: Destination,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain and return a scores table that matches batch scoring of all rows streamed so far.

    The job retains only the rows that can still affect a score, bucketed by patient. Static body measurements and
    patient sex are written once with the same bucketing. Each micro-batch merges its rows, reads back only the
    affected buckets, and rescores its patients with the same logic as the batch job.
    """
    spark = labs.sparkSession
    static_table = MergedTable(spark, f"{destination.state}/patients", lambda df: df)
    if not static_table.loads():
        static_table.merge(
            "all",
            measurements.unionByName(
                resolve_patient_sex(sex_records), allowMissingColumns=True
            ),
        )
    inputs_table = MergedTable(
        spark,
        f"{destination.state}/evidence",
        lambda df: _select_scoring_inputs(*_split_by_kind(df)),
        n_buckets=static_table.n_buckets,
    )
    scores_table = destination.published(
        UpsertTable(spark, destination.folder, ["patient"], schema=_SCORE_SCHEMA)
    )

    def rescore(load_id: str, batch_df: DataFrame) -> None:
        incoming_df = inputs_table.merge(
            load_id,
            _select_scoring_inputs(
                clean_labs(batch_df, settings),
                extract_body_readings(batch_df, settings),
            ),
        )
        affected_patients = incoming_df.select("patient").distinct()
        affected_buckets = inputs_table.last_buckets()
        results, readings = _split_by_kind(
            join_attributes(
                inputs_table.parts(affected_buckets),
                affected_patients,
                ["patient"],
                "left_semi",
            )
        )
        static_df = join_attributes(
            static_table.parts(affected_buckets),
            affected_patients,
            ["patient"],
            "left_semi",
        )
        is_sex_record = F.col("sex").isNotNull()
        body_measures = merge_body_measures(
            static_df.filter(~is_sex_record), readings, settings
        )
        features = current_features(
            results,
            body_measures,
            static_df.filter(is_sex_record).select("patient", "sex"),
            settings,
        )
        scored_df = add_risk_band(model.score(features), settings)
        scores_table.upsert(
            load_id,
            scored_df.select("patient", "prediction", "risk_band", "last_entry"),
        )

    run_available_now(labs, destination.state, rescore)
    return scores_table.read()


def _select_scoring_inputs(results: DataFrame, readings: DataFrame) -> DataFrame:
    """Keep the latest result per test, the last sample per day, and the max body reading per sample and analyte."""
    latest_per_test = get_latest_results(drop_null_rows(results, ["nclp"]))
    latest_results = latest_per_test.unionByName(
        get_last_daily_samples(results), allowMissingColumns=True
    )
    max_readings = readings.groupBy(*_READING_KEYS).agg(
        F.max("lab_value").alias("lab_value")
    )
    return latest_results.unionByName(max_readings, allowMissingColumns=True)


def _split_by_kind(scoring_inputs: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_result = F.col("entry").isNotNull()
    results = scoring_inputs.filter(is_result).select(*RESULT_COLUMNS)
    return results, scoring_inputs.filter(~is_result).select(
        *_READING_KEYS, "lab_value"
    )
