"""Detect low eGFR results that are not followed by a CKD diagnosis within the follow-up window.

A stream-stream join could emit a missing diagnosis only after the watermark passes, and would drop any data
arriving later. Instead, both streams are aggregated to one row per patient and day, and each micro-batch
recomputes the statuses of the affected patients, so a report updates the stored status however late it arrives.
A batch reads only its patients' buckets of the daily table, plus the small table of rows that are still waiting.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glomera.functions.diagnosis_text import matches_condition
from glomera.operators.diagnoses import stack_diagnoses
from glomera.operators.kidney import extract_egfr_readings
from glomera.operators.relational import evaluate_once, drop_null_rows
from glomera.settings import DEFAULTS, Settings
from glomera.sources.store import MergedTable, StoredTable, UpsertTable
from glomera.streaming.feeds import Destination, run_available_now

_STATUS_KEYS = ("patient", "low_date")
_STATUS_SCHEMA = (
    "patient bigint, low_date date, min_egfr double, answer_date date, status string"
)
_NO_REPORT_LABEL = "undated"


def track_low_results(
    labs: DataFrame,
    reports: DataFrame,
    destination: Destination,
    follow_up_days: int = 90,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update and return the status (``answered``, ``waiting`` or ``overdue``) per patient and day with a low eGFR."""
    spark = labs.sparkSession
    daily_table = MergedTable(spark, f"{destination.state}/days", _aggregate_by_day)
    # This table's version label stores the latest report date seen so far.
    waiting_table = StoredTable(spark, f"{destination.state}/waiting", _STATUS_SCHEMA)
    status_table = destination.published(
        UpsertTable(
            spark,
            destination.folder,
            _STATUS_KEYS,
            _STATUS_SCHEMA,
            bucket_by=["patient"],
        )
    )

    def update_statuses(load_id: str, batch_df: DataFrame) -> None:
        incoming_df = daily_table.merge(load_id, _aggregate_by_day(batch_df))
        as_of_date = _latest_report_day(waiting_table, incoming_df)
        affected_patients = incoming_df.select("patient").distinct()
        history_df = daily_table.parts(daily_table.last_buckets()).join(
            affected_patients, "patient", "left_semi"
        )
        # The as-of date advances for all patients, so waiting rows can become overdue without any new events.
        unaffected_df = waiting_table.read().join(
            affected_patients, "patient", "left_anti"
        )
        is_overdue = _is_overdue(F.col("low_date"), as_of_date, follow_up_days)
        overdue_df = unaffected_df.filter(is_overdue).withColumn(
            "status", F.lit("overdue")
        )
        upserted_df = status_table.upsert(
            load_id,
            _compute_statuses(
                _aggregate_by_day(history_df), as_of_date, follow_up_days
            ).unionByName(overdue_df),
        )
        waiting_df = upserted_df.filter(F.col("status") == "waiting").unionByName(
            unaffected_df.filter(~is_overdue)
        )
        waiting_table.write(waiting_df, label=str(as_of_date or _NO_REPORT_LABEL))

    run_available_now(
        _build_events(labs, reports, settings), destination.state, update_statuses
    )
    return status_table.read()


def _latest_report_day(
    waiting_table: StoredTable, incoming_df: DataFrame
) -> date | None:
    report_dates = [
        incoming_df.filter(F.col("patient").isNull()).agg(F.max("day")).first()[0]
    ]
    if (
        previous_version := waiting_table.history.latest()
    ) and previous_version.label != _NO_REPORT_LABEL:
        report_dates.append(date.fromisoformat(previous_version.label))
    return max(filter(None, report_dates), default=None)


def _is_overdue(
    low_date: Column, as_of_date: date | None, follow_up_days: int
) -> Column:
    return (F.datediff(F.lit(as_of_date), low_date) > follow_up_days).eqNullSafe(True)


def _build_events(labs: DataFrame, reports: DataFrame, settings: Settings) -> DataFrame:
    """Union low eGFR results and CKD diagnoses into events keyed by patient and day.

    Sentinel rows with a null patient mark the days that have any report.
    """
    low_readings = drop_null_rows(
        extract_egfr_readings(labs, settings), ["patient", "entry"]
    ).filter(F.col("egfr") < settings.low_egfr)
    low_egfr_events = low_readings.select(
        "patient",
        F.col("entry").cast("date").alias("day"),
        F.col("egfr").alias("min_egfr"),
    )
    texts = evaluate_once(
        stack_diagnoses(drop_null_rows(reports, ["report_date"])),
        lowered=F.lower("text"),
    )
    is_ckd = matches_condition(
        F.col("lowered"), settings.ckd_codes, settings.ckd_phrases
    )
    patient_keys = F.when(is_ckd, F.array(F.lit(None), "patient")).otherwise(
        F.array(F.lit(None))
    )
    report_events = texts.select(
        F.explode(patient_keys).alias("patient"),
        F.col("report_date").alias("day"),
        F.lit(True).alias("reported"),
    )
    return low_egfr_events.unionByName(report_events, allowMissingColumns=True)


def _aggregate_by_day(events: DataFrame) -> DataFrame:
    return events.groupBy("patient", "day").agg(
        F.min("min_egfr").alias("min_egfr"), F.bool_or("reported").alias("reported")
    )


def _compute_statuses(
    daily_df: DataFrame, as_of_date: date | None, follow_up_days: int
) -> DataFrame:
    """Compute the follow-up status of each low-eGFR day as of the latest report date.

    Window partitions are bounded because each patient has at most one row per calendar day.
    """
    day = F.col("day")
    lookahead_window = Window.partitionBy("patient").orderBy(day.desc())
    next_diagnosis = F.min(F.when(F.col("reported"), day)).over(lookahead_window)
    answer_date = F.when(
        F.datediff("next_diagnosis", day) <= follow_up_days, F.col("next_diagnosis")
    )
    status = (
        F.when(answer_date.isNotNull(), "answered")
        .when(_is_overdue(day, as_of_date, follow_up_days), "overdue")
        .otherwise("waiting")
    )
    low_egfr_days = drop_null_rows(
        daily_df.withColumn("next_diagnosis", next_diagnosis), ["min_egfr"]
    )
    return low_egfr_days.select(
        "patient",
        day.alias("low_date"),
        "min_egfr",
        answer_date.alias("answer_date"),
        status.alias("status"),
    )
