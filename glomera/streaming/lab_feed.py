"""Tables maintained from the stream of raw lab rows. There is no watermark, so late data is never dropped.

Each function processes the available data, writes its table and checkpoint to a destination, and returns
the table. Calling it again with the same destination resumes from the checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glomera.functions.values import lab_number
from glomera.operators.kidney import extract_egfr_readings, egfr_status
from glomera.operators.labs import filter_valid_results
from glomera.operators.relational import drop_null_rows
from glomera.settings import DEFAULTS, Settings
from glomera.sources.combining import MergeRule
from glomera.sources.store import MergedTable, UpsertTable
from glomera.streaming.feeds import Destination, run_available_now

_PANEL_KEYS = ("patient", "entry")


def maintain_daily_counts(
    labs: DataFrame, destination: Destination, late_days: int = 7
) -> DataFrame:
    """Maintain counts of all rows, numeric rows and rows over ``late_days`` days late, per sample date and test."""
    counts = labs.groupBy("entry_date", "nclp").agg(
        F.count("*").alias("n_rows"),
        F.count(lab_number(F.col("value_number"))).alias("n_numeric"),
        F.count_if(F.datediff("load_date", "entry_date") > late_days).alias("n_late"),
    )
    return _upsert_changes(counts, ["entry_date", "nclp"], destination)


def maintain_egfr_status(
    labs: DataFrame, destination: Destination, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each patient's latest and worst kidney function. Streaming state is one small row per patient."""
    results = drop_null_rows(
        extract_egfr_readings(labs, settings), ["patient", "entry", "lab_value"]
    )
    status = egfr_status(results, settings).select(
        "patient",
        "last_entry",
        "last_egfr",
        "last_band",
        "worst_band",
        "first_low",
        "n_results",
    )
    return _upsert_changes(status, ["patient"], destination)


def maintain_panels(
    labs: DataFrame, destination: Destination, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain lab panels with their first and last load dates.

    Any panel may still change, so streaming state would be as large as the table. Instead, each micro-batch
    merges its partial panels into the stored table.
    """
    rule = MergeRule("panels", _PANEL_KEYS)
    schema = _build_partial_panels(labs, settings).schema
    table = destination.published(
        MergedTable(
            labs.sparkSession, destination.folder, rule, schema, bucket_by=_PANEL_KEYS
        )
    )
    run_available_now(
        labs,
        destination.state,
        lambda load_id, batch_df: table.merge(
            load_id, _build_partial_panels(batch_df, settings)
        ),
    )
    return table.read()


def _upsert_changes(
    aggregates: DataFrame, keys: list[str], destination: Destination
) -> DataFrame:
    table = destination.published(
        UpsertTable(
            aggregates.sparkSession, destination.folder, keys, schema=aggregates.schema
        )
    )
    run_available_now(aggregates, destination.state, table.upsert)
    return table.read()


def _build_partial_panels(labs: DataFrame, settings: Settings) -> DataFrame:
    min_per_test = (
        filter_valid_results(labs, settings)
        .groupBy("patient", "entry", "nclp")
        .agg(
            F.min("lab_value").alias("lab_value"),
            *_load_date_range("load_date", "load_date")
        )
    )
    tests = F.sort_array(F.collect_list(F.struct("nclp", "lab_value")))
    return min_per_test.groupBy("patient", "entry").agg(
        F.count("*").cast("int").alias("n_tests"),
        tests.alias("tests"),
        *_load_date_range()
    )


def _load_date_range(first_column: str = "first_load", last_column: str = "last_load"):
    return F.min(first_column).alias("first_load"), F.max(last_column).alias(
        "last_load"
    )
