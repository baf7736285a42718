"""Jobs that incrementally update a stored table with new input and return it.

Each job stores its table and checkpoints under ``output``. Rerunning with the same ``output`` resumes after
an interruption and ingests new files without losing or duplicating input. The first run processes the backlog
in about ``batches`` micro-batches, or in ``loads`` loads. If ``publish_in`` is set, a view in that catalog
namespace exposes the full current table after every load.
"""

from pyspark.sql import DataFrame, SparkSession

from glomera.settings import DEFAULTS, Settings
from glomera.streaming import follow_up, lab_feed, rescoring
from glomera.streaming.diagnosis_loads import IncrementalDiagnoses
from glomera.streaming.feeds import Destination, iter_pending_loads, stream_extract
from glomera.study import open_study


def diagnoses_merge(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    loads: int = 3,
    settings: Settings = DEFAULTS,
    publish_in: str | None = None,
) -> DataFrame:
    """Merge pending report loads into ``current_diagnoses``, tracking the date each code was first known."""
    study = open_study(spark, source, settings).require("dg_from_report", "mkn_10")
    destination = Destination.under(spark, output, "current_diagnoses", publish_in)
    table = IncrementalDiagnoses(spark, study.extract("mkn_10"), destination, settings)
    for load, reports in iter_pending_loads(
        study.reports, "load_date", source, table.done(), loads
    ):
        table.merge(load, reports)
    return table.read()


def stream_lab_panels(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = 3,
    settings: Settings = DEFAULTS,
    publish_in: str | None = None,
) -> DataFrame:
    """Update ``current_panels`` from a stream in which a sample's results may be partial, late or duplicated."""
    destination = Destination.under(spark, output, "current_panels", publish_in)
    return lab_feed.maintain_panels(
        stream_extract(spark, source, "labs_all", destination.state, batches),
        destination,
        settings,
    )


def stream_egfr_status(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = 3,
    settings: Settings = DEFAULTS,
    publish_in: str | None = None,
) -> DataFrame:
    """Update ``egfr_status`` with each patient's latest and worst kidney function."""
    destination = Destination.under(spark, output, "egfr_status", publish_in)
    return lab_feed.maintain_egfr_status(
        stream_extract(spark, source, "labs_all", destination.state, batches),
        destination,
        settings,
    )


def stream_daily_lab_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = 3,
    late_days: int = 7,
    publish_in: str | None = None,
) -> DataFrame:
    """Update ``daily_lab_counts`` with counts of lab rows, invalid values and late arrivals per day and test."""
    destination = Destination.under(spark, output, "daily_lab_counts", publish_in)
    return lab_feed.maintain_daily_counts(
        stream_extract(spark, source, "labs_all", destination.state, batches),
        destination,
        late_days,
    )


def stream_patient_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = 3,
    settings: Settings = DEFAULTS,
    model: str | None = None,
    publish_in: str | None = None,
) -> DataFrame:
    """Update ``patient_scores`` by rescoring patients as their lab results arrive.

    Uses the deployed model, or the one saved in the ``model`` folder. The other inputs are snapshotted on
    the first run. After changing the model or those inputs, restart with a new ``output``.
    """
    study = open_study(spark, source, settings).require("bmi_dataset", "patient_sex")
    destination = Destination.under(spark, output, "patient_scores", publish_in)
    labs = stream_extract(spark, source, "labs_all", destination.state, batches)
    measurements = study.extract("bmi_dataset")
    sex_records = study.extract("patient_sex")
    return rescoring.maintain_scores(
        labs, measurements, sex_records, study.model(model), destination, settings
    )


def stream_unanswered_low_egfr(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    batches: int = 3,
    answer_days: int = 90,
    settings: Settings = DEFAULTS,
    publish_in: str | None = None,
) -> DataFrame:
    """Update ``low_egfr_follow_up`` with whether a CKD diagnosis followed each low eGFR within ``answer_days``."""
    destination = Destination.under(spark, output, "low_egfr_follow_up", publish_in)
    labs, reports = (
        stream_extract(spark, source, name, destination.state, batches)
        for name in ("labs_all", "dg_from_report")
    )
    return follow_up.track_low_results(
        labs, reports, destination, answer_days, settings
    )
