"""Lab test coverage and cohort attrition from raw labs to the training table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.functions.clinical import egfr_per_minute
from glomera.functions.values import entry_timestamp, lab_number
from glomera.operators.labs import parse_lab_values
from glomera.operators.relational import (
    evaluate_once,
    drop_null_rows,
    aggregate_to_rows,
)
from glomera.operators.timeline import ALL_SKEWED, Crowded, add_running_totals
from glomera.settings import DEFAULTS, Settings


def cohort_coverage(
    labs: DataFrame, reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row counting patients with reports, labs and eGFR rows. Null patient IDs count as one patient."""
    patient_flags = labs.select(
        "patient", F.col("nclp").eqNullSafe(settings.egfr_test).alias("has_egfr")
    ).unionByName(
        reports.select("patient", F.lit(True).alias("has_report")),
        allowMissingColumns=True,
    )
    return (
        patient_flags.groupBy("patient")
        .agg(
            F.max("has_report").alias("has_report"), F.max("has_egfr").alias("has_egfr")
        )
        .agg(
            F.count("has_report").alias("n_report_patients"),
            F.count("has_egfr").alias("n_lab_patients"),
            F.count_if("has_egfr").alias("n_egfr_patients"),
        )
        .withColumn("egfr_share", F.try_divide("n_egfr_patients", "n_lab_patients"))
    )


def flag_lab_presence(lab_results: DataFrame, test_codes: Sequence[int]) -> DataFrame:
    """Return one row per patient with any lab result, with a 0/1 ``has_<code>`` column for each test."""
    flags = (
        F.bool_or(F.col("nclp") == code).cast("int").alias(f"has_{code}")
        for code in test_codes
    )
    return lab_results.groupBy("patient").agg(*flags)


def lab_coverage(presence_flags: DataFrame, test_codes: Sequence[int]) -> DataFrame:
    """Compute the count and share of patients in :func:`flag_lab_presence` output who ever had each test."""

    def build_coverage_struct(code: int) -> Column:
        n_patients = F.count_if(F.col(f"has_{code}") == 1)
        share = F.try_divide(n_patients, F.count("*"))
        return F.struct(
            F.lit(code).alias("nclp"),
            n_patients.alias("n_patients"),
            share.alias("patient_share"),
        )

    return aggregate_to_rows(presence_flags, map(build_coverage_struct, test_codes))


def find_missing_targets(
    labs: DataFrame, bsa: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find patients with a valid eGFR value who are excluded from the eGFR table, and flag the reasons."""
    egfr_labs = parse_lab_values(
        drop_null_rows(labs, ["patient"]).filter(F.col("nclp") == settings.egfr_test),
        settings,
    )
    tested_patients = egfr_labs.groupBy("patient").agg(
        F.bool_or(F.col("entry").isNotNull() & F.col("lab_value").isNotNull()).alias(
            "has_value"
        ),
        (F.count_if(F.col("unit").isin(*settings.egfr_units)) == 0).alias("lacks_unit"),
    )
    return (
        tested_patients.filter("has_value")
        .join(bsa, "patient", "left")
        .select("patient", F.col("bsa").isNull().alias("lacks_bsa"), "lacks_unit")
        .filter(F.col("lacks_bsa") | F.col("lacks_unit"))
    )


def lab_history_depth(
    egfr: DataFrame, panels: DataFrame, skewed_patients: Crowded = ALL_SKEWED
) -> DataFrame:
    """Compute the size and the first and last timestamps of a patient's lab history as of each eGFR test."""
    egfr_times = drop_null_rows(egfr, ["entry"]).select("patient", "entry").distinct()
    events = panels.select("patient", "entry", "n_tests").unionByName(
        egfr_times, allowMissingColumns=True
    )
    is_panel = F.col("n_tests").isNotNull()
    panel_entry = F.when(is_panel, F.col("entry"))
    history = add_running_totals(
        events,
        skewed_patients,
        n_panels=(F.sum, is_panel.cast("long")),
        n_results=(F.sum, F.zeroifnull("n_tests").cast("long")),
        first_entry=(F.min, panel_entry),
        last_entry=(F.max, panel_entry),
    )
    return (
        history.filter(~is_panel).drop("n_tests").withColumnRenamed("entry", "g_entry")
    )


def cohort_funnel(
    labs: DataFrame, bsa: DataFrame, sexes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows and patients remaining after each stage from raw labs to training rows.

    Row counts are pre-aggregated in a single scan, so the joins process only one row per patient.
    """
    is_egfr = F.col("nclp") == settings.egfr_test
    has_unit = is_egfr & F.col("unit").isin(*settings.egfr_units)
    entry = entry_timestamp(
        F.col("entry_date"), F.col("entry_time"), twelve_hour=settings.legacy
    )
    lab_value = lab_number(F.col("value_number"))
    parsed = evaluate_once(
        labs, entry=F.when(has_unit, entry), number=F.when(has_unit, lab_value)
    )
    egfr = egfr_per_minute(F.col("number"), settings).alias("egfr")
    group_counts = parsed.groupBy(
        "patient", is_egfr.alias("is_egfr"), has_unit.alias("has_unit"), "entry", egfr
    ).count()
    is_parsable = F.col("entry").isNotNull() & F.col("egfr").isNotNull()
    patient_counts = group_counts.groupBy("patient").agg(
        F.sum("count").alias("n_all"),
        F.sum(F.when(F.col("is_egfr"), F.col("count"))).alias("n_egfr"),
        F.sum(F.when(F.col("has_unit"), F.col("count"))).alias("n_unit"),
        F.sum(F.when(is_parsable, F.col("count"))).alias("n_readable"),
        F.count_if(is_parsable).alias("n_distinct"),
    )
    patients = patient_counts.join(bsa, "patient", "left").join(
        sexes, "patient", "left"
    )
    has_bsa = F.col("bsa").isNotNull()
    has_bsa_and_sex = has_bsa & F.col("sex").isNotNull()
    row_counts_by_stage = {
        "all": F.col("n_all"),
        "egfr": F.col("n_egfr"),
        "unit": F.col("n_unit"),
        "bsa": F.when(has_bsa, F.col("n_unit")),
        "readable": F.when(has_bsa, F.col("n_readable")),
        "sex": F.when(has_bsa_and_sex, F.col("n_readable")),
        "distinct": F.when(has_bsa_and_sex, F.col("n_distinct")),
    }
    stages = (
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.zeroifnull(F.sum(n_rows)).alias("n_rows"),
            F.count(F.when(n_rows > 0, F.col("patient"))).alias("n_patients"),
        )
        for stage_no, (stage, n_rows) in enumerate(row_counts_by_stage.items(), start=1)
    )
    return aggregate_to_rows(patients, stages)
