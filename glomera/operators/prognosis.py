"""Acute kidney injury (AKI) detection and kidney failure risk prediction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glomera.functions.clinical import (
    BASELINE_SURVIVAL_BY_HORIZON,
    age_in_years,
    kidney_failure_risk,
)
from glomera.operators.staging import (
    get_albumin_ratios,
    get_creatinine_samples,
    build_demographics,
    get_valid_egfr,
)
from glomera.settings import DEFAULTS, Settings

# KDIGO (2012) AKI criteria: an absolute creatinine rise (umol/L) within two days, or a ratio to baseline within a week.
_QUICK_RISE, _QUICK_DAYS = 26.5, 2
_INJURY_RATIO, _BASELINE_DAYS = 1.5, 7
# Ratio thresholds for stages 2 and 3, and the creatinine level at which any AKI is stage 3.
_STAGE_2_RATIO = 2
_STAGE_3_RATIO = 3
_STAGE_3_CREATININE = 353.6
# Conversion factor from mg/mmol to mg/g for the albumin-to-creatinine ratio (ACR).
_MG_MMOL_TO_MG_G = 8.84


def detect_aki_episodes(labs: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per AKI episode: ``patient, onset, last_day, n_days, baseline, peak, stage``.

    A day is flagged if its maximum creatinine meets the KDIGO criteria against the minimum of the preceding calendar
    days. Days with no sample in the preceding week are never flagged. Flagged days at most a week apart form one
    episode, which takes its ``baseline`` from the onset day. Samples are aggregated by day first to bound window size.
    """
    by_day = get_creatinine_samples(labs, settings).groupBy(
        "patient", F.col("entry").cast("date").alias("day")
    )
    daily = by_day.agg(
        F.min("creatinine").alias("lowest"), F.max("creatinine").alias("highest")
    )
    patient_window = Window.partitionBy("patient").orderBy(F.unix_date("day"))
    lookback_days = {"recent": _QUICK_DAYS, "baseline": _BASELINE_DAYS}
    daily = daily.withColumns(
        {
            name: F.min("lowest").over(patient_window.rangeBetween(-n, -1))
            for name, n in lookback_days.items()
        }
    )

    # Round so that floating-point error does not exclude a rise exactly at the threshold.
    daily_max = F.col("highest")
    rise = F.round(daily_max - F.col("recent"), 6)
    ratio = F.round(daily_max / F.col("baseline"), 6)
    is_severe = (ratio >= _STAGE_3_RATIO) | (daily_max >= _STAGE_3_CREATININE)
    stage = F.when(is_severe, 3).when(ratio >= _STAGE_2_RATIO, 2).otherwise(1)
    episodes = (
        daily.filter((rise >= _QUICK_RISE) | (ratio >= _INJURY_RATIO))
        .withColumn(
            "after_pause",
            F.datediff("day", F.lag("day").over(patient_window)) > _BASELINE_DAYS,
        )
        .withColumn("episode", F.count_if("after_pause").over(patient_window))
        .groupBy("patient", "episode")
    )
    return episodes.agg(
        F.min("day").alias("onset"),
        F.max("day").alias("last_day"),
        F.count("*").alias("n_days"),
        F.min_by("baseline", "day").alias("baseline"),
        F.max(daily_max).alias("peak"),
        F.max(stage).alias("stage"),
    ).drop("episode")


def compute_kidney_failure_risk(
    labs: DataFrame,
    urine: DataFrame,
    sexes: DataFrame,
    people: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the two- and five-year kidney failure risk for patients whose latest positive eGFR is low.

    The inputs are that eGFR, the age on its date, sex and the latest positive ACR in mg/g. Timestamp ties resolve
    to the worst result. Rows where the equation does not apply are kept with null risks.
    Each input is aggregated to one row per patient before the joins.
    """
    egfr = F.col("egfr")
    acr = F.col("lab_value") * F.when(F.col("unit") == "mg/g", 1.0).otherwise(
        _MG_MMOL_TO_MG_G
    )
    latest_egfr_aggs = F.max("entry").alias("egfr_at"), F.max_by(
        egfr, F.struct("entry", -egfr)
    ).alias("egfr")
    latest_acr_aggs = F.max("entry").alias("ratio_at"), F.max_by(
        acr, F.struct("entry", acr)
    ).alias("albumin_ratio")
    positive_egfr = get_valid_egfr(labs, settings).filter(egfr > 0)
    low_egfr_patients = (
        positive_egfr.groupBy("patient")
        .agg(*latest_egfr_aggs)
        .filter(egfr < settings.low_egfr)
    )
    latest_acr = (
        get_albumin_ratios(urine, settings)
        .filter(acr > 0)
        .groupBy("patient")
        .agg(*latest_acr_aggs)
    )
    joined = low_egfr_patients.join(latest_acr, "patient", "left").join(
        build_demographics(sexes, people), "patient", "left"
    )
    with_age = joined.withColumn(
        "age", age_in_years(F.col("born"), F.col("egfr_at").cast("date"))
    ).drop("born")
    risk_inputs = F.col("age"), F.col("sex"), egfr, F.col("albumin_ratio")
    return with_age.withColumns(
        {
            f"risk_{years}_years": kidney_failure_risk(*risk_inputs, years)
            for years in BASELINE_SURVIVAL_BY_HORIZON
        }
    )
