"""Per-test statistics for evaluating model inputs: frequency, distribution, staleness and target leakage."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glomera.functions.values import finite_or_null
from glomera.operators.relational import join_attributes
from glomera.settings import DEFAULTS, Settings
from glomera.sources.literals import create_literal_table
from glomera.sources.workspace import materialize

# HyperLogLog sketches of 2**13 registers take 8 KB at most and have a standard error of 1.2 percent.
_HLL_LG_CONFIG_K = 13
# Quantile sketches have a rank error of at most 0.1 percent of a group's rows.
_QUANTILE_ACCURACY = 1_000


def compute_retest_intervals(results: DataFrame) -> DataFrame:
    """Compute the number of retested patients and the days between retests for each test.

    Each window partition has one row per day, and the exact median keeps one counter per distinct interval,
    so both are bounded by the number of calendar days.
    """
    patient_test_window = Window.partitionBy("patient", "nclp").orderBy("day")
    test_days = results.select(
        "patient", "nclp", F.col("entry").cast("date").alias("day")
    ).distinct()
    intervals = test_days.withColumns(
        {
            "day_no": F.row_number().over(patient_test_window),
            "gap": F.datediff("day", F.lag("day").over(patient_test_window)),
        }
    )
    return intervals.groupBy("nclp").agg(
        F.count_if(F.col("day_no") == 1).alias("n_patients"),
        F.count_if(F.col("day_no") == 2).alias("n_retested"),
        F.count("gap").alias("n_gaps"),
        F.avg("gap").alias("mean_days"),
        F.median("gap").alias("median_days"),
    )


def estimate_patient_counts(results: DataFrame) -> DataFrame:
    """Count rows and approximate distinct patients per test and year, with subtotals and a grand total.

    Total rows have null grouping keys. Each input row is added to one sketch; the totals merge those few sketches.
    """
    sketches = results.groupBy("nclp", F.year("entry").alias("lab_year")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg("patient", _HLL_LG_CONFIG_K).alias("patients"),
    )
    merged = F.hll_union_agg("patients")
    # An unmerged sketch's estimate depends on input order; a union with itself makes it deterministic.
    estimate = F.hll_sketch_estimate(F.hll_union(merged, merged))
    totals = sketches.cube("nclp", "lab_year").agg(
        F.sum("n_rows").alias("n_rows"), estimate.alias("approx_patients")
    )
    # A cube over empty input has no grand total row, so supply a default.
    default_total = create_literal_table(
        results.sparkSession, [(None, None, 0, 0)], totals.schema.toNullable().toDDL()
    )
    max_exprs = (F.max(name).alias(name) for name in ("n_rows", "approx_patients"))
    return totals.union(default_total).groupBy("nclp", "lab_year").agg(*max_exprs)


def estimate_lab_quantiles(results: DataFrame) -> DataFrame:
    """Compute the exact minimum and maximum and the approximate quartiles of the values per test and year."""
    summary = results.groupBy("nclp", F.year("entry").alias("lab_year")).agg(
        F.count("*").alias("n_rows"),
        F.min("lab_value").alias("min_value"),
        F.percentile_approx("lab_value", [0.25, 0.5, 0.75], _QUANTILE_ACCURACY).alias(
            "quartiles"
        ),
        F.max("lab_value").alias("max_value"),
    )
    quartiles = (
        F.col("quartiles")[index].alias(name)
        for index, name in enumerate(("q25", "q50", "q75"))
    )
    return summary.select(
        "nclp", "lab_year", "n_rows", "min_value", *quartiles, "max_value"
    )


def feature_staleness(timestamped_features: DataFrame) -> DataFrame:
    """Compute, per test, how many training rows have a value for it and the age of those values in days."""
    # Append a null test to every row to get the total row count in the same pass.
    exploded = timestamped_features.select(
        "g_entry", F.inline(F.array_append("tests", None))
    )
    age_days = F.datediff(
        F.col("g_entry").cast("date"), F.col("observed_at").cast("date")
    )
    per_test = exploded.groupBy("nclp").agg(
        F.count("*").alias("n_known"),
        F.avg(age_days).alias("mean_age_days"),
        F.max(age_days).alias("max_age_days"),
        F.count_if(F.col("observed_at") == F.col("g_entry")).alias("n_same_sample"),
    )
    per_test = materialize(per_test)
    n_rows = per_test.agg(F.max("n_known")).scalar()
    return (
        per_test.filter(F.col("nclp").isNotNull())
        .withColumn("known_share", F.col("n_known") / n_rows)
        .select(
            "nclp",
            "n_known",
            "known_share",
            "mean_age_days",
            "max_age_days",
            "n_same_sample",
        )
    )


def check_target_leakage(
    results: DataFrame, series: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each test's Pearson correlation with the eGFR of the same sample; null if either is constant."""
    join_keys = ["patient", "entry"]
    pairs = (
        join_attributes(results, series, join_keys)
        .groupBy(*join_keys, "nclp", "egfr")
        .agg(F.min("lab_value").alias("lab_value"))
    )
    both_vary = (F.min("lab_value") < F.max("lab_value")) & (
        F.min("egfr") < F.max("egfr")
    )
    pearson = F.try_divide(
        F.covar_pop("lab_value", "egfr"),
        F.stddev_pop("lab_value") * F.stddev_pop("egfr"),
    )
    per_test = pairs.groupBy("nclp").agg(
        F.count("*").alias("n_pairs"),
        F.when(both_vary, finite_or_null(pearson)).alias("correlation"),
    )
    return per_test.withColumn(
        "is_excluded", F.col("nclp").isin(*settings.leaking_tests)
    )
