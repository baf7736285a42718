"""Point-in-time features for the models.

All model input shares one schema: key columns plus ``sex``, ``bmi`` and ``tests``, a sparse array of
the tests observed so far. The number of columns is independent of how many tests the lab offers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glomera.functions.model_input import BMI, SEX, is_male
from glomera.operators.body import get_latest_daily_measures
from glomera.operators.relational import (
    join_attributes,
    evaluate_once,
    lookup_strategy,
    drop_null_rows,
)
from glomera.operators.timeline import (
    ALL_SKEWED,
    NONE_SKEWED,
    Crowded,
    as_of,
    join_latest_values,
)
from glomera.settings import DEFAULTS, Settings
from glomera.sources.literals import create_literal_table

TRAINING_KEYS = ("patient", "g_entry", "target")


def extract_target_events(egfr: DataFrame) -> DataFrame:
    """Return distinct ``patient, g_entry, target`` rows for eGFR results with a valid timestamp and value."""
    return (
        drop_null_rows(egfr, ["entry", "egfr"])
        .select("patient", "entry", "egfr")
        .toDF(*TRAINING_KEYS)
        .distinct()
    )


def join_targets_with_sex(targets: DataFrame, sexes: DataFrame) -> DataFrame:
    """Join ``sex`` to the targets. Only targets of patients with a recorded sex become training rows."""
    return join_attributes(targets, sexes, ["patient"])


def filter_to_target_patients(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Drop rows of patients absent from the materialized targets, as they contribute no features.

    This avoids parsing and sorting those rows. It is only worthwhile as a broadcast join, so the input is
    returned unfiltered if there are too many patients to broadcast.
    """
    patients = targets.select("patient").distinct()
    if lookup_strategy(patients) != "broadcast":
        return rows
    return rows.join(F.broadcast(patients), "patient", "left_semi")


def get_features_as_of_targets(
    targets: DataFrame,
    results: DataFrame,
    body: DataFrame,
    settings: Settings = DEFAULTS,
    crowded: Crowded = ALL_SKEWED,
) -> DataFrame:
    """Return each feature's latest value at or before each target from :func:`join_targets_with_sex`.

    Each element of ``tests`` includes its ``observed_at`` timestamp. A BMI applies from the first sample for
    which it is in effect, and goes through the same as-of join as the tests, under a null test code. That join
    also finds the sample, avoiding a second pass over the results. If any patient is skewed, the targets
    should be materialized.
    """
    # Null out the values of tests that leak the target; their rows only mark that a sample was taken.
    tests = results.withColumn(
        "lab_value",
        F.when(~F.col("nclp").isin(*settings.leaking_tests), F.col("lab_value")),
    )
    bmi = get_latest_daily_measures(body).withColumnRenamed("bmi", "lab_value")
    return _as_of_join_features(targets, tests, crowded, bmi)


def get_panel_features_as_of_targets(
    targets: DataFrame,
    panels: DataFrame,
    body: DataFrame,
    settings: Settings = DEFAULTS,
    crowded: Crowded = ALL_SKEWED,
) -> DataFrame:
    """Compute :func:`get_features_as_of_targets` from materialized panels.

    This sorts one row per sample instead of one per result.
    """
    array_columns = {"nclp": F.array(F.lit(None)), "lab_value": F.array("lab_value")}
    bmi = crowded.read_twice(_bmi_observations(panels, body)).withColumns(array_columns)
    return _as_of_join_features(
        crowded.read_twice(targets),
        _with_feature_arrays(panels, settings).unionByName(bmi),
        crowded,
    )


def get_latest_targets(targets: DataFrame) -> DataFrame:
    """Return each patient's latest target, breaking timestamp ties by the lowest value."""
    recency = F.struct("g_entry", -F.col("target"))
    latest = targets.groupBy("patient").agg(
        F.max_by(F.struct(*targets.columns), recency).alias("latest")
    )
    return latest.select("latest.*")


def drop_observed_at(rows: DataFrame) -> DataFrame:
    """Drop ``observed_at`` from the elements of ``tests``."""
    return rows.withColumn("tests", F.arrays_zip("tests.nclp", "tests.lab_value"))


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest result per patient and test, breaking timestamp ties by the lowest value."""
    keys = ("patient", "nclp")
    recency = F.struct("entry", (-F.col("lab_value")).alias("negated"))
    # This is a sort-based aggregation, which is much faster if the first key alone distinguishes the groups.
    latest = results.groupBy(F.xxhash64(*keys), *keys).agg(F.max(recency).alias("last"))
    return latest.select(
        "patient", "last.entry", "nclp", (-F.col("last.negated")).alias("lab_value")
    )


def get_last_daily_samples(results: DataFrame) -> DataFrame:
    """Return ``patient, entry`` for the last sample per patient and day.

    These always include the patient's latest sample with a BMI in effect, if there is one.
    """
    return (
        results.groupBy("patient", _entry_day())
        .agg(F.max("entry").alias("entry"))
        .drop("day")
    )


def current_features(
    results: DataFrame, body: DataFrame, sexes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the current model input for every patient with a result and a recorded sex.

    ``last_entry`` is the time of the patient's latest sample, and ``bmi_observed_at`` that of the latest sample
    with a BMI in effect. A row with a null test code only marks that a sample was taken.
    """
    test = F.struct("nclp", "lab_value", F.col("entry").alias("observed_at"))
    latest = get_latest_results(
        drop_null_rows(results, ["nclp"]).filter(
            ~F.col("nclp").isin(*settings.leaking_tests)
        )
    )
    # Each patient has at most one row per test code here, so partial aggregation before the shuffle is unnecessary.
    tests = (
        latest.repartition("patient")
        .groupBy("patient")
        .agg(F.sort_array(F.collect_list(test)).alias("tests"))
    )
    non_lab_features = _get_current_non_lab_features(results, body, sexes)
    tests_or_empty = F.coalesce("tests", F.array()).alias("tests")
    return non_lab_features.join(tests, "patient", "left").select(
        "patient", tests_or_empty, *non_lab_features.columns[1:]
    )


def get_current_panel_features(
    panels: DataFrame,
    body: DataFrame,
    sexes: DataFrame,
    settings: Settings = DEFAULTS,
    crowded: Crowded = ALL_SKEWED,
) -> DataFrame:
    """Compute :func:`current_features` from materialized panels, exploding only those of skewed patients."""

    def keep_latest_results(skewed_panels: DataFrame) -> DataFrame:
        latest = get_latest_results(
            skewed_panels.select("patient", "entry", F.inline("tests"))
        )
        return latest.select(
            "patient", "entry", F.array(F.struct("nclp", "lab_value")).alias("tests")
        )

    tests = _with_feature_arrays(
        crowded.reduce(panels.select("patient", "entry", "tests"), keep_latest_results),
        settings,
    )
    non_lab_features = _get_current_non_lab_features(panels, body, sexes)
    current = join_latest_values(
        non_lab_features.withColumn("entry", F.col("last_entry")),
        tests,
        "nclp",
        "lab_value",
        NONE_SKEWED,
    )
    return current.select(
        "patient", F.col("known").alias("tests"), *non_lab_features.columns[1:]
    )


def unpivot_features(features: DataFrame) -> DataFrame:
    """Unpivot :func:`current_features` to long format: ``patient, feature, feature_value, observed_at``."""

    def feature_struct(name: Column, value: Column, observed_at: Column) -> Column:
        return F.struct(
            name.alias("feature"),
            value.alias("feature_value"),
            observed_at.alias("observed_at"),
        )

    tests = F.transform(
        "tests",
        lambda test: feature_struct(
            test.nclp.cast("string"), test.lab_value, test.observed_at
        ),
    )
    non_lab_features = F.array(
        feature_struct(F.lit(BMI), F.col("bmi"), F.col("bmi_observed_at")),
        feature_struct(F.lit(SEX), is_male(), F.lit(None)),
    )
    return drop_null_rows(
        features.select("patient", F.inline(F.concat(tests, non_lab_features))),
        ["feature_value"],
    )


def feature_names(codes: list[int], settings: Settings = DEFAULTS) -> list[str]:
    """Return the model's feature names in lexicographic order, given the observed test codes."""
    return sorted(
        [str(code) for code in codes if code not in settings.leaking_tests] + [BMI, SEX]
    )


def build_feature_index(results: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return :func:`feature_names` as a table of ``feature`` and zero-based ``feature_no``.

    Its size is bounded by the number of test codes.
    """
    codes = (
        results.filter(~F.col("nclp").isin(*settings.leaking_tests))
        .select("nclp")
        .distinct()
    )
    non_lab_names = create_literal_table(
        results.sparkSession, [(BMI,), (SEX,)], "feature string"
    )
    names = non_lab_names.union(codes.select(F.col("nclp").cast("string")))
    return names.withColumn(
        "feature_no", F.row_number().over(Window.orderBy("feature")) - 1
    )


def with_feature_labels(rows: DataFrame, test_names: DataFrame) -> DataFrame:
    """Add ``label`` as ``<feature>-<name>``, using the test's minimum name, or just ``feature`` if it has none."""
    names = test_names.groupBy(F.col("nclp").cast("string").alias("feature")).agg(
        F.min("nclp_name").alias("name")
    )
    joined = join_attributes(rows, names, ["feature"], "left")
    return joined.withColumn("label", F.concat_ws("-", "feature", "name")).drop("name")


def _as_of_join_features(
    targets: DataFrame,
    observations: DataFrame,
    crowded: Crowded,
    bmi: DataFrame | None = None,
) -> DataFrame:
    target_events = targets.withColumnRenamed("g_entry", "entry")
    first_feature = F.get("known", 0)
    return join_latest_values(
        target_events, observations, "nclp", "lab_value", crowded, bmi
    ).select(
        "patient",
        F.col("entry").alias("g_entry"),
        "target",
        "sex",
        F.when(first_feature.nclp.isNull(), first_feature.lab_value).alias("bmi"),
        F.slice(
            "known",
            F.when(first_feature.nclp.isNull(), 2).otherwise(1),
            F.size("known"),
        ).alias("tests"),
    )


def _bmi_observations(samples: DataFrame, body: DataFrame) -> DataFrame:
    """Return the BMI in effect at each patient's first sample of each day, as ``lab_value``."""
    first_daily_samples = samples.groupBy("patient", _entry_day()).agg(
        F.min("entry").alias("entry")
    )
    return drop_null_rows(
        _with_bmi(first_daily_samples.drop("day"), body), ["bmi"]
    ).withColumnRenamed("bmi", "lab_value")


def _get_current_non_lab_features(
    results: DataFrame, body: DataFrame, sexes: DataFrame
) -> DataFrame:
    """Return each patient's current features other than the lab tests."""
    bmi_entry = F.when(F.col("bmi").isNotNull(), F.col("entry"))
    return (
        _with_bmi(get_last_daily_samples(results), body)
        .groupBy("patient")
        .agg(
            F.max("entry").alias("last_entry"),
            F.max_by("bmi", bmi_entry).alias("bmi"),
            F.max(bmi_entry).alias("bmi_observed_at"),
        )
        .join(sexes, "patient")
    )


def _with_feature_arrays(panels: DataFrame, settings: Settings) -> DataFrame:
    """Return each panel with ``nclp`` and ``lab_value`` arrays, excluding tests that leak the target."""
    non_leaking_tests = F.filter(
        "tests", lambda test: ~test.nclp.isin(*settings.leaking_tests)
    )
    return evaluate_once(panels, usable=non_leaking_tests).select(
        "patient", "entry", "usable.nclp", "usable.lab_value"
    )


def _entry_day() -> Column:
    return F.col("entry").cast("date").alias("day")


def _with_bmi(rows: DataFrame, body: DataFrame) -> DataFrame:
    """Add the ``bmi`` in effect at each row.

    Rows per patient must be bounded by the number of days and tests, so that no skew handling is needed.
    """
    joined = as_of(
        rows,
        NONE_SKEWED,
        measure=get_latest_daily_measures(body).select("patient", "entry", "bmi"),
    )
    return joined.select(*rows.columns, "measure.bmi")
