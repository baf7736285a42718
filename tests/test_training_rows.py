"""Tests that training rows are built in one pass over the lab results and passed to the trainer as sparse vectors."""

import random
from datetime import timedelta

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from glomera import Settings
from glomera.models.encoding import FeatureSpace
from glomera.operators import features, labs
from glomera.operators.relational import lookup_strategy
from glomera.operators.timeline import (
    ALL_SKEWED,
    NONE_SKEWED,
    Crowded,
    join_latest_values,
)
from glomera.study import Study
from tests.support import assert_same_rows, parse_timestamp

START = parse_timestamp("2020-01-01")
LEAKAGE_TEST_CODE = Settings().egfr_test
LAB_RESULTS_SCHEMA = "patient long, entry timestamp_ntz, nclp int, lab_value double"
TARGETS_SCHEMA = "patient long, g_entry timestamp_ntz, target double, sex string"
BODY_MEASUREMENTS_SCHEMA = (
    "patient long, measure_date date, bmi double, weight_kg double, height double"
)


@pytest.fixture
def table(spark):
    return lambda rows, schema: spark.createDataFrame(rows, schema).coalesce(1)


@pytest.mark.parametrize(
    "crowded",
    [NONE_SKEWED, Crowded((0, 1)), ALL_SKEWED],
    ids=["nobody", "some", "everyone"],
)
def test_bmi_takes_effect_at_first_lab_sample_on_or_after_measurement(
    table, configure, crowded
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    rng = random.Random(0)

    def random_timestamp():
        return START + timedelta(hours=8 * rng.randrange(36))

    # Synthetic samples are sparse, so many BMIs are superseded before the next sample or match only the leakage test code.
    results = [
        (
            i % 20,
            random_timestamp(),
            rng.choice([1, 2, LEAKAGE_TEST_CODE]),
            rng.random(),
        )
        for i in range(120)
    ] * 2
    targets = [
        (i % 22, random_timestamp(), float(i), "F") for i in range(200) if i % 22 != 5
    ]
    bmis = {
        (i % 21, random_timestamp().date()): rng.choice([None, i + 0.5, i + 0.25])
        for i in range(150)
    }

    expected = []
    for target in targets:
        history = sorted(
            (row[1], -row[3], row[2])
            for row in results
            if row[0] == target[0] and row[1] <= target[1]
        )
        bmi, tests = None, {}
        for entry, negated_value, code in history:
            latest_bmi_key = max(
                (key for key in bmis if key[0] == target[0] and key[1] <= entry.date()),
                default=None,
            )
            bmi, tests[code] = bmis.get(latest_bmi_key) or bmi, (
                code,
                -negated_value,
                entry,
            )
        expected.append(
            (
                *target,
                bmi,
                [tests[code] for code in sorted(tests) if code != LEAKAGE_TEST_CODE],
            )
        )

    measurements_df = table(
        [(*key, bmi, 70.0, 170.0) for key, bmi in bmis.items()],
        BODY_MEASUREMENTS_SCHEMA,
    )
    features_df = features.get_features_as_of_targets(
        table(targets, TARGETS_SCHEMA),
        table(results, LAB_RESULTS_SCHEMA),
        measurements_df,
        crowded=crowded,
    )
    assert_same_rows(features_df, expected)


@pytest.mark.parametrize(
    "max_bytes, n_parsed",
    [(1_000, 5), (0, 10)],
    ids=["few patients", "too many to broadcast"],
)
def test_avoids_redundant_lab_result_parsing(
    spark, table, monkeypatch, max_bytes, n_parsed
):
    parse_count = spark.sparkContext.accumulator(0)

    def parse(text):
        parse_count.add(1)
        return float(text)

    monkeypatch.setattr(labs, "lab_number", F.udf(parse, "double"))
    monkeypatch.setattr(lookup_strategy, "__defaults__", (max_bytes,))
    data = [(i % 2, START.date(), "30.12.1899 0:00:00", i, "1.5") for i in range(10)]
    study = Study(spark, "unused")
    study.labs = table(
        data,
        "patient long, entry_date date, entry_time string, nclp int, value_number string",
    )
    study.stored_body = table(
        [(0, START.date(), 24.0, 70.0, 170.0)], BODY_MEASUREMENTS_SCHEMA
    )
    (row,) = study.features_at(table([(0, START, 50.0, "F")], TARGETS_SCHEMA)).collect()
    assert (row.bmi, [test.nclp for test in row.tests]) == (24.0, [0, 2, 4, 6, 8])
    assert parse_count.value == n_parsed


def test_map_in_arrow_input_has_no_struct_columns(table, monkeypatch):
    results_df = table([(1, START, 7, 2.0)], LAB_RESULTS_SCHEMA)
    input_types = []
    map_in_arrow = type(results_df).mapInArrow

    def spy_map_in_arrow(df, *args):
        input_types.extend(type(field.dataType) for field in df.schema)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(results_df), "mapInArrow", spy_map_in_arrow)
    as_of_df = table(
        [(1, START, "x", None)],
        "patient long, entry timestamp_ntz, role string, value int",
    )
    joined_df = join_latest_values(
        as_of_df, results_df, "nclp", "lab_value", NONE_SKEWED
    )
    assert_same_rows(joined_df, [(1, START, "x", None, [(7, 2.0, START)])])
    assert input_types and StructType not in input_types


def test_sparse_training_vectors_omit_missing_features(table):
    feature_space = FeatureSpace(
        ("1", "2", "BMI", "Sex"), ("F", "M"), {"1": [2.0, 5.0], "BMI": [25.0]}
    )
    data = [
        (1, "M", None, [(1, 6.0), (9, 1.0)]),
        (2, "X", None, []),
        (3, "F", 25.0, [(2, 0.0)]),
    ]
    df = table(
        data,
        "patient long, sex string, bmi double, tests array<struct<nclp:int,lab_value:double>>",
    )
    assembled_df = feature_space.assemble(df)
    with feature_space.training_set(df, ["patient"], "patient") as training_df:
        vectors, labels = zip(*training_df.collect())
        assert (
            training_df.schema["features"].metadata
            == assembled_df.schema["features"].metadata
        )
    assert labels == (1.0, 2.0, 3.0)
    assert {type(vector) for vector in vectors} == {SparseVector}
    assert [list(vector.indices) for vector in vectors] == [[0, 3], [], [1, 2, 3]]
    assert list(vectors) == [row.features for row in assembled_df.collect()]
