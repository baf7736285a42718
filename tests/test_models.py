"""Tests for models fitted on synthetic data with a known target function."""

import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from glomera import Settings, Training
from glomera.models.boosting import EgfrModel, validation_curve
from glomera.models.classifier import predict_ckd_probabilities
from glomera.models.deployed import DeployedModel
from glomera.models.encoding import FeatureSpace, num_training_partitions
from glomera.models.selection import select_features
from glomera.models.validation import split_train_validation
from glomera.sources.workspace import materialize
from tests.support import assert_same_rows, parse_timestamp, get_executed_plan

SCHEMA = """patient long, g_entry timestamp_ntz, target double, sex string, bmi double,
    tests array<struct<nclp:int,lab_value:double>>"""
FAST_TRAINING = Training(trees=3)


@pytest.fixture(scope="module")
def rows(spark):
    """Build training rows: the target adds 40 for a high test 1, 20 for sex M (middle of three), 10 for a missing test 2."""
    rng = random.Random(0)
    records = []
    for patient in range(360):
        is_high = patient % 2
        sex = "FMU"[patient // 2 % 3]
        has_test_2 = patient // 6 % 2
        tests = [
            (1, float(is_high)),
            *[(2, rng.choice([-9.0, 0.0, 9.0]))] * has_test_2,
            (3, rng.random()),
        ]
        target = 40.0 * is_high + 20 * (sex == "M") + 10 * (1 - has_test_2)
        records.append(
            (patient, parse_timestamp("2020-01-01"), target, sex, None, tests)
        )
    return materialize(spark.createDataFrame(records, SCHEMA))


@pytest.fixture(scope="module")
def model(rows):
    return EgfrModel.fit(rows, FeatureSpace.of(rows), Training(trees=1))


def test_categories_and_missing_values_are_learned_and_attributed(rows, model):
    for row in model.explain(rows).collect():
        lab_values = dict(row.tests)
        is_male = row.sex == "M"
        expected_phi = {
            "1": 40 * (lab_values[1] - 1 / 2),
            "2": 10 * ((2 not in lab_values) - 1 / 2),
            "Sex": 20 * (is_male - 1 / 3),
        }
        assert row.prediction == pytest.approx(row.target)
        assert row.base_value == pytest.approx(20 + 20 / 3 + 5)
        assert {item.feature: item.phi for item in row.contributions} == pytest.approx(
            expected_phi
        )
        assert row.contributions[1].feature_value == lab_values.get(2)


def test_contributions_are_additive_for_unseen_categories_and_lab_codes(spark, model):
    unseen_rows = [
        (1, None, None, "X", 1e300, [(99, 1.0)]),
        (2, None, None, None, None, []),
    ]
    for row in model.explain(spark.createDataFrame(unseen_rows, SCHEMA)).collect():
        assert row.base_value + sum(
            item.phi for item in row.contributions
        ) == pytest.approx(row.prediction)


def test_model_save_load_round_trip(spark, rows, model, tmp_path):
    model.save(str(tmp_path))
    assert_same_rows(
        EgfrModel.load(spark, str(tmp_path)).explain(rows), model.explain(rows)
    )


def test_model_is_independent_of_input_partitioning(spark):
    training_df = spark.range(30_000).selectExpr(
        "id AS patient",
        "TIMESTAMP_NTZ '2020-01-01 00:00:00' AS g_entry",
        "sin(id) * 9 + cos(id * 7) AS target",
        "'F' AS sex",
        "sin(id) AS bmi",
        "array(named_struct('nclp', 1, 'lab_value', cos(id * 3))) AS tests",
    )
    feature_space = FeatureSpace.of(training_df)
    first_model, second_model = (
        EgfrModel.fit(df, feature_space, FAST_TRAINING)
        for df in (training_df, training_df.repartition(3, "bmi"))
    )
    assert_same_rows(
        *(
            fitted.score(training_df).select("patient", "prediction")
            for fitted in (first_model, second_model)
        )
    )


def test_constant_target_yields_no_feature_contributions(rows):
    constant_df = rows.withColumn("target", F.lit(7.0))
    explained_df = EgfrModel.fit(
        constant_df, FeatureSpace.of(constant_df), FAST_TRAINING
    ).explain(constant_df)
    assert_same_rows(
        explained_df.select("prediction", "base_value", "contributions").distinct(),
        [(7.0, 7.0, [])],
    )


def test_fit_raises_on_empty_input(rows):
    with pytest.raises(ValueError, match="no rows"):
        EgfrModel.fit(rows.filter("false"), FeatureSpace.of(rows))


def test_validation_curve_selects_fewest_trees_without_validation_rows(rows):
    model = EgfrModel.fit(rows, FeatureSpace.of(rows), FAST_TRAINING)
    curve_df = validation_curve(model, rows.withColumn("is_validation", F.lit(False)))
    assert_same_rows(
        curve_df.drop("train_rmse"),
        [(1, None, True), (2, None, False), (3, None, False)],
    )


def test_elimination_drops_uninformative_features_in_descending_name_order(rows):
    settings = Settings(
        training=Training(trees=1, kept_features=2, elimination_steps=3)
    )
    selection = select_features(rows, ["1", "2", "3", "4", "BMI", "Sex"], settings)
    expected = [
        ("1", None, 20.0),
        ("Sex", None, 80 / 9),
        ("BMI", 1, 0.0),
        ("4", 2, 0.0),
        ("3", 3, 0.0),
        ("2", 3, 5.0),
    ]
    assert_same_rows(selection, expected)


def test_validation_split_respects_fraction_and_seed(spark):
    def get_validation_patients(training):
        patients_df = spark.range(4_300_000_000, 4_300_020_000, 2).toDF("patient")
        return {
            row.patient
            for row in split_train_validation(patients_df, training)
            .filter("is_validation")
            .collect()
        }

    assert len(get_validation_patients(Training())) == pytest.approx(2_000, abs=200)
    assert len(
        get_validation_patients(Training()) & get_validation_patients(Training(seed=1))
    ) == pytest.approx(400, abs=100)


def test_validation_labels_do_not_leak_into_classifier(rows):
    patients_df = split_train_validation(rows).withColumn(
        "ckd", F.col("is_validation").cast("int")
    )
    assert_same_rows(
        predict_ckd_probabilities(patients_df).select("probability").distinct(),
        [(0.0,)],
    )


def generate_training_rows(
    spark, target_expr, tests_expr="array()", sex="'F'", count=40_000
):
    """Generate training rows from SQL expressions over ``id`` and ``reading`` (uniform between 0 and 100)."""
    return (
        spark.range(count)
        .selectExpr("id", "id * 7919 % 10007 / 100.07D AS reading")
        .selectExpr(
            "id AS patient",
            "TIMESTAMP_NTZ '2020-01-01 00:00:00' AS g_entry",
            f"double({target_expr}) AS target",
            f"{sex} AS sex",
            "double(NULL) AS bmi",
            f"CAST({tests_expr} AS array<struct<nclp:int,lab_value:double>>) AS tests",
        )
    )


def error_rate(rows) -> float:
    scored_df = EgfrModel.fit(rows, FeatureSpace.of(rows), FAST_TRAINING).score(rows)
    return scored_df.selectExpr("avg(int(abs(prediction - target) > 1))").first()[0]


def test_rare_missing_values_are_distinguished_from_low_values(spark):
    training_df = generate_training_rows(
        spark,
        "if(id % 200 = 0, 20, 90)",
        "if(id % 200 = 0, array(), array(struct(1, reading)))",
    )
    assert error_rate(training_df) == 0


def test_model_learns_threshold_on_sparse_feature(spark):
    tests_expr = "if(id % 50 = 0, array(struct(1, reading)), array())"
    training_df = generate_training_rows(
        spark, "if(id % 50 = 0 AND reading > 75, 20, 90)", tests_expr
    )
    # Errors are allowed only in the bin that contains the threshold.
    assert error_rate(training_df) <= 1 / 50 / 50


def test_model_distinguishes_high_cardinality_sex_categories(spark):
    assert (
        error_rate(
            generate_training_rows(
                spark, "if(id % 2 = 0, 20, 90)", sex="string(id % 80)", count=1_600
            )
        )
        == 0
    )


def test_training_partition_size_is_bounded():
    assert num_training_partitions(1, 100) == 1
    assert num_training_partitions(10**10, 100) == pytest.approx(
        10 * num_training_partitions(10**9, 100), abs=10
    )


def test_deployed_model_scales_to_8000_trees(rows):
    stump = {
        "split_features": ["3"],
        "leaf_values": [0.0, 1.0],
        "leaf_weights": [1.0, 1.0],
    }
    model = DeployedModel(
        [Row(split_borders=[index / 8_000], **stump) for index in range(8_000)]
    )
    for row in model.explain(rows).collect():
        thresholds_exceeded = sum(
            dict(row.tests)[3] > index / 8_000 for index in range(8_000)
        )
        assert (row.prediction, row.base_value) == (thresholds_exceeded, 4_000)
        assert row.contributions[0].phi == pytest.approx(thresholds_exceeded - 4_000)


def test_fitted_model_explain_avoids_higher_order_functions(rows, model):
    assert "lambdafunction" not in get_executed_plan(model.explain(rows))
