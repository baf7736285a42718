"""Tests that features computed from lab panels match those computed from individual results."""

import random
from datetime import timedelta

import pytest

from glomera import Settings
from glomera.operators import features, labs
from glomera.operators.timeline import ALL_SKEWED, NONE_SKEWED, Crowded
from glomera.sources.workspace import materialize
from tests.support import assert_same_rows, parse_timestamp, first_plan


@pytest.fixture(scope="module")
def tables(spark):
    """Build synthetic tables with repeated results, a patient with only a target-leaking test, and one without results."""
    rng = random.Random(0)
    leakage_code = Settings().egfr_test

    def sample_timestamp():
        return parse_timestamp("2020-01-01") + timedelta(hours=8 * rng.randrange(20))

    def materialize_rows(rows, schema):
        return materialize(spark.createDataFrame(rows, schema).coalesce(2))

    result_rows = [
        (
            index % 3,
            sample_timestamp(),
            rng.choice([-4, 1, 2, leakage_code]),
            rng.random(),
        )
        for index in range(150)
    ]
    result_rows.append((3, sample_timestamp(), leakage_code, 1.0))
    results_df = materialize_rows(
        result_rows, "patient long, entry timestamp_ntz, nclp int, lab_value double"
    )
    target_rows = [
        (index % 5, sample_timestamp(), float(index), "F") for index in range(40)
    ]
    body_rows = [
        (
            index % 2,
            sample_timestamp().date(),
            rng.choice([None, 20.0, 30.0]),
            70.0,
            170.0,
        )
        for index in range(8)
    ]
    return (
        results_df,
        materialize(labs.lab_panels(results_df)),
        materialize_rows(
            target_rows,
            "patient long, g_entry timestamp_ntz, target double, sex string",
        ),
        materialize_rows(
            body_rows,
            "patient long, measure_date date, bmi double, weight_kg double, height double",
        ),
        materialize_rows(
            [(0, "F"), (1, "M"), (3, "F"), (4, "M")], "patient long, sex string"
        ),
    )


@pytest.mark.parametrize("crowded", [NONE_SKEWED, Crowded((0,)), ALL_SKEWED])
def test_panel_features_match_result_features(tables, configure, crowded):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    results_df, panels_df, targets_df, body_df, sex_df = tables
    pairs = [
        (
            features.get_panel_features_as_of_targets(
                targets_df, panels_df, body_df, crowded=crowded
            ),
            features.get_features_as_of_targets(
                targets_df, results_df, body_df, crowded=NONE_SKEWED
            ),
        ),
        (
            features.get_current_panel_features(
                panels_df, body_df, sex_df, crowded=crowded
            ),
            features.current_features(results_df, body_df, sex_df),
        ),
    ]
    for panel_features_df, result_features_df in pairs:
        assert panel_features_df.dtypes == result_features_df.dtypes
        assert_same_rows(panel_features_df, result_features_df)


def test_non_skewed_panels_are_sorted_without_exploding(tables):
    _, panels_df, targets_df, body_df, sex_df = tables
    as_of_df = features.get_panel_features_as_of_targets(
        targets_df, panels_df, body_df, crowded=NONE_SKEWED
    )
    for df in (
        as_of_df,
        features.get_current_panel_features(
            panels_df, body_df, sex_df, crowded=NONE_SKEWED
        ),
    ):
        plan = first_plan(df)
        assert plan.count("Generate ") == plan.count("Generate inline(array(")
