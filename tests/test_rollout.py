"""Tests that comparing two models does not recompute expensive steps."""

from pyspark.sql import Row

from glomera import Settings, Training
from glomera.models.deployed import DeployedModel
from glomera.plans import training
from tests.support import assert_same_rows, get_executed_plan, first_plan


def test_rollout_check_scans_raw_labs_only_for_panels_and_targets(
    spark, small_source, configure, written
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    result_df = training.model_rollout_check(
        spark, small_source, settings=Settings(training=Training(trees=1))
    )
    assert (
        "".join(map(first_plan, [*written, result_df])).count("labs_all.parquet") == 2
    )


def test_deployed_model_scoring_avoids_higher_order_functions(spark):
    tree = Row(
        split_features=["1", "Sex"],
        split_borders=[-1.0, 0.5],
        leaf_values=[0.0, 1.0, 2.0, 3.0],
    )
    rows = [
        (0, "F", None, []),
        (1, None, 20.0, [(1, 0.0)]),
        (2, "M", None, [(1, None)]),
        (3, "M", None, [(1, 5.0)]),
    ]
    schema = "leaf int, sex string, bmi double, tests array<struct<nclp:int,lab_value:double>>"
    features_df = spark.createDataFrame(rows, schema)
    scored_df = DeployedModel([tree]).score(features_df).select("leaf", "prediction")
    assert_same_rows(scored_df, [(leaf, float(leaf)) for leaf in range(4)])
    assert "lambdafunction" not in get_executed_plan(scored_df)
