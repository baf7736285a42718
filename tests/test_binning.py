"""Tests for vectorized binning of model features."""

from glomera.models.encoding import FeatureSpace
from tests.support import assert_same_rows, get_executed_plan


def test_binning_respects_bin_edges_without_higher_order_functions(spark):
    feature_space = FeatureSpace(
        ("-4", "1", "BMI", "Sex"), ("F", "M", "U"), {"1": [2.0, 5.0], "BMI": [25.0]}
    )
    rows = [
        ("U", 25.0, [(1, 2.0), (9, 1.0)]),
        ("X", None, [(-4, 0.0), (1, None)]),
        ("F", float("nan"), [(1, 1e300)]),
    ]
    input_df = spark.createDataFrame(
        rows, "sex string, bmi double, tests array<struct<nclp:int,lab_value:double>>"
    )
    bins_df = input_df.select(feature_space.bins())
    assert_same_rows(bins_df, [([0, 2, 2, 3],), ([1, 0, 0, 0],), ([0, 3, 2, 1],)])
    assert "lambdafunction" not in get_executed_plan(bins_df)
