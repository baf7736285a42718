"""Tests for pivoting lab panels to wide format, with one column per test code."""

from glomera.operators.labs import pivot_labs
from tests.support import assert_same_rows, first_plan


def test_pivots_thousand_test_codes_without_variant_conversion(spark):
    data = [
        (1, [(-3, 1.5), (0, 0.0), (996, 1e300)]),
        (2, [(7, -2.0), (5_000, 1.0)]),
        (3, []),
    ]
    panels_df = spark.createDataFrame(
        data, "patient long, tests array<struct<nclp:int,lab_value:double>>"
    )
    codes = range(-3, 997)
    wide_df = pivot_labs(panels_df, codes)
    assert wide_df.dtypes == [
        ("patient", "bigint"),
        *((str(code), "double") for code in codes),
    ]
    assert_same_rows(
        wide_df, [(patient, *map(dict(tests).get, codes)) for patient, tests in data]
    )
    assert "variant" not in first_plan(wide_df)
