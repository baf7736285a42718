"""Tests that running totals and as-of joins match brute-force results regardless of partitioning or batch size."""

from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from glomera.operators.timeline import (
    ALL_SKEWED,
    NONE_SKEWED,
    Crowded,
    as_of,
    join_latest_values,
    add_running_totals,
)
from tests.support import assert_same_rows

START = datetime(2020, 1, 1)
patients = st.sampled_from([1, 1, 1, 2, 2**40])
times = st.builds(
    lambda day, second: START + timedelta(days=day, seconds=second),
    st.integers(0, 4),
    st.sampled_from([0, 1, 86_399]),
)
numbers = st.integers(-3, 3).map(float)
hypothesis_settings = settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
parametrize_skew = pytest.mark.parametrize(
    "crowded",
    [NONE_SKEWED, Crowded((1,)), ALL_SKEWED],
    ids=["nobody", "one", "everyone"],
)


@parametrize_skew
@hypothesis_settings
@given(rows=st.lists(st.tuples(patients, times, numbers), min_size=20, max_size=50))
def test_running_totals(spark, crowded, rows):
    df = spark.createDataFrame(rows, "patient long, entry timestamp_ntz, value double")
    result_df = add_running_totals(
        df, crowded, total=(F.sum, F.col("value")), lowest=(F.min, F.col("value"))
    )
    histories = [
        [value for patient, time, value in rows if patient == row[0] and time <= row[1]]
        for row in rows
    ]
    assert_same_rows(
        result_df,
        [(*row, sum(history), min(history)) for row, history in zip(rows, histories)],
    )


@parametrize_skew
@hypothesis_settings
@given(
    rows=st.lists(st.tuples(patients, times), min_size=10, max_size=30),
    states=st.dictionaries(
        st.tuples(patients, times), st.none() | numbers, min_size=4, max_size=12
    ),
)
def test_as_of_joins_latest_state_including_nulls(spark, crowded, rows, states):
    changes = [(*key, value) for key, value in states.items()]
    result_df = as_of(
        spark.createDataFrame(rows, "patient long, entry timestamp_ntz"),
        crowded,
        state=spark.createDataFrame(
            changes, "patient long, entry timestamp_ntz, value double"
        ),
        always=spark.createDataFrame([(1, "x"), (9, "y")], "patient long, name string"),
    )
    expected = []
    for patient, time in rows:
        prior_keys = [key for key in states if key[0] == patient and key[1] <= time]
        expected.append(
            (
                patient,
                time,
                (states[max(prior_keys)],) if prior_keys else None,
                ("x",) if patient == 1 else None,
            )
        )
    assert_same_rows(result_df, expected)


@parametrize_skew
@pytest.mark.parametrize("batch_rows", ["3", "10000"])
@hypothesis_settings
@given(
    moments=st.sets(
        st.tuples(patients, times, st.integers(0, 1)), min_size=8, max_size=20
    ),
    observed=st.lists(
        st.tuples(patients, times, st.sampled_from([None, -1, 0, 7]), numbers),
        min_size=25,
        unique=True,
    ),
)
@example(moments={(1, START, 0)}, observed=[])
def test_joins_latest_value_per_code(
    spark, configure, crowded, batch_rows, moments, observed
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows})
    result_df = join_latest_values(
        spark.createDataFrame(
            list(moments), "patient long, entry timestamp_ntz, tag int"
        ),
        spark.createDataFrame(
            observed * 2, "patient long, entry timestamp_ntz, code int, reading double"
        ),
        "code",
        "reading",
        crowded,
    )
    expected = []
    for patient, time, tag in moments:
        latest_values = []
        for code in (None, -1, 0, 7):
            readings = [
                (ts, -value)
                for obs_patient, ts, obs_code, value in observed
                if (obs_patient, obs_code) == (patient, code)
            ]
            history = [
                observation for observation in readings if observation[0] <= time
            ]
            if history:
                latest_values.append((code, -max(history)[1], max(history)[0]))
        expected.append((patient, time, tag, latest_values))
    assert_same_rows(result_df, expected)


def test_skew_detection_lists_patients_or_falls_back_to_all_skewed(spark):
    df = spark.createDataFrame(
        [(patient,) for patient in [1, 1, 1, 2, 2, 3, None, None, None]], "patient long"
    )
    assert Crowded.find(df, max_rows=3) == NONE_SKEWED
    assert Crowded.find(df, max_rows=1) == Crowded((1, 2))
    assert Crowded.find(df, max_rows=1, max_listed=1) == ALL_SKEWED
