"""Tests for query plan properties that affect performance at cluster scale."""

import re

import pytest
from pyspark.sql import functions as F

from glomera import Settings
from glomera.operators.labs import collect_result_test_codes
from glomera.operators.relational import (
    join_attributes,
    lookup_strategy,
    repeat_rows,
    salted_join,
)
from glomera.operators.timeline import Crowded, join_latest_values, add_running_totals
from glomera.plans import coverage, kidney, preparation, screening
from glomera.study import Study
from tests.support import assert_same_rows, get_executed_plan, first_plan


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed time series where patient 0 has a third of the rows, and disable AQE partition coalescing."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 2000) AS patient",
        "TIMESTAMP_NTZ '2020-01-01 00:00:00' + CAST(id * 1000 AS INTERVAL SECOND) AS entry",
        "int(id % 5) AS code",
        "double(id) AS reading",
    )


def largest_task_share(df) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    sizes = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(size[1] for size in sizes) / sum(size[1] for size in sizes)


def test_join_with_aggregate_splits_skewed_partition(lopsided, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        }
    )
    totals_df = lopsided.groupBy("patient").agg(F.sum("reading").alias("total"))
    assert "skew=true" in get_executed_plan(
        join_attributes(lopsided, totals_df, ["patient"])
    )
    assert "skew=true" not in get_executed_plan(lopsided.join(totals_df, "patient"))


def test_skewed_patient_history_is_distributed_across_tasks(lopsided):
    skewed_patients = Crowded.find(lopsided, max_rows=1_000)
    assert (
        largest_task_share(
            add_running_totals(
                lopsided, skewed_patients, total=(F.sum, F.col("reading"))
            )
        )
        < 0.1
    )
    as_of_df = lopsided.select("patient", "entry")
    assert (
        largest_task_share(
            join_latest_values(as_of_df, lopsided, "code", "reading", skewed_patients)
        )
        < 0.1
    )


def test_salted_join_distributes_hot_key_across_tasks(lopsided):
    left_df = lopsided.filter("reading < 3000").select("patient", "entry")
    right_df = lopsided.filter("reading < 100").select("patient", "reading")
    joined_df = salted_join(left_df, right_df, ["patient"], pairs_per_lane=100)
    assert_same_rows(joined_df, left_df.join(right_df, "patient"))
    assert largest_task_share(joined_df) < 0.2


def test_repeat_rows_distributes_copies_across_tasks(spark):
    repeated_df = repeat_rows(
        spark.createDataFrame([("a", 1_003), ("b", 1)], "name string, n long"),
        "n",
        chunk_size=10,
    )
    assert_same_rows(
        repeated_df, [("a", copy_no) for copy_no in range(1_003)] + [("b", 0)]
    )
    assert largest_task_share(repeated_df) < 0.3


def test_lookup_is_broadcast_only_within_size_limit(spark):
    lookup_df = spark.createDataFrame([("x" * 500,)] * 4, "word string")
    assert lookup_strategy(lookup_df, max_bytes=10_000) == "broadcast"
    assert lookup_strategy(lookup_df, max_bytes=1_000) == "merge"


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_source, configure, written
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(kidney.diagnosis_gap(spark, small_source)) + "".join(
        map(first_plan, written)
    )
    assert (
        "In(nclp, [17339,20042,20411])" in plan and plan.count("labs_all.parquet") == 1
    )
    assert "load_date" not in plan
    assert "EqualTo(patient,5)" in get_executed_plan(
        coverage.patient_lab_lookup(spark, small_source, patient=5)
    )


def test_cleaning_parses_each_value_once_and_does_not_shuffle(spark, small_source):
    plan = get_executed_plan(preparation.clean_labs(spark, small_source))
    assert len(re.findall(r"RLIKE\(value_number", plan)) == 1
    assert "Exchange" not in plan


def test_patient_shap_uses_single_arrow_udf_without_cross_join(spark, small_source):
    plan = get_executed_plan(screening.patient_shap(spark, small_source))
    assert re.findall(r"\w*(?:Python|Arrow|Cartesian|NestedLoop)\w*", plan) == [
        "ArrowEvalPython"
    ]


def test_training_features_compute_measurements_and_targets_once_under_skew(
    spark, small_source, configure, written
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    result_df = preparation.training_features(
        spark, small_source, Settings(crowded_rows=300)
    )
    plans = "".join(map(first_plan, [*written, result_df]))
    assert "piece" in plans
    measurements_plan = first_plan(Study(spark, small_source).body)
    assert plans.count("bmi_dataset.parquet") == measurements_plan.count(
        "bmi_dataset.parquet"
    )
    assert plans.count("patient_sex.parquet") == 1
    assert first_plan(result_df).count("labs_all.parquet") == 1
    assert (
        max(df.count() for df in written)
        < preparation.clean_labs(spark, small_source).count() / 2
    )


def test_narrow_lab_pivot_uses_single_hash_aggregate(spark, small_source):
    plan = get_executed_plan(coverage.pivot_labs(spark, small_source))
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert not re.search("ObjectHashAggregate|Sort", plan)


def test_finds_rare_test_code_without_parsing_all_rows_of_common_codes(spark):
    parse_count = spark.sparkContext.accumulator(0)

    def is_parseable(row_id):
        parse_count.add(1)
        return row_id != 199_998

    df = spark.range(200_000, numPartitions=20).selectExpr(
        "id", "int(if(id < 199998, id % 3, id)) AS nclp"
    )
    assert collect_result_test_codes(
        df.filter(F.udf(is_parseable, "boolean")("id"))
    ) == [0, 1, 2, 199_999]
    assert parse_count.value < 50_000
