"""Tests that table writes are atomic and never lose existing data."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from glomera.sources.catalog import TableExistsError, save_table
from glomera.sources.combining import MergeRule
from glomera.sources.store import (
    MergedTable,
    StoredTable,
    UpsertTable,
    open_output_table,
    publish_table,
)
from glomera.sources.workspace import materialize
from tests.support import assert_same_rows

SCHEMA = "key int, value int"


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, SCHEMA)


def lowest(pairs):
    return pairs.groupBy("key").agg(F.min("value").alias("value"))


def test_overwrite_requires_replace_and_readers_keep_their_snapshot(
    spark, rows, tmp_path
):
    original_df = open_output_table(spark, str(tmp_path), "pairs").write(rows((1, 1)))
    with pytest.raises(TableExistsError):
        open_output_table(spark, str(tmp_path), "pairs")
    open_output_table(spark, str(tmp_path), "pairs", replace=True).write(rows((3, 3)))
    assert_same_rows(StoredTable(spark, str(tmp_path / "pairs")).read(), [(3, 3)])
    assert_same_rows(original_df, [(1, 1)])


def test_interrupted_write_is_not_committed(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path))

    def write_then_interrupt(version):
        rows((9, 9)).write.parquet(version.path)
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        table.history.add("stopped", write_then_interrupt)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert_same_rows(table.write(rows((1, 1))), [(1, 1)])


def test_ensure_rebuilds_only_when_label_changes(spark, rows, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.ensure("a", lambda: rows((1, 1)))
    assert_same_rows(table.ensure("a", pytest.fail), [(1, 1)])
    assert_same_rows(table.ensure("b", rows), [])


def test_merge_handles_repeated_loads_and_compaction(spark, rows, tmp_path):
    table = MergedTable(spark, str(tmp_path), lowest, SCHEMA, max_parts=2, n_buckets=1)
    assert_same_rows(table.read(), [])
    for load_id, pairs in [
        ("a", [(1, 5), (None, 5)]),
        ("b", [(1, 3)]),
        ("b", [(1, 3)]),
        ("c", [(1, 4), (None, 2)]),
    ]:
        table.merge(load_id, rows(*pairs))
    reopened = MergedTable(spark, str(tmp_path), lowest)
    assert_same_rows(reopened.read(), [(1, 3), (None, 2)])
    assert reopened.loads() == ["a", "b", "b", "c"]
    assert reopened.parts().count() == 4


def test_upsert_keeps_latest_value_per_key(spark, rows, tmp_path):
    for load_id, pairs in enumerate(
        [[(1, 1), (2, 1), (None, 1)], [(1, 9)], [(None, None)], [(1, 4), (3, 4)]]
    ):
        UpsertTable(spark, str(tmp_path), ["key"], SCHEMA, max_parts=2).upsert(
            f"load{load_id}", rows(*pairs)
        )
    assert_same_rows(
        UpsertTable(spark, str(tmp_path), ["key"], SCHEMA).read(),
        [(1, 4), (2, 1), (3, 4), (None, None)],
    )


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(rows((1, 1))).inputFiles()
    )


def test_catalog_table_is_never_overwritten(spark, rows):
    save_table(rows((1, 1)), "saved_pairs", partition_by=["value"])
    with pytest.raises(AnalysisException):
        save_table(rows((2, 2)), "saved_pairs")
    with pytest.raises(ValueError):
        save_table(rows((2, 2)), "saved_pairs", mode="overwrite")
    save_table(rows((3, 3)), "saved_pairs", mode="append", partition_by=["value"])
    assert_same_rows(spark.table("saved_pairs"), [(1, 1), (3, 3)])


def test_published_name_tracks_latest_version_and_reassignment_requires_replace(
    spark, rows, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    for value in (1, 2):
        table.write(rows((1, value)))
        publish_table(table, "published_pairs")
        assert_same_rows(spark.table("published_pairs"), [(1, value)])
    with pytest.raises(TableExistsError):
        open_output_table(
            spark, str(tmp_path / "other"), "published_pairs", publish_in="default"
        )
    open_output_table(
        spark, str(tmp_path / "other"), "published_pairs", True, "default"
    ).write(rows((5, 5)).drop("key"))
    assert_same_rows(spark.table("published_pairs"), [(5,)])
    assert_same_rows(table.read(), [(1, 2)])


def test_managed_table_is_not_replaced_or_shadowed(spark, rows, tmp_path):
    save_table(rows((1, 1)), "managed_pairs")
    with pytest.raises(TableExistsError, match="managed"):
        open_output_table(
            spark, str(tmp_path), "managed_pairs", replace=True, publish_in="default"
        )
    open_output_table(spark, str(tmp_path), "managed_pairs").write(rows((2, 2)))
    assert_same_rows(spark.table("managed_pairs"), [(1, 1)])


def test_readers_see_all_loads_during_incremental_bucket_compaction(
    spark, rows, tmp_path
):
    table = MergedTable(
        spark,
        str(tmp_path),
        MergeRule("least", ["key"], ["value"]),
        SCHEMA,
        max_parts=2,
        n_buckets=4,
    )
    table.publish_as("merged_pairs")
    expected = {}
    for load_id in range(6):
        assert_same_rows(spark.table("merged_pairs"), expected.items())
        pairs = {key: (key * load_id + 3) % 7 for key in range(load_id, load_id + 20)}
        table.merge(f"load{load_id}", rows(*pairs.items()))
        expected |= {
            key: min(value, expected.get(key, value)) for key, value in pairs.items()
        }
    assert_same_rows(StoredTable(spark, str(tmp_path)).read(), expected.items())
    assert {
        len(list(snapshot.glob("bucket=*")))
        for snapshot in tmp_path.glob("*.snapshot.*")
    } == {2}


def test_read_and_publish_reject_loads_without_stored_merge_rule(spark, rows, tmp_path):
    MergedTable(spark, str(tmp_path), lowest).merge("a", rows((1, 1)))
    with pytest.raises(ValueError, match="loads"):
        StoredTable(spark, str(tmp_path)).read()
    with pytest.raises(ValueError, match="loads"):
        publish_table(StoredTable(spark, str(tmp_path)), "private_pairs")
