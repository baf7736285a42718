"""Hold out patients, and follow a model's error tree by tree."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glomera.settings import Training

_HASH_BUCKETS = 1_000_000


def split_train_validation(
    rows: DataFrame, training: Training = Training(), by: tuple[str, ...] = ("patient",)
) -> DataFrame:
    """Add ``is_validation`` from a seeded hash of ``by``, so that no layout or rerun changes a row's side.

    Splitting by patient keeps a person's similar rows from ending up on both sides.
    """
    bucket = F.pmod(F.xxhash64(F.lit(training.seed), *by), F.lit(_HASH_BUCKETS))
    return rows.withColumn(
        "is_validation", bucket < training.validation_share * _HASH_BUCKETS
    )


def root_mean_squared_error(scored: DataFrame) -> float | None:
    """The error of ``prediction`` against ``target``, all rows weighing the same; None without rows."""
    return scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("target")) ** 2))
    ).first()[0]


def errors_by_tree_count(rows: DataFrame, group: str) -> DataFrame:
    """Per integer ``group`` and ``n_trees``, the errors against ``target`` of the first ``tree_outputs`` summed.

    Built-in functions have no running sum within an array, and a window would sort one row per tree. So
    each Arrow batch is reduced to one row per group and tree count before anything is shuffled.
    """

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            groups = batch[group].to_numpy()
            targets = batch["target"].to_numpy()
            outputs = batch["tree_outputs"].flatten().to_numpy().reshape(len(batch), -1)
            errors = outputs.cumsum(axis=1) - targets[:, None]
            counts = np.arange(1, errors.shape[1] + 1, dtype=np.int32)
            for value in np.unique(groups):
                own = errors[groups == value]
                sums = {
                    "squared": np.square(own).sum(axis=0),
                    "absolute": np.abs(own).sum(axis=0),
                }
                keys = {group: np.full(len(counts), value), "n_trees": counts}
                yield pa.record_batch(
                    {**keys, "n_rows": np.full(len(counts), len(own)), **sums}
                )

    schema = f"{group} int, n_trees int, n_rows bigint, squared double, absolute double"
    partial = rows.select(group, "target", "tree_outputs").mapInArrow(
        partial_sums, schema
    )
    n_rows = F.sum("n_rows")
    return partial.groupBy(group, "n_trees").agg(
        n_rows.alias("n_rows"),
        F.sqrt(F.sum("squared") / n_rows).alias("rmse"),
        (F.sum("absolute") / n_rows).alias("mae"),
    )
