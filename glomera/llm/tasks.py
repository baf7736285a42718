"""Helpers for processing Arrow batches with low off-heap memory usage on executors."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from glomera.llm.arrays import BATCH_BYTES

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: pa.Schema | str,
    *args
) -> DataFrame:
    """Apply ``func(batches, *args)`` with ``mapInArrow``, then release unused memory because Spark reuses workers."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # With the system allocator, Arrow and NumPy reuse each other's freed memory, and one call releases both.
        default_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        pa.set_memory_pool(system_pool)
        try:
            yield from func(batches, *args)
        finally:
            pa.set_memory_pool(default_pool)
            default_pool.release_unused()
            system_pool.release_unused()

    return df.mapInArrow(
        process_partition,
        schema if isinstance(schema, str) else from_arrow_schema(schema),
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to a few megabytes, since Spark keeps several copies of each."""
    previous_limit = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous_limit)
