"""Scratch storage shared by all executors, so that materialized results survive executor loss."""

import uuid

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every session with executors of its own must set.

    A single-process session without it uses Spark's own working folder, which Spark removes when it stops.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, grouped by application ID so that old data is easy to expire."""
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder: ``output`` if given, otherwise a new path in the shared folder."""
    return output.rstrip("/") if output else new_folder_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared folder and read it back, so that reusing it avoids recomputation."""
    spark = df.sparkSession
    path = new_folder_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
