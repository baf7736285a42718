"""Read a FHIR export delivered as a folder of JSON files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glomera.functions.values import from_epoch_seconds
from glomera.sources.extracts import compute_fingerprint
from glomera.sources.workspace import materialize


def read_fhir_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the FHIR documents in a folder into the ``fhir_export`` schema.

    Each line of a ``.ndjson`` or ``.jsonl`` file is one document, as is each whole ``.json`` file (typically a
    Bundle). Files may be gzipped. ``exported_at`` is the file's modification time in UTC. ``line_id`` is a zero-based
    index ordered by that time, the file path and the position in the file, regardless of how Spark splits the files.
    """
    documents_df = materialize(
        _read_documents(spark, folder).withColumn(
            "read_as", F.monotonically_increasing_id()
        )
    )
    split_keys = ["exported_at", "file_path", "file_block_start"]
    split_offset = F.sum("count").over(Window.orderBy(*split_keys)) - F.col("count")
    split_stats_df = documents_df.groupBy(*split_keys).agg(
        F.count("*").alias("count"), F.min("read_as").alias("first")
    )
    joined_df = documents_df.join(
        split_stats_df.select(
            *split_keys, (split_offset - F.col("first")).alias("shift")
        ),
        split_keys,
    )
    return joined_df.select(
        (F.col("read_as") + F.col("shift")).alias("line_id"), "exported_at", "payload"
    )


def fingerprint_files(spark: SparkSession, folder: str) -> str:
    """Return a short hash that changes when a file in the export is added, removed or rewritten."""
    return compute_fingerprint(_read_documents(spark, folder))


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    def read_matching_files(glob_pattern: str, whole_files: bool) -> DataFrame:
        text_df = spark.read.text(
            folder,
            wholetext=whole_files,
            pathGlobFilter=glob_pattern,
            recursiveFileLookup=True,
        )
        exported_at = from_epoch_seconds(
            F.unix_seconds("_metadata.file_modification_time")
        ).alias("exported_at")
        payload = F.col("value").alias("payload")
        return text_df.select(
            exported_at, "_metadata.file_path", "_metadata.file_block_start", payload
        )

    ndjson_df = read_matching_files(
        "*.{ndjson,jsonl,ndjson.gz,jsonl.gz}", whole_files=False
    ).filter(F.trim("payload") != "")
    return ndjson_df.unionByName(
        read_matching_files("*.{json,json.gz}", whole_files=True)
    )
