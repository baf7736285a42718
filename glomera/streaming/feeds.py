"""Read append-only extracts as streams or incremental loads, and run streaming queries."""

import math
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from glomera.sources import extracts, files
from glomera.sources.store import MergedTable, Version, VersionedFolder, digest
from glomera.sources.workspace import resolve_output_folder

MAX_BATCH_BYTES = 64 * 2**30
# By default Spark ignores files over a week older than the newest it has seen, which can skip moved or restored files.
_MAX_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Destination:
    """A job's output table folder, state folder and optional catalog name."""

    folder: str
    state: str
    name: str | None = None
    replace: bool = False

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        output: str | None,
        table: str,
        publish_in: str | None = None,
        replace: bool = False,
    ) -> "Destination":
        """Build the destination for ``table`` under a job's output folder and the catalog namespace ``publish_in``."""
        folder = resolve_output_folder(spark, output)
        return cls(
            f"{folder}/{table}",
            f"{folder}/state/{table}",
            publish_in and f"{publish_in}.{table}",
            replace,
        )

    def published(self, table: MergedTable) -> MergedTable:
        """Publish the table to the catalog if a name is configured, and return it."""
        if self.name:
            table.publish_as(self.name, self.replace)
        return table


def stream_extract(
    spark: SparkSession, source: str, name: str, state_folder: str, n_batches: int
) -> DataFrame:
    """Read an extract as a stream that processes its backlog in about ``n_batches`` micro-batches of bounded size.

    A catalog table or folder is streamed in place, so files that arrive later are picked up by the next run
    regardless of their modification time. Spark cannot split a single file across micro-batches, so a
    single-file extract is first partitioned by ``load_date`` under ``state_folder``.
    """
    extracts.check_extracts(spark, source, [name])
    extract = extracts.scan_table(spark, source, name)

    def build_reader(backlog: DataFrame) -> DataStreamReader:
        # Micro-batches contain whole files and so fall short of the limit; subtracting half a batch compensates.
        batch_bytes = min(
            math.ceil(extracts.get_size_bytes(backlog) / (n_batches - 0.5)) + 1,
            MAX_BATCH_BYTES,
        )
        return spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
        )

    if source.startswith(extracts.CATALOG_PREFIX):
        return extracts.conform_to_schema(
            build_reader(extract).table(extracts.table_name(source, name)), name
        )
    folder = extracts.get_extract_path(source, name)
    if not files.is_folder(spark, folder):
        folder = _partition_by_arrival(extract, f"{state_folder}/{name}", n_batches)
    backlog = spark.read.schema(extract.schema).parquet(folder)
    return (
        build_reader(backlog)
        .schema(extract.schema)
        .parquet(folder)
        .select(*extract.columns)
    )


def run_available_now(
    stream: DataFrame,
    state_folder: str,
    process_batch: Callable[[str, DataFrame], object],
) -> None:
    """Call ``process_batch`` with the load ID and rows of each available micro-batch, blocking until all are done.

    Spark checkpoints under ``state_folder`` and replays an interrupted batch on the next run, so ``process_batch``
    must be idempotent. The query runs in update mode, so a streaming aggregation emits only the changed groups.
    """
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_folder}/progress")
        .trigger(availableNow=True)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(f"batch-{batch_id}", batch_df)
        )
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def iter_pending_loads(
    df: DataFrame,
    arrival_column: str,
    source_id: str,
    completed_loads: Collection[str],
    count: int,
) -> Iterator[tuple[str, DataFrame]]:
    """Yield rows not covered by ``completed_loads`` as up to ``count`` (load ID, DataFrame) pairs, by arrival date.

    A load ID hashes ``source_id``, the load's last date, and a checksum of the rows up to that date and their
    source files. It stays valid when rows are appended on later dates, and is invalidated if a row is backfilled
    on an earlier date or a file is replaced.
    """
    arrival_date = F.col(arrival_column).cast("date")
    daily_checksums = (
        df.groupBy(arrival_date.alias("day"))
        .agg(F.sum(_source_file_hash(df)).alias("mark"))
        .orderBy("day")
        .collect()
    )
    load_ids = [
        digest(source_id, row.day, checksum)
        for row, checksum in zip(
            daily_checksums, accumulate(row.mark for row in daily_checksums)
        )
    ]
    n_loaded_days = max(
        (
            index + 1
            for index, load_id in enumerate(load_ids)
            if load_id in completed_loads
        ),
        default=0,
    )
    boundaries = sorted(
        {
            n_loaded_days + (len(daily_checksums) - n_loaded_days) * i // count
            for i in range(count + 1)
        }
    )
    for start, stop in pairwise(boundaries):
        lower_bound = daily_checksums[start - 1].day if start else None
        upper_bound = daily_checksums[stop - 1].day
        in_range = (
            (arrival_date > lower_bound) & (arrival_date <= upper_bound)
            if lower_bound
            else arrival_date.isNull() | (arrival_date <= upper_bound)
        )
        yield load_ids[stop - 1], df.filter(in_range)


def _source_file_hash(df: DataFrame) -> Column:
    """Return a positive hash of each row's source file metadata, or 1 if the metadata is unavailable."""
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return F.lit(1)
    return (
        F.pmod(
            F.xxhash64(
                metadata.file_name, metadata.file_size, metadata.file_modification_time
            ),
            F.lit(2**24),
        )
        + 1
    )


def _partition_by_arrival(extract: DataFrame, folder: str, count: int) -> str:
    """Copy a single-file extract once, partitioned into ``count`` equal ``load_date`` ranges, and return its path."""
    history = VersionedFolder(extract.sparkSession, folder)
    fingerprint = extracts.compute_fingerprint(extract)
    latest = history.latest()
    if latest and latest.label != fingerprint:
        raise ValueError(
            "the file changed after it was streamed; deliver a growing extract as a folder of files"
        )

    def write_version(version: Version) -> None:
        day = F.unix_date("load_date")
        first_day, n_days = extract.agg(F.min(day), F.max(day) - F.min(day) + 1).first()
        period = F.zeroifnull(F.floor((day - first_day) * count / n_days))
        extract.withColumn("delivery", period).write.partitionBy("delivery").parquet(
            version.path
        )

    return history.ensure(fingerprint, write_version).path
