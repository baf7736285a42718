"""Read the raw extracts with their declared schemas.

A *source* is either a folder containing ``<name>.parquet`` (a file or a folder of files) for each
extract, or ``catalog:<namespace>`` for tables in a Spark catalog. A bare ``catalog:`` refers to the
current namespace.
"""

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glomera.sources.schemas import EXTRACTS, HEADER_ALIASES, get_schema_ddl

CATALOG_PREFIX = "catalog:"


class MissingInputError(LookupError):
    """Raised when an extract or one of its columns does not exist."""


def get_extract_path(source: str, name: str) -> str:
    """Return the path of an extract in a folder source."""
    return f"{source.rstrip('/')}/{name}.parquet"


def table_name(source: str, name: str) -> str:
    """Return the qualified table name of an extract in a catalog source."""
    namespace = source.removeprefix(CATALOG_PREFIX)
    return f"{namespace}.{name}" if namespace else name


def scan_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an extract with exactly the columns and types of its declared schema."""
    if source.startswith(CATALOG_PREFIX):
        return conform_to_schema(_read_raw_extract(spark, source, name), name)
    return spark.read.schema(get_schema_ddl(name)).parquet(
        get_extract_path(source, name)
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Rename and cast columns to match the declared schema of extract ``name``.

    ``load_date`` defaults to null if no loader has added it, since only incremental jobs read it.
    """
    source_columns = {
        _normalize_header(header): F.col(f"`{header}`") for header in df.columns
    }
    source_columns.setdefault(_normalize_header("load_date"), F.lit(None))
    columns = []
    for column, data_type in EXTRACTS[name].items():
        matches = [
            key
            for key in map(_normalize_header, (column, *HEADER_ALIASES.get(column, ())))
            if key in source_columns
        ]
        if not matches:
            raise MissingInputError(f"{name} lacks the column {column}")
        columns.append(source_columns[matches[0]].try_cast(data_type).alias(column))
    return df.select(*columns)


def check_extracts(spark: SparkSession, source: str, names: Iterable[str]) -> None:
    """Validate that each extract exists and has all its declared columns.

    Reading with an explicit schema would otherwise silently fill missing columns with nulls.
    """
    for name in names:
        df = _read_raw_extract(spark, source, name)
        if source.startswith(CATALOG_PREFIX):
            df = conform_to_schema(df, name)
        missing_columns = sorted(
            set(EXTRACTS[name]) - {header.lower() for header in df.columns}
        )
        if missing_columns:
            raise MissingInputError(
                f"{name} lacks the column {', '.join(missing_columns)}"
            )


def compute_fingerprint(*dfs: DataFrame) -> str:
    """Return a short hash that changes when an input file of the DataFrames is added, removed or rewritten.

    If any DataFrame has no input files, changes cannot be detected, so a random value is returned on every call.
    """
    input_files = [df.inputFiles() for df in dfs]
    if not all(input_files):
        return uuid.uuid4().hex
    files_df = (
        dfs[0]
        .sparkSession.read.format("binaryFile")
        .load(sorted(set().union(*input_files)))
    )
    return (
        files_df.agg(F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))))
        .first()[0]
        .lower()
    )


def get_size_bytes(df: DataFrame) -> int:
    """Return the total input file size of a freshly read DataFrame, in bytes."""
    return int(
        df._jdf.queryExecution()
        .optimizedPlan()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )


def _read_raw_extract(spark: SparkSession, source: str, name: str) -> DataFrame:
    try:
        if source.startswith(CATALOG_PREFIX):
            return spark.read.table(table_name(source, name))
        return spark.read.parquet(get_extract_path(source, name))
    except AnalysisException as error:
        raise MissingInputError(f"{source} has no readable table {name}") from error


def _normalize_header(header: str) -> str:
    return header.replace("_", "").lower()
