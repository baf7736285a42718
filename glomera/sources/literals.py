"""Build small DataFrames from in-memory literals."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from glomera.functions.values import nested_literal


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from rows of JSON-like values. Unlike ``createDataFrame``, this starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    records = [dict(zip(row_type.names, row, strict=True)) for row in rows]
    return spark.tvf.inline(nested_literal(records, ArrayType(row_type).simpleString()))
