"""Publish results to the Spark catalog for SQL users. This module never deletes files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_SAVE_MODES = ("error", "append", "ignore")
# Table property that records the source folder of a published table or view.
_FOLDER_PROPERTY = "glomera.folder"
# Prefix of the session config keys that track temp views created by this module.
_VIEW_CONF_KEY = "spark.glomera.view"


class TableExistsError(FileExistsError):
    """Raised when a write would replace an existing table and replacement is not allowed."""


def save_table(
    df: DataFrame, name: str, mode: str = "error", partition_by: Sequence[str] = ()
) -> None:
    """Write a managed table. Fails by default if the table exists; overwrite mode is not supported."""
    if mode not in _SAVE_MODES:
        raise ValueError(
            f"mode must be one of {_SAVE_MODES}; to replace a table, store it and use publish_table"
        )
    df.write.saveAsTable(
        name, format="parquet", mode=mode, partitionBy=list(partition_by) or None
    )


def create_namespace(spark: SparkSession, namespace: str, folder: str) -> None:
    """Create a namespace located at ``folder`` if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {_quote_literal(folder)}"
    )


def check_name_available(
    spark: SparkSession, name: str, folder: str, replace: bool = False
) -> None:
    """Raise unless the name is unused, already points to the table in ``folder``, or may be replaced.

    Managed tables are never replaced, because dropping one also deletes its files.
    """
    table_type = _get_table_type(spark, name)
    if table_type in ("MANAGED", "TEMPORARY"):
        raise TableExistsError(
            f"{name} is a {table_type.lower()} table; drop it or choose another name"
        )
    if table_type and not replace:
        properties = dict(
            spark.sql(f"SHOW TBLPROPERTIES {_quote_identifier(name)}").collect()
        )
        if properties.get(_FOLDER_PROPERTY) != folder:
            raise TableExistsError(
                f"{name} stands for a table other than {folder}; drop or replace it"
            )


def register_external_table(
    spark: SparkSession, name: str, folder: str, version_path: str
) -> None:
    """Register one version of a table as an external table. The switch is atomic unless the schema changes.

    The name must already have passed :func:`check_name_available`.
    """
    table = _quote_identifier(name)
    table_type = _get_table_type(spark, name)
    if (
        table_type == "EXTERNAL"
        and spark.table(table).dtypes == spark.read.parquet(version_path).dtypes
    ):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(version_path)}")
        spark.sql(f"ALTER TABLE {table} SET {_tblproperties_clause(folder)}")
        return
    if table_type in ("EXTERNAL", "VIEW"):
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}")
    spark.sql(
        f"CREATE TABLE {table} USING parquet LOCATION {_quote_literal(version_path)} {_tblproperties_clause(folder)}"
    )


def register_view(spark: SparkSession, name: str, folder: str, query: str) -> None:
    """Create or replace a view over the current rows of a table.

    The name must already have passed :func:`check_name_available`.
    """
    if _get_table_type(spark, name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {_quote_identifier(name)}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(name)} {_tblproperties_clause(folder)} AS {query}"
    )


def register_temp_view(df: DataFrame, name: str) -> None:
    """Register a DataFrame as a temp view, unless it would shadow a catalog table."""
    spark = df.sparkSession
    if _get_table_type(spark, name) in (None, "TEMPORARY"):
        df.createOrReplaceTempView(name)
        spark.conf.set(f"{_VIEW_CONF_KEY}.{name}", _view_fingerprint(spark, name))


def drop_shadowing_view(spark: SparkSession, name: str) -> None:
    """Drop the temp view that shadows a published name, but only if :func:`register_temp_view` created it."""
    namespace, _, view_name = name.rpartition(".")
    stored_fingerprint = spark.conf.get(f"{_VIEW_CONF_KEY}.{view_name}", None)
    if stored_fingerprint and _get_table_type(spark, view_name) == "TEMPORARY":
        current_database = spark.catalog.currentDatabase()
        is_shadowed = namespace in (
            current_database,
            f"{spark.catalog.currentCatalog()}.{current_database}",
        )
        if is_shadowed and stored_fingerprint == _view_fingerprint(spark, view_name):
            spark.catalog.dropTempView(view_name)


def quoted(identifier: str) -> str:
    """Quote a column name or path as a SQL identifier."""
    return "`" + identifier.replace("`", "``") + "`"


def _view_fingerprint(spark: SparkSession, name: str) -> str:
    return str(spark.table(quoted(name)).semanticHash())


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    table = _quote_identifier(name)
    return (
        spark.catalog.getTable(table).tableType
        if spark.catalog.tableExists(table)
        else None
    )


def _quote_identifier(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _tblproperties_clause(folder: str) -> str:
    return (
        f"TBLPROPERTIES ({_quote_literal(_FOLDER_PROPERTY)} = {_quote_literal(folder)})"
    )
