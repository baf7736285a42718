"""File helpers built on the Hadoop FileSystem API, so they work on any file system Spark supports."""

from pyspark.sql import SparkSession


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a folder."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def list_subfolders_containing(
    spark: SparkSession, folder: str, file_name: str
) -> list[str]:
    """Return the sorted names of the immediate subfolders that contain ``file_name``."""
    return sorted(
        path.getParent().getName()
        for path in _glob_paths(spark, f"{folder}/*/{file_name}")
    )


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the folder entries that match a glob pattern."""
    return sorted(path.getName() for path in _glob_paths(spark, f"{folder}/{pattern}"))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def _glob_paths(spark: SparkSession, pattern: str) -> list:
    file_system, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath() for status in file_system.globStatus(hadoop_path) or ()]


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
