"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new numbered subfolder of the table and is committed only once its completion marker
exists. Nothing is overwritten or deleted: concurrent readers are unaffected, and expiring superseded
versions is left to the storage's retention policy.
"""

import hashlib
import json
import math
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from glomera.sources import catalog, files
from glomera.sources.catalog import TableExistsError, quoted
from glomera.sources.combining import UPSERT_NO, MergeRule
from glomera.sources.workspace import resolve_output_folder

MAX_PARTS = 32
_COMPLETION_MARKER = "_COMPLETE"
_LAYOUT = "_LAYOUT.json"
_SNAPSHOT = "snapshot"
_BUCKET = "bucket"


@dataclass(frozen=True)
class Version:
    """A committed write. The label identifies the inputs it was built from."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """A folder of committed versions, e.g. of a table or saved model. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._known: list[Version] | None = None

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first.

        The listing is cached; create a new instance to see later commits by other writers.
        """
        if self._known is None:
            self._known = list(
                map(
                    self._parse,
                    files.list_subfolders_containing(
                        self.spark, self.folder, _COMPLETION_MARKER
                    ),
                )
            )
        return self._known

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        versions = self.versions()
        return versions[-1] if versions else None

    def add(self, label: str, write_fn: Callable[[Version], None]) -> Version:
        """Write a new version with ``write_fn``, then commit it by creating the completion marker."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        latest = self.latest()
        number = latest.number + 1 if latest else 1
        version = Version(
            number, label, f"{self.folder}/{number:08d}.{label}.{uuid.uuid4().hex[:8]}"
        )
        write_fn(version)
        files.touch(self.spark, f"{version.path}/{_COMPLETION_MARKER}")
        self.versions().append(version)
        return version

    def ensure(self, label: str, write_fn: Callable[[Version], None]) -> Version:
        """Return the latest version if its label matches; otherwise write a new one."""
        latest = self.latest()
        return latest if latest and latest.label == label else self.add(label, write_fn)

    def _parse(self, name: str) -> Version:
        number, label, _attempt_id = name.split(".")
        return Version(int(number), label, f"{self.folder}/{name}")


class StoredTable:
    """A table in which each write is a full snapshot. It can also read tables written by its subclasses.

    If ``schema`` is given, a table that has never been written reads as empty.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ):
        self.history = VersionedFolder(spark, folder)
        self.on_change: Callable[[], None] = lambda: None
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        """Return the current rows, applying the stored merge rule if the table was loaded incrementally."""
        merged_table = self._as_merged()
        return (
            merged_table.read()
            if merged_table
            else self._scan(version.path for version in self.history.versions()[-1:])
        )

    def write(self, df: DataFrame, label: str = _SNAPSHOT) -> DataFrame:
        """Write ``df`` as the table's new content and return it read back from storage."""
        version = self.history.add(
            label, lambda version: df.write.parquet(version.path)
        )
        self._schema = df.schema
        self.on_change()
        return self._scan([version.path])

    def ensure(self, label: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored rows, first rebuilding them with ``build_fn`` unless the latest label matches."""
        latest = self.history.latest()
        return (
            self.read()
            if latest and latest.label == label
            else self.write(build_fn(), label)
        )

    def publish_as(self, name: str, replace: bool = False) -> None:
        """Register the table in the catalog and refresh the entry after every write through this instance."""
        catalog.check_name_available(
            self.history.spark, name, self.history.folder, replace
        )
        self.on_change = lambda: self._point(name)
        if self.history.latest():
            self.on_change()

    def _point(self, name: str) -> None:
        spark = self.history.spark
        folder = self.history.folder
        if merged_table := self._as_merged():
            catalog.register_view(spark, name, folder, merged_table.statement())
        else:
            catalog.register_external_table(
                spark, name, folder, self.history.latest().path
            )
        catalog.drop_shadowing_view(spark, name)

    def _layout(self) -> dict | None:
        """Return the layout metadata of a merged table, or None for any other table."""
        latest = self.history.latest()
        return json.loads(
            latest
            and files.read_text(self.history.spark, f"{latest.path}/{_LAYOUT}")
            or "null"
        )

    def _as_merged(self) -> "MergedTable | None":
        layout = self._layout()
        if layout and not layout["rule"]:
            raise ValueError(
                f"{self.history.folder} holds loads that only the job that wrote them can combine"
            )
        return layout and MergedTable(
            self.history.spark, self.history.folder, MergeRule(**layout["rule"])
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        if not paths and not self._schema:
            raise FileNotFoundError(f"{self.history.folder} holds no finished table")
        reader = self.history.spark.read
        return (reader.schema(self._schema) if self._schema else reader).parquet(*paths)


class MergedTable(StoredTable):
    """An incrementally loaded merge-on-read table whose write cost scales with the size of the load.

    ``combine_fn`` reduces rows to one per key. Like min and max, it must be associative, commutative and
    idempotent, which makes replaying a load safe. If it is a :class:`MergeRule`, any job can read or publish
    the table. Loads are stored separately and merged at read time.

    Rows are hash-bucketed on ``bucket_by``, which must be part of the key and defaults to the first column.
    For a new table, the bucket count defaults to the session's number of shuffle partitions. A bucket with
    ``max_parts`` parts is compacted into a snapshot. The number of buckets compacted per load is capped so that
    no single load rewrites the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        combine_fn: Callable[[DataFrame], DataFrame],
        schema: StructType | str | None = None,
        max_parts: int = MAX_PARTS,
        bucket_by: Sequence[str] | None = None,
        n_buckets: int | None = None,
    ):
        super().__init__(spark, folder, schema)
        self._combine = combine_fn
        self._max_parts = max_parts
        self._bucket_by = bucket_by
        self.n_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._buckets_in: dict[Version, list[int]] = {}
        if layout := self._layout():
            self._schema = StructType.fromJson(layout["schema"])
            self._bucket_by = layout["bucket_by"]
            self.n_buckets = layout["n_buckets"]
        elif self.history.latest():
            raise ValueError(
                f"{folder} holds a table of another layout; start again in a new folder"
            )

    def loads(self) -> list[str]:
        """Return the IDs of the loads merged so far, in commit order."""
        return [
            version.label
            for version in self.history.versions()
            if version.label != _SNAPSHOT
        ]

    def merge(self, load_id: str, df: DataFrame) -> DataFrame:
        """Merge ``df`` into the table by key and return this load's rows read back from storage."""
        if load_id == _SNAPSHOT:
            raise ValueError(f"a load cannot be named {_SNAPSHOT!r}")
        live_parts = self._live_parts()
        full_buckets = sorted(
            (
                bucket
                for bucket in live_parts
                if len(live_parts[bucket]) >= self._max_parts
            ),
            key=lambda b: -len(live_parts[b]),
        )
        if full_buckets:
            self._add(
                _SNAPSHOT,
                self._combine(
                    self.parts(
                        full_buckets[: math.ceil(self.n_buckets / self._max_parts)]
                    )
                ),
            )
        version = self._add(load_id, df)
        self.on_change()
        return self._scan(
            _bucket_path(version, bucket) for bucket in self.last_buckets()
        )

    def write(self, df: DataFrame, label: str = _SNAPSHOT) -> DataFrame:
        """Raise TypeError, as a merged table does not support full overwrites."""
        raise TypeError("add to a merged table with merge()")

    def last_buckets(self) -> list[int]:
        """Return the buckets written by the latest load."""
        return self._buckets(self.history.latest())

    def parts(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Return the unmerged rows of the given buckets (default: all), so callers can filter before merging."""
        live_parts = self._live_parts()
        selected_buckets = (
            live_parts.keys() if buckets is None else live_parts.keys() & buckets
        )
        return self._scan(
            _bucket_path(version, bucket)
            for bucket in selected_buckets
            for version in live_parts[bucket]
        )

    def read(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self._combine(self.parts())

    def statement(self) -> str:
        """Build a SQL query equivalent to :meth:`read` at the current version."""
        if not isinstance(self._combine, MergeRule):
            raise ValueError(
                f"{self.history.folder} is not combined by a rule that SQL can apply"
            )
        columns = ", ".join(map(quoted, self._schema.names))
        buckets_by_path = {}
        for bucket, versions in self._live_parts().items():
            for version in versions:
                buckets_by_path.setdefault(version.path, []).append(str(bucket))
        null_columns = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in self._schema
        )
        selects = [
            f"SELECT {columns} FROM parquet.{quoted(path)} WHERE {_BUCKET} IN ({', '.join(buckets)})"
            for path, buckets in buckets_by_path.items()
        ] or [f"SELECT {', '.join(null_columns)} WHERE false"]
        return self._combine.statement(
            f"({' UNION ALL '.join(selects)})", self._schema.names
        )

    def publish_as(self, name: str, replace: bool = False) -> None:
        """Register the table as a catalog view and refresh it after every load through this instance."""
        super().publish_as(name, replace)
        if not self.history.latest():
            self.on_change()

    def _as_merged(self) -> "MergedTable":
        return self

    def _add(self, label: str, df: DataFrame) -> Version:
        self._schema, self._bucket_by = df.schema, self._bucket_by or df.columns[:1]
        rule = asdict(self._combine) if isinstance(self._combine, MergeRule) else None
        layout = {
            "rule": rule,
            "bucket_by": self._bucket_by,
            "n_buckets": self.n_buckets,
        }

        def write_version(version: Version) -> None:
            bucketed_df = df.withColumn(_BUCKET, self._bucket()).hint(
                "rebalance", _BUCKET
            )
            bucketed_df.write.partitionBy(_BUCKET).parquet(version.path)
            layout_json = json.dumps(layout | {"schema": df.schema.jsonValue()})
            files.write_text(
                self.history.spark, f"{version.path}/{_LAYOUT}", layout_json
            )

        return self.history.add(label, write_version)

    def _bucket(self) -> Column:
        """Return the bucket ID expression.

        It matches Spark's hash partitioning, so rows already shuffled on these columns produce one file per task.
        """
        return F.pmod(F.hash(*self._bucket_by), F.lit(self.n_buckets))

    def _buckets(self, version: Version) -> list[int]:
        if version not in self._buckets_in:
            partition_names = files.list_names(
                self.history.spark, version.path, f"{_BUCKET}=*"
            )
            self._buckets_in[version] = [
                int(name.partition("=")[2]) for name in partition_names
            ]
        return self._buckets_in[version]

    def _live_parts(self) -> dict[int, list[Version]]:
        """Map each bucket to the versions that contain its rows, back to and including its latest snapshot."""
        versions_by_bucket, compacted_buckets = {}, set()
        for version in reversed(self.history.versions()):
            if len(compacted_buckets) == self.n_buckets:
                break
            for bucket in set(self._buckets(version)) - compacted_buckets:
                versions_by_bucket.setdefault(bucket, []).append(version)
            if version.label == _SNAPSHOT:
                compacted_buckets.update(self._buckets(version))
        return versions_by_bucket


class UpsertTable(MergedTable):
    """A merged table with last-write-wins semantics per key."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | str,
        max_parts: int = MAX_PARTS,
        bucket_by: Sequence[str] | None = None,
    ):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        versioned_schema = StructType([*fields, StructField(UPSERT_NO, IntegerType())])
        super().__init__(
            spark,
            folder,
            MergeRule("greatest", keys, [UPSERT_NO]),
            versioned_schema,
            max_parts,
            bucket_by or keys,
        )

    def upsert(self, load_id: str, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return it read back from storage."""
        latest = self.history.latest()
        return self.merge(
            load_id, df.withColumn(UPSERT_NO, F.lit(latest.number if latest else 0))
        ).drop(UPSERT_NO)


def digest(*parts: object) -> str:
    """Return a short, deterministic hash of a result's inputs, for use as a version label."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def publish_table(table: StoredTable, name: str, replace: bool = False) -> None:
    """Register a committed table in the catalog as ``name``, whether it was written in full or incrementally."""
    if table.history.latest() is None:
        raise FileNotFoundError(f"{table.history.folder} holds no finished table")
    table.publish_as(name, replace)


def open_output_table(
    spark: SparkSession,
    output: str | None,
    name: str,
    replace: bool = False,
    publish_in: str | None = None,
) -> StoredTable:
    """Open the table ``name`` in a job's output folder, failing fast if it exists and ``replace`` is False.

    Once written, it is registered in the catalog namespace ``publish_in`` if given, or else as a temporary view.
    """
    table = StoredTable(spark, f"{resolve_output_folder(spark, output)}/{name}")
    if not replace and table.history.latest():
        raise TableExistsError(
            f"{table.history.folder} exists; pass replace=True to supersede it"
        )
    if publish_in is None:
        table.on_change = lambda: catalog.register_temp_view(table.read(), name)
    else:
        table.publish_as(f"{publish_in}.{name}", replace)
    return table


def _bucket_path(version: Version, bucket: int) -> str:
    return f"{version.path}/{_BUCKET}={bucket}"
