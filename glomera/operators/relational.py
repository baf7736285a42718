"""Generic DataFrame operators that preserve parallelism under key skew."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.sources.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
_COPIES_PER_CHUNK = 100_000
_PAIRS_PER_SALT = 1_000_000
_SALTS_PER_PARTITION = 8


def join_attributes(
    rows: DataFrame, attributes: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a table with few rows per join key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides read directly from a
    shuffle. ``attributes`` is usually aggregated by the join key, so Spark would reuse its partitioning and
    silently skip the skew join optimization. Adding a hash of the key to the join keys forces a separate
    shuffle on that side. Spark can still broadcast it if it is small enough.
    """
    key_hash = F.xxhash64(*on)
    left = rows.withColumn("key_hash", key_hash)
    right = attributes.withColumn("key_hash", key_hash)
    return left.join(right, ["key_hash", *on], how).drop("key_hash")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    pairs_per_lane: int = _PAIRS_PER_SALT,
) -> DataFrame:
    """Inner join two DataFrames, salting keys whose output is much larger than their input.

    AQE only sees input sizes, so it would process such a key in a single task. Each key gets a salt count based
    on its output size: left rows are distributed across the salts, and right rows are replicated to all of them.
    """
    left, right, n_partitions = (
        materialize(left),
        materialize(right),
        get_shuffle_partitions(left),
    )
    key_counts = (
        left.groupBy(*on)
        .agg(F.count("*").alias("n_left"))
        .join(right.groupBy(*on).count(), list(on))
    )
    target_salts = F.ceil(F.col("n_left") / pairs_per_lane * F.col("count"))
    salt_counts = key_counts.select(
        *on,
        F.least(
            target_salts, "n_left", F.lit(_SALTS_PER_PARTITION * n_partitions)
        ).alias("n_lanes"),
    )
    skewed_keys = materialize(salt_counts.filter(F.col("n_lanes") > 1))
    n_salts = F.coalesce("n_lanes", F.lit(1))

    def repartition_with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        salted = (
            join_attributes(rows, skewed_keys, on, "left")
            .withColumn("lane", salt)
            .drop("n_lanes")
        )
        return salted.repartition(n_partitions, *on, "lane")

    salted_left = repartition_with_salt(
        left, F.pmod(F.xxhash64(*left.columns), n_salts)
    )
    replicated_right = repartition_with_salt(
        right, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_left.join(replicated_right, [*on, "lane"]).drop("lane")


def lookup_strategy(lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> str:
    """Return the join hint for a materialized table: broadcast if its measured size is small, otherwise sort-merge."""
    size_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return "broadcast" if size_bytes <= max_bytes else "merge"


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a projected expression into every downstream filter and lambda that references it.
    A generator acts as an optimization barrier, so the columns are emitted through one.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(computed)))


def repeat_rows(
    rows: DataFrame, count_col: str, chunk_size: int = _COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row ``count_col`` times with a zero-based ``copy_no``. Large counts are split across tasks."""
    last_index = F.col(count_col) - 1
    chunks = rows.withColumn(
        "chunk_start", F.explode(F.sequence(F.lit(0), last_index, F.lit(chunk_size)))
    )
    copy_indices = F.sequence(
        "chunk_start", F.least(F.col("chunk_start") + chunk_size - 1, last_index)
    )
    repartitioned = chunks.repartition(get_shuffle_partitions(rows), *chunks.columns)
    return repartitioned.withColumn("copy_no", F.explode(copy_indices)).drop(
        "chunk_start", count_col
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` stops AQE from coalescing small partitions that are about to grow.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def aggregate_to_rows(rows: DataFrame, agg_structs: Iterable[Column]) -> DataFrame:
    """Compute all aggregate structs in a single pass and return one row per struct, even for empty input."""
    return rows.agg(F.array(*agg_structs).alias("summaries")).select(
        F.inline("summaries")
    )


def drop_null_rows(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    all_not_null = F.lit(True)
    for column in columns:
        all_not_null &= F.col(column).isNotNull()
    return rows.filter(all_not_null)
