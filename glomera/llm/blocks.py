"""Search a full corpus for a set of queries by broadcasting one size-bounded block of queries at a time."""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.sources.workspace import materialize


def search_in_broadcast_blocks(
    queries: DataFrame,
    n_bytes: Column,
    block_bytes: int,
    search: Callable[[Broadcast[pa.Table]], DataFrame],
) -> DataFrame:
    """Hash-partition the distinct ``queries`` into blocks, broadcast each to ``search``, and union the results.

    Block sizes are computed from ``n_bytes`` before collecting: each block is at most ``block_bytes``, excluding
    its largest row. Each block's result is materialized before the next block is read.
    """
    hashed_df = materialize(
        queries.withColumn("n_bytes", n_bytes).withColumn(
            "turn", F.xxhash64(*queries.columns)
        )
    )
    n_blocks = 1
    while (max_size := _max_block_size(hashed_df, n_blocks)) > block_bytes:
        n_blocks = n_blocks * max_size // block_bytes + 1
    results = []
    for block_index in range(n_blocks):
        block_df = hashed_df.filter(
            F.pmod("turn", F.lit(n_blocks)) == block_index
        ).select(*queries.columns)
        broadcast_block = queries.sparkSession.sparkContext.broadcast(
            block_df.toArrow().combine_chunks()
        )
        results.append(materialize(search(broadcast_block)))
        broadcast_block.unpersist()
    return reduce(lambda left, right: left.unionByName(right), results)


def _max_block_size(hashed_df: DataFrame, n_blocks: int) -> int:
    size_per_hash_df = hashed_df.groupBy("turn").agg(F.sum("n_bytes").alias("n_bytes"))
    size_excluding_largest = (F.sum("n_bytes") - F.max("n_bytes")).alias("size")
    block_sizes_df = size_per_hash_df.groupBy(F.pmod("turn", F.lit(n_blocks))).agg(
        size_excluding_largest
    )
    return block_sizes_df.agg(F.max("size")).first()[0] or 0
