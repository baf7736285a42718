"""Pack tokenised documents into training sequences using cutting-stock column generation.

Documents are split into chunks only when they exceed the sequence length. A linear program is solved over the
histogram of chunk lengths. Its rounded patterns define numbered slots for each length, which chunks fill in rank order.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glomera.llm.arrays import (
    rebatch_by_size,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from glomera.llm.corpus import doc_id, materialize_with_join_hint, valid_utf8_text
from glomera.llm.cutting_stock import solve_cutting_stock
from glomera.llm.tasks import map_batches
from glomera.llm.tokens import TOKEN_ID_DTYPE, TokenEncoder
from glomera.operators.relational import get_shuffle_partitions
from glomera.sources.workspace import materialize


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Tokenise each row, append ``eos_id`` and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    Null or empty text yields one chunk containing only the EOS token. Duplicate rows yield duplicate chunks.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_broadcast.value)
        for batch in rebatch_by_size(batches):
            token_ids, token_offsets = encoder.encode(batch["text"])
            token_ids = np.insert(token_ids, token_offsets[1:], eos_id)
            doc_tokens = np.diff(token_offsets) + 1
            chunk_offsets = sizes_to_offsets(-(-doc_tokens // capacity))
            doc_indices = offsets_to_parent_indices(chunk_offsets)
            starts = (
                np.arange(len(doc_indices)) - chunk_offsets[doc_indices]
            ) * capacity
            lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
            byte_offsets = (sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(doc_indices), buffers
                    ),
                }
            )

    texts = docs.select(doc_id().alias("doc_id"), valid_utf8_text().alias("text"))
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, length_classes: int = 512
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, both gapless from 0, overwriting columns of those names.

    Each chunk must have a ``length`` between 1 and ``capacity``. Other columns are preserved and used as
    tiebreakers, so the result does not depend on partitioning. For planning, lengths are rounded up into
    ``length_classes`` equal-width classes, which bounds the size of the linear program.

    Binary columns, such as token IDs, make up most of the data. They are replaced by their hashes during ranking
    and placement, so they are materialized once and shuffled at most once.
    """
    n_classes = min(length_classes, capacity)
    chunks = chunks.drop("sequence_id", "offset")
    length_class = F.ceil(F.col("length") * n_classes / capacity)
    # Salt the rows so that a very common length is spread across tasks instead of causing skew.
    salt = F.pmod(F.xxhash64("piece"), F.lit(get_shuffle_partitions(chunks)))
    classified = chunks.select(F.struct("*").alias("piece"), length_class.alias("size"))
    salted_chunks = materialize(
        classified.withColumns(
            {"lane": salt, "piece_no": F.monotonically_increasing_id()}
        )
    )
    binary_columns = [name for name, dtype in chunks.dtypes if dtype == "binary"]
    if not binary_columns:
        return _assign_sequence_positions(salted_chunks, n_classes).select(
            "piece.*", "sequence_id", "offset"
        )
    chunk = F.col("piece")
    column_names = chunks.columns
    hashed_chunk = F.struct(
        *(
            (F.xxhash64(chunk[name]) if name in binary_columns else chunk[name]).alias(
                name
            )
            for name in column_names
        )
    )
    positions = _assign_sequence_positions(
        salted_chunks.withColumn("piece", hashed_chunk), n_classes
    ).select("piece_no", "sequence_id", "offset")
    return salted_chunks.join(materialize_with_join_hint(positions), "piece_no").select(
        "piece.*", "sequence_id", "offset"
    )


def _assign_sequence_positions(chunks: DataFrame, n_classes: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialized rows with ``piece``, ``size`` and ``lane`` (salt) columns."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("size").orderBy("lane")
    ) - F.col("count")
    salt_counts = materialize(
        chunks.groupBy("size", "lane").count().withColumn("lane_start", preceding_count)
    )
    placements = _plan_placements(
        salt_counts.groupBy("size").agg(F.sum("count").alias("demand")), n_classes
    )

    local_rank = (
        F.row_number().over(Window.partitionBy("size", "lane").orderBy("piece")) - 1
    )
    ranked = chunks.join(salt_counts, ["size", "lane"]).withColumn(
        "rank", F.col("lane_start") + local_rank
    )
    slot_index = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(placements), "size").filter(
        (slot_index >= 0) & (slot_index < F.col("n_places"))
    )
    assigned = assigned.withColumn(
        "sequence_id",
        F.col("first_sequence") + F.floor(slot_index / F.col("per_sequence")),
    )
    cumulative_length = F.sum("piece.length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "rank")
    )
    return assigned.withColumn("offset", cumulative_length - F.col("piece.length"))


def assemble_sequences(
    packed_chunks: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence, with ``ids``, unpadded ``n_tokens`` and chunk ``offsets``.

    Each sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    ids = F.when(F.bit_count("n_tokens") == 1, concatenated).otherwise(padded)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _plan_placements(histogram: DataFrame, n_classes: int) -> DataFrame:
    """Return the rank range assigned to each (pattern, size) pair. There are at most a few rows per length class."""
    sizes, demands = np.array(sorted(histogram.collect()), np.int64).reshape(-1, 2).T
    if len(sizes) and not 1 <= sizes[0] <= sizes[-1] <= n_classes:
        raise ValueError("every piece needs a length from 1 to the capacity")
    rows = []
    next_rank = np.zeros(len(sizes), np.int64)
    first_sequence = 0
    for pattern, n_bins in solve_cutting_stock(sizes, demands, n_classes):
        for size_index in np.flatnonzero(pattern):
            rows.append(
                (
                    sizes[size_index],
                    next_rank[size_index],
                    pattern[size_index] * n_bins,
                    pattern[size_index],
                    first_sequence,
                )
            )
        next_rank += pattern * n_bins
        first_sequence += n_bins
    column_names = ["size", "first_rank", "n_places", "per_sequence", "first_sequence"]
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return histogram.sparkSession.createDataFrame(pa.table(list(columns), column_names))
