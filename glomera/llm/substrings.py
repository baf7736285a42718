"""Exact substring deduplication: remove long byte strings that repeat in a corpus, using sharded suffix arrays.

A *window* is the ``width`` bytes starting at a position. Its *minimizer* (the ``anchor`` column) is the lowest hash
of its substrings of half that length, so equal windows have equal minimizers. Consecutive windows with the same
minimizer form a *segment* (listed in the ``stretches`` column). Minimizers are only used for filtering and
partitioning; every match is verified on the bytes.

1. Drop segments whose minimizer is unique, since they cannot contain duplicates. Merge the remaining adjacent
   segments into regions, and co-locate regions that share a minimizer in one shard where possible.
2. Build a suffix array and a longest common prefix (LCP) array per shard to find the duplicates within it.
3. For minimizers that also occur in other shards, shuffle the corresponding suffix array slices. Merge the slices
   by binary search to find cross-shard duplicates without comparing shards pairwise.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glomera.llm.arrays import (
    rebatch_by_size,
    build_list_array,
    splitmix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    get_string_buffers,
    find_run_boundaries,
    rebatch_by_group,
)
from glomera.llm.corpus import (
    DOCUMENT_KEY,
    select_keyed_texts,
    materialize_with_join_hint,
    join_document_results,
)
from glomera.llm.suffix_array import (
    build_lcp_array,
    find_duplicates_across_runs,
    build_suffix_array,
)
from glomera.llm.tasks import map_batches
from glomera.operators.relational import join_attributes, get_shuffle_partitions
from glomera.sources.workspace import materialize

# Segments and regions are split at multiples of this, which keeps rows small for texts of any length.
_WINDOWS_PER_SECTION = 2**15
_SHARDS_PER_SALT_BUCKET = 2
# This byte never occurs in UTF-8, so no window can match across a region boundary.
_SEPARATOR = b"\xff"

_KEY_FIELDS = {"doc_id": pa.int64(), "text_hash": pa.int64()}
_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32()}
_SEGMENT_TYPE = pa.struct({**_SPAN_FIELDS, "anchor": pa.int64(), "count": pa.int64()})
_SEGMENT_SCHEMA = pa.schema(
    {**_KEY_FIELDS, **_SPAN_FIELDS, "anchor": pa.int64(), "periodic": pa.bool_()}
)
_REGION_SCHEMA = pa.schema(
    {**_KEY_FIELDS, "text": pa.binary(), "stretches": pa.list_(_SEGMENT_TYPE)}
)
_REPEAT_SCHEMA = pa.schema({**_KEY_FIELDS, **_SPAN_FIELDS})
_SHARD_OUTPUT_SCHEMA = pa.schema(
    {
        **_KEY_FIELDS,
        **_SPAN_FIELDS,
        "group": pa.int64(),
        "text": pa.binary(),
        "run": pa.list_(pa.int16()),
    }
)
_SPAN_LIST_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": _SPAN_LIST_TYPE,
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    width: int = 400,
    shard_bytes: int = 2**19,
    merged_stretches: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` (end-exclusive) and the ``kept`` bytes for every row.

    A byte is removed if it lies in a substring of ``width`` bytes that also occurs at another position, in the same
    text or another. All occurrences are removed, including overlapping ones, so duplicate rows match each other.
    Nothing is removed from texts that are null, empty or shorter than ``width``. A span may split a multi-byte
    character.

    ``shard_bytes`` (up to 1 MiB) and ``merged_stretches`` limit memory per task and do not affect the result.
    """
    texts = select_keyed_texts(docs)
    segments = materialize(
        map_batches(_cast_text_to_binary(texts), _find_segments, _SEGMENT_SCHEMA, width)
    )
    minimizer_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("count"), F.max("periodic").alias("recurs")
    )
    candidates = join_attributes(
        segments,
        minimizer_stats.filter((F.col("count") > 1) | F.col("recurs")),
        ["anchor"],
    )
    # Duplicate rows each receive the full list, so deduplicate it for the per-shard counts to sum to the global count.
    segment_list = F.array_sort(F.collect_set(F.struct(*_SEGMENT_TYPE.names)))
    # There is about one segment per 100 duplicated bytes, so these lists are never worth broadcasting.
    candidates_by_doc = (
        candidates.groupBy(*DOCUMENT_KEY)
        .agg(segment_list.alias("stretches"))
        .hint("merge")
    )
    joined, doc_result = join_document_results(texts, candidates_by_doc, "inner")
    annotated = _cast_text_to_binary(
        joined.select(*texts.columns, doc_result["stretches"].alias("stretches"))
    )
    regions = map_batches(annotated, _extract_regions, _REGION_SCHEMA, width)

    # Partition regions by their lowest minimizer, salting very frequent minimizers to avoid skew.
    lowest_minimizer = F.array_min(
        F.arrays_zip("stretches.anchor", F.col("stretches.count").alias("n"))
    )
    n_buckets = F.ceil(
        lowest_minimizer["n"]
        * F.length("text")
        / (_SHARDS_PER_SALT_BUCKET * shard_bytes)
    )
    partition_key = F.xxhash64(
        lowest_minimizer,
        F.pmod(F.xxhash64(*DOCUMENT_KEY, F.col("stretches")[0]["start"]), n_buckets),
    )
    shards = _repartition_and_sort(regions.withColumn("route", partition_key), "route")
    shard_output = materialize(
        map_batches(
            shards,
            _search_shards,
            _SHARD_OUTPUT_SCHEMA,
            width,
            shard_bytes,
            merged_stretches,
        )
    )
    cross_shard = map_batches(
        _repartition_and_sort(shard_output.filter(F.col("group").isNotNull()), "group"),
        _merge_runs,
        _REPEAT_SCHEMA,
        width,
    )
    duplicates = (
        shard_output.filter(F.col("group").isNull())
        .select(*_REPEAT_SCHEMA.names)
        .unionByName(cross_shard)
    )

    window_ranges = F.array_sort(F.collect_set(F.struct("start", "end")))
    joined, doc_result = join_document_results(
        texts,
        materialize_with_join_hint(
            duplicates.groupBy(*DOCUMENT_KEY).agg(window_ranges.alias("windows"))
        ),
    )
    annotated = _cast_text_to_binary(
        joined.select("doc_id", "text", doc_result["windows"].alias("windows"))
    )
    return map_batches(annotated, _remove_spans, _RESULT_SCHEMA, width)


def _cast_text_to_binary(rows: DataFrame) -> DataFrame:
    return rows.withColumn("text", F.col("text").cast("binary"))


def _repartition_and_sort(rows: DataFrame, key: str) -> DataFrame:
    return rows.repartition(get_shuffle_partitions(rows), key).sortWithinPartitions(key)


class _RollingHash:
    """Computes polynomial hashes of all substrings of a given length using prefix sums."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, max_bytes: int):
        self._powers = np.cumprod(np.full(max_bytes, self._BASE, np.uint64))
        self._inverses = np.cumprod(
            np.full(max_bytes, pow(self._BASE, -1, 2**64), np.uint64)
        )

    def __call__(self, data: np.ndarray, length: int) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return splitmix64(
            (prefix_sums[length:] - prefix_sums[:-length])
            * self._inverses[: len(data) - length + 1]
        )


def _find_segments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each text's segments. ``periodic`` flags those whose minimizer recurs, as they may match themselves."""
    rolling_hash = _RollingHash(_WINDOWS_PER_SECTION + width)
    ngram_size = (width + 1) // 2
    for batch in rebatch_by_size(batches):
        data, offsets = get_string_buffers(batch["text"])
        parts = []
        for row, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
            for start in range(text_start, text_end - width + 1, _WINDOWS_PER_SECTION):
                hashes = rolling_hash(
                    data[
                        start : min(start + _WINDOWS_PER_SECTION + width - 1, text_end)
                    ],
                    ngram_size,
                )
                bounds, minimizers, periodic = _find_minimizer_runs(
                    hashes, width - ngram_size + 1
                )
                bounds += start - text_start
                parts.append(
                    (
                        np.full(len(minimizers), row),
                        bounds[:-1],
                        bounds[1:],
                        minimizers,
                        periodic,
                    )
                )
        if parts:
            rows, *columns = map(np.concatenate, zip(*parts))
            yield _build_keyed_batch(
                batch,
                rows,
                _SEGMENT_SCHEMA,
                **dict(zip(("start", "end", "anchor", "periodic"), columns))
            )


def _find_minimizer_runs(
    hashes: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of equal sliding-window minima. Return their bounds, minimizers, and whether each minimizer recurs."""
    minima, covered = hashes, 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    bounds = find_run_boundaries(minima)
    minimizers = minima[bounds[:-1]]
    candidates = np.sort(hashes[hashes <= minimizers.max()])
    recurs = (
        np.searchsorted(candidates, minimizers, side="right")
        - np.searchsorted(candidates, minimizers)
        > 1
    )
    return bounds, minimizers.view(np.int64), recurs


def _extract_regions(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        segments = batch["stretches"].flatten()
        rows = _list_parent_indices(batch["stretches"])
        starts = segments.field("start").to_numpy()
        ends = segments.field("end").to_numpy()
        is_boundary = (
            (rows[1:] != rows[:-1])
            | (starts[1:] != ends[:-1])
            | (starts[1:] % _WINDOWS_PER_SECTION == 0)
        )
        bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        data, offsets = get_string_buffers(batch["text"])
        rows = rows[bounds[:-1]]
        text = _slice_bytes(
            data,
            offsets[rows] + starts[bounds[:-1]],
            offsets[rows] + ends[bounds[1:] - 1] + width - 1,
        )
        yield _build_keyed_batch(
            batch,
            rows,
            _REGION_SCHEMA,
            text=text,
            stretches=build_list_array(segments, bounds),
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    width: int,
    shard_bytes: int,
    merged_stretches: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of duplicate windows within each shard, and sorted runs of cross-shard candidates."""
    for shard in rebatch_by_size(batches, max_bytes=shard_bytes):
        text, offsets = get_string_buffers(
            pc.binary_join_element_wise(shard["text"], b"", _SEPARATOR)
        )
        suffix_array = build_suffix_array(text, width)
        equals_previous = build_lcp_array(text, suffix_array, width) == width
        is_duplicate = np.zeros(len(text), bool)
        is_duplicate[suffix_array] = equals_previous | np.append(
            equals_previous[1:], False
        )

        rows = _list_parent_indices(shard["stretches"])
        start, end, minimizer, global_count = (
            field.to_numpy() for field in shard["stretches"].flatten().flatten()
        )
        # Per-segment offset that converts a document position to a shard position.
        shift = (offsets[:-1] - start[find_run_boundaries(rows)[:-1]])[rows]
        positions = concat_ranges(start + shift, end - start)
        window_segments = offsets_to_parent_indices(sizes_to_offsets(end - start))
        hits = np.flatnonzero(is_duplicate[positions])
        yield _positions_to_ranges(
            shard,
            rows[window_segments[hits]],
            positions[hits] - shift[window_segments[hits]],
            _SHARD_OUTPUT_SCHEMA,
        )

        _, codes, local_counts = np.unique(
            minimizer, return_inverse=True, return_counts=True
        )
        segment_by_position = np.full(len(text), -1)
        segment_by_position[positions] = np.where(
            (local_counts[codes] < global_count)[window_segments], window_segments, -1
        )
        distinct = suffix_array[~equals_previous]
        candidates = distinct[segment_by_position[distinct] >= 0]
        if len(candidates):
            segment = segment_by_position[candidates]
            salt = _assign_salt_buckets(
                text, candidates, width, -(-global_count[segment] // merged_stretches)
            )
            run_order = np.lexsort([salt, segment])
            candidates = candidates[run_order]
            segment = segment[run_order]
            salt = salt[run_order]
            bounds = find_run_boundaries(salt * len(rows) + segment)
            first = np.minimum.reduceat(candidates, bounds[:-1])
            last = np.maximum.reduceat(candidates, bounds[:-1])
            segment = segment[bounds[:-1]]
            salt = salt[bounds[:-1]]
            yield _build_keyed_batch(
                shard,
                rows[segment],
                _SHARD_OUTPUT_SCHEMA,
                start=first - shift[segment],
                group=minimizer[segment] + salt,
                text=_slice_bytes(text, first, last + width),
                run=build_list_array(
                    candidates - np.repeat(first, np.diff(bounds)), bounds
                ),
            )


def _assign_salt_buckets(
    text: np.ndarray, positions: np.ndarray, width: int, n_buckets: np.ndarray
) -> np.ndarray:
    """Salt the windows of a skewed minimizer by content hash, so that equal windows share a bucket."""
    if n_buckets.max() == 1:
        return np.zeros(len(positions), np.int64)
    return _RollingHash(len(text))(text, width)[positions].view(np.int64) % n_buckets


def _merge_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(rebatch_by_size(batches), "group"):
        text, offsets = get_string_buffers(batch["text"])
        rows = _list_parent_indices(batch["run"])
        relative_positions = batch["run"].flatten().to_numpy()
        bounds = find_run_boundaries(batch["group"].to_numpy())
        groups = offsets_to_parent_indices(bounds)[rows]
        positions = offsets[rows] + relative_positions
        hits = np.sort(
            positions[
                find_duplicates_across_runs(
                    text, positions, groups, rows - bounds[groups], width
                )
            ]
        )
        rows = np.searchsorted(offsets, hits, side="right") - 1
        yield _positions_to_ranges(
            batch,
            rows,
            hits - offsets[rows] + batch["start"].to_numpy()[rows],
            _REPEAT_SCHEMA,
        )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        results = []
        for row in batch.to_pylist():
            text = row["text"]
            spans = []
            kept_parts = []
            span_end = 0
            for window_range in row["windows"] or ():
                if not spans or window_range["start"] > span_end:
                    kept_parts.append(text[span_end : window_range["start"]])
                    spans.append({"start": window_range["start"]})
                spans[-1]["end"] = span_end = max(
                    span_end, window_range["end"] + width - 1
                )
            kept_parts.append(text[span_end:])
            results.append(
                {
                    "doc_id": row["doc_id"],
                    "n_bytes": len(text),
                    "spans": spans,
                    "kept": b"".join(kept_parts),
                }
            )
        yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)


def _positions_to_ranges(
    batch: pa.RecordBatch, rows: np.ndarray, positions: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    """Collapse consecutive window positions into ranges. The input must be sorted by row, then by position."""
    bounds = find_run_boundaries((rows << 33) + positions - np.arange(len(positions)))
    return _build_keyed_batch(
        batch,
        rows[bounds[:-1]],
        schema,
        start=positions[bounds[:-1]],
        end=positions[bounds[1:] - 1] + 1,
    )


def _build_keyed_batch(
    batch: pa.RecordBatch, rows: np.ndarray, schema: pa.Schema, **columns
) -> pa.RecordBatch:
    """Build a batch from ``columns`` and the document keys of ``rows``. Missing schema fields are filled with nulls."""
    columns |= {name: batch[name].take(rows) for name in DOCUMENT_KEY}
    return pa.record_batch(
        {name: columns.get(name, pa.nulls(len(rows))) for name in schema.names}
    ).cast(schema)


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return offsets_to_parent_indices(lists.offsets.to_numpy())


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    return pa.array(
        [
            data[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
        pa.binary(),
    )
