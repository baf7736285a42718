"""Exact substring and edit-distance joins between two text tables.

Both run as equi-joins on short substrings, so neither side has to fit on a single node and no cross join with
the dictionary is needed. There are no false negatives. Lengths and positions are measured in code points.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.functions.values import nested_literal
from glomera.operators.relational import (
    MAX_BROADCAST_BYTES,
    join_attributes,
    evaluate_once,
    lookup_strategy,
    get_shuffle_partitions,
)
from glomera.sources.workspace import materialize

# Minimum width at which a phrase prefix is selective enough to filter candidates.
_SELECTIVE_WIDTH = 6
_MAX_BUCKET_PHRASES = 64


def find_contained_phrases(
    texts: DataFrame,
    phrases: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    block_size: int = 1024,
) -> DataFrame:
    """Return one row per occurrence of a non-empty ``phrase`` in a ``text``, with ``text_id`` and the phrase's columns.

    ``texts`` must have a unique ``text_id`` and is scanned twice. First, the n-grams at each text position are
    joined to the phrase prefixes (anchors) to get the candidate phrase lengths at that position. Then only
    substrings of those lengths are joined to the full phrases. Phrases that share a prefix therefore cost
    one lookup per distinct length rather than one per phrase.
    """
    length = F.length("phrase")
    phrases = materialize(phrases.filter(length > 0))
    phrase_hint = lookup_strategy(phrases, max_broadcast_bytes)
    min_length, max_length = phrases.agg(F.min(length), F.max(length)).first()
    widths = _choose_anchor_widths(min_length or _SELECTIVE_WIDTH)
    stride = max(block_size, max_length or 0)
    blocks = _split_into_blocks(texts, stride, overlap=max_length or 0)

    anchor_width = F.coalesce(
        *(F.when(length >= width, width) for width in reversed(widths))
    )
    anchors = phrases.groupBy(F.left("phrase", anchor_width).alias("anchor")).agg(
        F.collect_set(length).alias("lengths")
    )
    # Choose this hint separately: there are far fewer anchors than phrases, and their join has a row per character.
    anchor_hint = (
        phrase_hint
        if phrase_hint == "broadcast"
        else lookup_strategy(anchors, max_broadcast_bytes)
    )
    ngrams = F.array(
        *(
            F.regexp_extract_all("text", F.lit(f"(?s)(?=(.{{{width}}}))."))
            for width in widths
        )
    )
    positions = (
        blocks.select("text_id", "block", F.explode(ngrams).alias("windows"))
        .select("text_id", "block", F.posexplode("windows").alias("offset", "anchor"))
        .filter(F.col("offset") < stride)
    )
    candidates = (
        join_attributes(positions, anchors.hint(anchor_hint), ["anchor"])
        .join(blocks.hint("merge"), ["text_id", "block"])
        .withColumn("length", F.explode("lengths"))
        .select(
            "text_id",
            F.col("text").substr(F.col("offset") + 1, F.col("length")).alias("phrase"),
        )
    )
    return join_attributes(candidates, phrases.hint(phrase_hint), ["phrase"])


def find_fuzzy_matches(
    texts: DataFrame,
    phrases: DataFrame,
    max_distance: int,
    max_bucket_size: int = _MAX_BUCKET_PHRASES,
) -> DataFrame:
    """Return ``text, phrase, distance`` for all pairs within ``max_distance`` edits. May contain duplicates.

    If a phrase is split into ``max_distance + 1`` segments, any matching text contains one of them unchanged near
    its original position (Li, Deng, Wang and Feng, "Pass-Join", 2011). Texts and phrases are bucketed by segment.
    Removing the shared segment keeps a matching pair within the distance limit, so buckets with more than
    ``max_bucket_size`` phrases are split recursively instead of being compared pairwise.
    """
    phrase_index = phrases.select(
        "phrase",
        F.col("phrase").alias("rest"),
        F.length("phrase").cast("long").alias("bucket"),
    ).distinct()
    candidate_lengths = F.sequence(
        F.greatest(F.length("text") - max_distance, F.lit(0)),
        F.length("text") + max_distance,
    )
    probes = (
        texts.select("text")
        .repartition(get_shuffle_partitions(texts), "text")
        .distinct()
        .select(
            "text",
            F.col("text").alias("rest"),
            F.explode(candidate_lengths).alias("size"),
        )
        .withColumn("bucket", F.col("size").cast("long"))
    )
    pairs_by_level = []
    while True:
        phrase_index = _bucket_phrases(phrase_index, max_distance)
        probes = _bucket_texts(probes, max_distance)
        # Splitting has no effect once the remainder is shorter than the number of segments.
        needs_split = (F.count("*") > max_bucket_size) & (
            F.min(F.length("rest")) > max_distance
        )
        split_flags = phrase_index.groupBy("bucket").agg(needs_split.alias("is_full"))
        phrase_index = materialize(
            join_attributes(phrase_index, split_flags.hint("merge"), ["bucket"])
        )
        leaf_buckets = phrase_index.filter(~F.col("is_full")).select("bucket", "phrase")
        pairs_by_level.append(
            probes.join(
                leaf_buckets.hint(lookup_strategy(leaf_buckets)), "bucket"
            ).select("text", "phrase")
        )
        phrase_index = phrase_index.filter("is_full")
        if phrase_index.isEmpty():
            break
        probes = materialize(
            join_attributes(
                probes,
                phrase_index.select("bucket").distinct(),
                ["bucket"],
                "left_semi",
            )
        )
    # Each extra split multiplies the buckets a matching pair shares, so deduplicating deeper levels is worth a shuffle.
    candidates, *deeper_pairs = pairs_by_level
    if deeper_pairs:
        candidates = candidates.unionByName(
            reduce(DataFrame.unionByName, deeper_pairs).distinct()
        )
    with_distance = evaluate_once(
        candidates, distance=F.levenshtein("text", "phrase", max_distance)
    )
    return with_distance.filter(F.col("distance").between(0, max_distance))


def _split_into_blocks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into overlapping blocks, because seeking to a character position is linear in its offset."""
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(stride))
    blocks = texts.select("text_id", "text", F.explode(starts).alias("block"))
    return blocks.withColumn(
        "text", F.col("text").substr(F.col("block"), F.lit(stride + overlap))
    )


def _choose_anchor_widths(min_phrase_length: int) -> list[int]:
    """Choose a few prefix widths so that every phrase has one that is selective or at least half its length."""
    widths = [min(min_phrase_length, 2 * _SELECTIVE_WIDTH)]
    while widths[-1] < _SELECTIVE_WIDTH:
        widths.append(2 * widths[-1])
    return widths


def _bucket_phrases(phrase_index: DataFrame, max_distance: int) -> DataFrame:
    """Assign each phrase to one sub-bucket per segment of its remainder (``rest``)."""
    segments = phrase_index.withColumn(
        "segment", F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    )
    start, width = _segment_bounds(F.length("rest"), max_distance)
    return segments.select("phrase", *_extract_segment(start, width))


def _bucket_texts(probes: DataFrame, max_distance: int) -> DataFrame:
    """Assign each text to every sub-bucket that could hold a matching phrase with a remainder of length ``size``.

    At least one unchanged segment has no more edits than segments before it, and likewise
    after it. This bounds its shift relative to both ends of the string.
    """
    shifts_by_length_diff = [
        [
            {"segment": segment, "shift": shift}
            for segment in range(max_distance + 1)
            for shift in range(-segment, segment + 1)
            if abs(length_diff - shift) <= max_distance - segment
        ]
        for length_diff in range(-max_distance, max_distance + 1)
    ]
    text_length = F.col("length")
    phrase_length = F.col("size")
    allowed_shifts = nested_literal(
        shifts_by_length_diff, "array<array<struct<segment:int,shift:int>>>"
    )[text_length - phrase_length + max_distance]
    start, width = _segment_bounds(phrase_length, max_distance)
    start += F.col("shift")
    return (
        probes.withColumn("length", F.length("rest"))
        .select("*", F.inline(allowed_shifts))
        .filter((start >= 0) & (start + width <= text_length))
        .select(
            "text",
            (phrase_length - width).alias("size"),
            *_extract_segment(start, width),
        )
    )


def _segment_bounds(length: Column, max_distance: int) -> tuple[Column, Column]:
    """Return the offset and width of ``segment`` when a string of ``length`` characters is split evenly."""
    start, end = (
        F.floor((F.col("segment") + edge) * length / (max_distance + 1)).cast("int")
        for edge in (0, 1)
    )
    return start, end - start


def _extract_segment(start: Column, width: Column) -> tuple[Column, Column]:
    """Return the ``bucket`` hash for a segment of ``rest``, and ``rest`` with that segment removed."""
    remainder = F.col("rest")
    bucket = F.xxhash64("bucket", "segment", remainder.substr(start + 1, width))
    return bucket.alias("bucket"), F.concat(
        F.left(remainder, start), F.substr(remainder, start + width + 1)
    ).alias("rest")
