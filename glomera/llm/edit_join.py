"""Find near-duplicate lines with a partition-based edit similarity join (Li et al., 2011).

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` contains at least one of them
unchanged and near its original offset. Each line therefore indexes its segments by length bucket and probes the few
substrings where such a segment could occur. Verification is a semi-join that stops at a line's first match, so
matching pairs are never enumerated.

An *entry* is one row per line and join key, with columns ``place`` (a unique, sortable line ID), ``line``,
``length``, ``key``, ``indexed`` (the key is one of the line's own segments) and ``crowded`` (the key is a hot key).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.llm.edit_distance import bounded_edit_distance, let
from glomera.operators.relational import join_attributes, get_shuffle_partitions
from glomera.sources.workspace import materialize

# Worst case is a substitution, which removes two character bigrams and adds two.
_MAX_PAIRS_PER_EDIT = 4


def with_segment_keys(lines: DataFrame, max_edits: int) -> DataFrame:
    """Add a ``keys`` array derived from ``line`` and ``length``: the line's own segments, then its other probe keys.

    Segment size depends on the length bucket, and segments are aligned to both ends of the line. At least one
    unchanged segment has no more edits on each side than there are segments on that side, which bounds its shift.
    """
    n_segments = max_edits + 1
    length = F.col("length")

    def build_keys(bucket_col: str) -> Column:
        segment_size = F.floor(F.col(bucket_col) / n_segments).cast("int")

        def hash_segment(segment: int, shift: int) -> Column:
            start = (
                segment * segment_size
                if 2 * segment < n_segments
                else length - (n_segments - segment) * segment_size
            )
            return F.xxhash64(
                bucket_col,
                F.lit(segment),
                F.substring("line", start + shift + 1, segment_size),
            )

        shifted_keys = [
            hash_segment(segment, sign * shift)
            for segment in range(n_segments)
            for shift in range(1, min(segment, max_edits - segment) + 1)
            for sign in (-1, 1)
        ]
        return F.array(
            *(hash_segment(segment, 0) for segment in range(n_segments)), *shifted_keys
        )

    def build_adjacent_bucket_keys(bucket_col: str) -> Column:
        return F.when(
            F.col(bucket_col) != F.col("own"), build_keys(bucket_col)
        ).otherwise(F.array())

    probe_lengths = {
        "own": length,
        "shorter": length - max_edits,
        "longer": length + max_edits,
    }
    bucketed = lines.withColumns(
        {
            name: _length_bucket(value, max_edits)
            for name, value in probe_lengths.items()
        }
    )
    return bucketed.withColumn(
        "keys",
        F.concat(
            build_keys("own"), *map(build_adjacent_bucket_keys, ("shorter", "longer"))
        ),
    ).drop(*probe_lengths)


def find_near_duplicate_lines(
    entries: DataFrame, max_edits: int, lane_lines: int
) -> DataFrame:
    """Return the ``place`` of every line within ``max_edits`` of an earlier line. The result may contain duplicates.

    Lines with a hot key are first compared with the earliest line for that key, which resolves a group of true near
    duplicates in linear time. The rest are split by a secondary blocking key that also has no false negatives.
    Lines that still share both keys are salted into buckets of about ``lane_lines`` to spread them across tasks,
    where a 64-bit signature filters out nearly all non-matches.
    """
    cold_entries = entries.filter("NOT crowded")
    hot_entries = entries.filter("crowded")
    earliest = F.min(F.struct("place", "line", "length")).alias("leader")
    earliest_per_key = (
        hot_entries.filter("indexed")
        .groupBy("key")
        .agg(earliest)
        .select("key", "leader.*")
    )
    matched = materialize(
        _filter_with_earlier_match(
            cold_entries, cold_entries.filter("indexed"), max_edits
        )
        .union(_filter_with_earlier_match(hot_entries, earliest_per_key, max_edits))
        .distinct()
    )
    unmatched = materialize(hot_entries.join(matched, "place", "left_anti"))
    if unmatched.isEmpty():
        return matched
    candidates = join_attributes(
        hot_entries.filter("indexed"),
        unmatched.select("key").distinct(),
        ["key"],
        "left_semi",
    )
    probes = _refine_keys_by_character_class(unmatched, max_edits)
    index = materialize(_refine_keys_by_character_class(candidates, max_edits))
    parity_filter = (
        F.bit_count(F.col("parity").bitwiseXOR(F.col("other.parity")))
        <= _MAX_PAIRS_PER_EDIT * max_edits
    )
    return matched.union(
        _filter_with_earlier_match(
            *_salt_join_keys(probes, index, lane_lines), max_edits, parity_filter
        )
    )


def _length_bucket(length: Column, max_edits: int) -> Column:
    """Round the length down to three significant bits, keeping every bucket wider than ``max_edits``."""
    length = F.greatest(length, F.lit(0))
    step_bits = F.greatest(
        F.floor(F.log2(length + 0.5)) - 2, F.lit(max_edits.bit_length())
    )
    return length - length % F.pow(2, step_bits).cast("int")


def _refine_keys_by_character_class(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split the alphabet into classes and build ``keys`` by hashing ``key`` with the line's characters in each class.

    An edit affects at most two classes, so near duplicates match on at least one, regardless of how much text they
    share with other lines. ``parity`` is a 64-bit signature in which each character bigram flips one bit, so the
    signatures of near duplicates have a small Hamming distance.
    """
    n_classes = 2 * max_edits + 1

    def build_keys(code_points: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(n_classes - 1)),
            lambda class_id: F.xxhash64(
                "key",
                class_id,
                F.filter(
                    code_points, lambda code_point: code_point % n_classes == class_id
                ),
            ),
        )

    def compute_parity(code_points: Column) -> Column:
        def flip_bit(bits: Column, bigram_hash: Column) -> Column:
            return bits.bitwiseXOR(
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), bigram_hash.bitwiseAND(63)
                )
            )

        bigram_hashes = F.transform(
            code_points,
            lambda code_point, i: F.hash(code_point, F.get(code_points, i + 1)),
        )
        return F.aggregate(bigram_hashes, F.lit(0).cast("long"), flip_bit)

    def build_keys_and_parity(code_points: Column) -> Column:
        return F.struct(
            build_keys(code_points).alias("keys"),
            compute_parity(code_points).alias("parity"),
        )

    code_points = F.transform(F.split("line", ""), lambda character: F.ascii(character))
    return entries.select(
        "place",
        "line",
        "length",
        F.inline(F.transform(F.array(code_points), build_keys_and_parity)),
    )


def _salt_join_keys(
    probes: DataFrame, index: DataFrame, lane_lines: int
) -> tuple[DataFrame, DataFrame]:
    """Explode and salt the join keys. Index rows get one salt per key, and probes are replicated across all salts."""
    key_counts = index.select(F.explode("keys").alias("key")).groupBy("key").count()
    n_salts = F.ceil(F.col("count") / lane_lines)

    def apply_salt(df: DataFrame, salt: Column) -> DataFrame:
        keyed = join_attributes(
            df.withColumn("key", F.explode("keys")), key_counts, ["key"]
        )
        salted = keyed.withColumn("lane", salt).withColumn(
            "key", F.xxhash64("key", "lane")
        )
        return salted.drop("keys", "count", "lane").repartition(
            get_shuffle_partitions(df), "key"
        )

    return apply_salt(probes, F.explode(F.sequence(F.lit(0), n_salts - 1))), apply_salt(
        index, F.pmod(F.hash("place"), n_salts)
    )


def _filter_with_earlier_match(
    probes: DataFrame, index: DataFrame, max_edits: int, prefilter: Column | bool = True
) -> DataFrame:
    """Return the ``place`` of each probe that has an earlier index line with the same key within ``max_edits``.

    ``prefilter`` is a cheap predicate on the probe and the ``other`` line. It must hold for every true match.
    """
    other = index.drop("indexed", "crowded").select(F.struct("*").alias("other"))
    is_candidate = (F.abs(F.col("length") - F.col("other.length")) <= max_edits) & (
        F.col("other.place") < F.col("place")
    )
    is_near_duplicate = (
        bounded_edit_distance(F.col("line"), F.col("other.line"), max_edits)
        <= max_edits
    )
    join_condition = (F.col("key") == F.col("other.key")) & F.when(
        F.lit(prefilter) & is_candidate, is_near_duplicate
    ).otherwise(False)
    return probes.join(other.hint("merge"), join_condition, "left_semi").select("place")
