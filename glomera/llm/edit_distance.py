"""Bounded edit distance as a Spark SQL expression, using the banded form of Myers' bit-parallel algorithm (Hyyrö, 2003)."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_EDITS = 30


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the character-level Levenshtein distance between two strings, capped at ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"the band of 2 * limit + 1 diagonals must fit one word, so limit lies from 0 to {MAX_EDITS}"
        )

    def strip_common_prefix(pair: Column) -> Column:
        return let(
            _common_affix_length(F.left, pair),
            lambda size: F.transform(pair, lambda text: F.substr(text, size + 1)),
        )

    def strip_common_suffix(pair: Column) -> Column:
        suffix_length = _common_affix_length(F.right, pair)
        return let(
            suffix_length,
            lambda size: F.transform(
                pair, lambda text: F.left(text, F.length(text) - size)
            ),
        )

    stripped_pair = let(
        let(F.array(left, right), strip_common_prefix), strip_common_suffix
    )
    char_arrays = F.transform(
        stripped_pair, lambda text: F.array_remove(F.split(text, ""), "")
    )
    distance = let(
        char_arrays, lambda pair: _banded_distance(pair[0], pair[1], max_edits)
    )
    return F.when(
        F.abs(F.length(left) - F.length(right)) > max_edits, max_edits + 1
    ).otherwise(distance)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _common_affix_length(
    affix_fn: Callable[[Column, Column], Column], pair: Column
) -> Column:
    """Find the length of the common prefix (``F.left``) or suffix (``F.right``) of two strings by binary search."""

    def binary_search(max_length: Column) -> Column:
        def try_set_bit(length: Column, bit: Column) -> Column:
            candidate = length + F.call_function("shiftleft", F.lit(1), bit)
            return F.when(
                (candidate <= max_length)
                & (affix_fn(pair[0], candidate) == affix_fn(pair[1], candidate)),
                candidate,
            ).otherwise(length)

        return F.aggregate(
            F.sequence(
                F.floor(F.log2(max_length + 1.5)).cast("int"), F.lit(0), F.lit(-1)
            ),
            F.lit(0),
            try_set_bit,
        )

    return let(F.least(F.length(pair[0]), F.length(pair[1])), binary_search)


def _banded_distance(row_chars: Column, col_chars: Column, max_edits: int) -> Column:
    """Compute the banded edit distance column by column. In column j, bit k represents row j - max_edits + k.

    ``up`` and ``down`` are bit vectors of the positive and negative vertical deltas. ``cost`` tracks the diagonal
    that ends in the last cell. It never decreases, so the remaining columns are skipped once it exceeds ``max_edits``.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    length_diff = F.size(row_chars) - F.size(col_chars)

    def invert(bits: Column) -> Column:
        return bits.bitwiseXOR(band_mask)

    def process_column(state: Column, col_index: Column) -> Column:
        up, down = state["up"], state["down"]

        def compute_diagonal_zero(matches: Column) -> Column:
            return (
                (matches.bitwiseAND(up) + up)
                .bitwiseXOR(up)
                .bitwiseOR(matches)
                .bitwiseOR(down)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = down.bitwiseOR(invert(diagonal_zero.bitwiseOR(up)))
            horizontal_neg = diagonal_zero.bitwiseAND(up)
            shifted = F.shiftright(diagonal_zero, 1)
            cost = state["cost"] + 1 - F.getbit(diagonal_zero, max_edits + length_diff)
            return _build_state_struct(
                horizontal_neg.bitwiseOR(invert(shifted.bitwiseOR(horizontal_pos))),
                shifted.bitwiseAND(horizontal_pos),
                cost,
            )

        match_bits = (
            F.when(
                F.get(row_chars, col_index - max_edits + bit) == col_chars[col_index],
                2**bit,
            )
            .otherwise(0)
            .cast("long")
            for bit in range(2 * max_edits + 1)
        )
        next_state = let(
            let(reduce(operator.add, match_bits), compute_diagonal_zero),
            compute_next_state,
        )
        return F.when(
            (state["cost"] > max_edits) | (col_index == F.size(col_chars)), state
        ).otherwise(next_state)

    # Padding rows above the matrix start with a vertical delta of -1, and real rows with +1.
    padding_mask = 2**max_edits - 1
    initial_state = _build_state_struct(
        F.lit(band_mask - padding_mask), F.lit(padding_mask), F.abs(length_diff)
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(col_chars)), initial_state, process_column
    )["cost"]


def _build_state_struct(up: Column, down: Column, cost: Column) -> Column:
    return F.struct(
        up.cast("long").alias("up"),
        down.cast("long").alias("down"),
        cost.cast("int").alias("cost"),
    )
