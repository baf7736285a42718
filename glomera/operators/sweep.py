"""Forward-fill the latest value of each item over sorted events for point-in-time lookups.

No window function tracks one value per key. The built-in alternatives need either a column per item or a row
per lookup and item, and the latter takes twice as long. Instead, Spark shuffles and sorts the events,
spilling as needed, and this module processes them one Arrow batch at a time. Only one value per item is
carried over between batches, so a whole group is never buffered in memory.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

_OBSERVATION_COLUMNS = ["item", "value", "entry"]
_POSITION_COLUMNS = ("patient", "entry")
# Event roles, in processing order for events with the same timestamp.
_STATE, _OBSERVED, _MOMENT = range(3)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sweep_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``moment`` with ``known``: its group's latest ``(item, value, entry)`` per item as of that time.

    Events with a non-null ``moment`` are point-in-time lookups; the rest are observations. ``keys`` must be integer or
    date columns. ``item`` and ``value`` may be arrays of equal length, which must be 1 for a lookup. If ``moment``
    has a ``patient`` or ``entry`` field, it must match the event's column of the same name.

    If an ``is_state`` column is present, flagged events take effect only at the next observation, and are dropped if
    another state precedes it. In that mode, states and observations with a null value never appear in ``known``.
    """
    schema = (
        explode_events(events)
        .select("moment", F.array(F.struct(*_OBSERVATION_COLUMNS)).alias("known"))
        .schema.toNullable()
    )
    has_states = "is_state" in events.columns
    is_state = F.col("is_state") if has_states else F.lit(False)
    role = (
        F.when(F.col("moment").isNotNull(), _MOMENT)
        .when(is_state, _STATE)
        .otherwise(_OBSERVED)
    )
    # Spark recomputes every column's size for each row it writes to Arrow, so pass few columns and no structs.
    shared_cols = [*keys, *_OBSERVATION_COLUMNS]
    fields = {
        name: name if name in _POSITION_COLUMNS else f"moment_{name}"
        for name in schema["moment"].dataType.names
    }
    moment_cols = (
        F.col("moment")[name].alias(column)
        for name, column in fields.items()
        if column not in shared_cols
    )
    flattened = events.select(*shared_cols, role.alias("role"), *moment_cols)
    # Sorting is fastest when the first sort key decides the comparison, so lead with a hash of the group keys.
    sort_keys = [F.xxhash64(*keys), *keys, "entry", "role", F.desc("value")]
    sweep_partition = partial(_sweep_batches, keys, fields, has_states)
    return (
        flattened.repartition(*keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(sweep_partition, schema)
    )


def has_array_items(events: DataFrame) -> bool:
    """Return whether ``item`` and ``value`` are array columns."""
    return isinstance(events.schema["item"].dataType, ArrayType)


def explode_events(events: DataFrame) -> DataFrame:
    """Explode array-valued events into one row per item and value."""
    if not has_array_items(events):
        return events
    return events.select(
        *events.drop("item", "value").columns, F.inline(F.arrays_zip("item", "value"))
    )


def _sweep_batches(
    keys: Sequence[str],
    fields: Mapping[str, str],
    has_states: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    carryover = []
    for batch in filter(
        len,
        _resolve_states(keys, batches) if has_states else map(_explode_batch, batches),
    ):
        events = pa.concat_batches([*carryover, batch])
        is_group_end = _run_end_mask(*(_to_int_array(events[key]) for key in keys))
        group_ids = np.cumsum(is_group_end) - is_group_end
        item_ids = _to_int_array(events["item"])
        is_moment = events["role"].to_numpy() == _MOMENT
        moment_cumsum = np.cumsum(is_moment)

        # An observation applies to all lookups until the next observation of the same item, or the end of its group.
        obs_indices = np.flatnonzero(~is_moment)
        obs_indices = obs_indices[
            np.lexsort((item_ids[obs_indices], group_ids[obs_indices]))
        ]
        is_latest = _run_end_mask(group_ids[obs_indices], item_ids[obs_indices])
        start = moment_cumsum[obs_indices]
        stop = np.where(
            is_latest,
            moment_cumsum[is_group_end][group_ids[obs_indices]],
            np.roll(start, -1),
        )
        n_moments = stop - start
        moment_indices = np.arange(n_moments.sum()) + np.repeat(
            stop - np.cumsum(n_moments), n_moments
        )

        obs_by_moment = np.repeat(obs_indices, n_moments)[
            np.argsort(moment_indices, kind="stable")
        ]
        offsets = np.append(
            0, np.cumsum(np.bincount(moment_indices, minlength=moment_cumsum[-1]))
        )
        latest_values = pa.ListArray.from_arrays(
            offsets,
            events.select(_OBSERVATION_COLUMNS).take(obs_by_moment).to_struct_array(),
        )
        moments = pa.record_batch(
            {name: events[column] for name, column in fields.items()}
        ).filter(is_moment)
        yield pa.record_batch(
            {"moment": moments.to_struct_array(), "known": latest_values}
        )
        carryover = [
            events.take(
                obs_indices[is_latest & (group_ids[obs_indices] == group_ids[-1])]
            )
        ]


def _resolve_states(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Defer each state to the next observation in its group, dropping superseded states and null-valued updates."""
    pending_state = []
    for batch in filter(len, batches):
        events = pa.concat_batches([*pending_state, batch])
        is_group_end = _run_end_mask(*(_to_int_array(events[key]) for key in keys))
        group_ids = np.cumsum(is_group_end) - is_group_end
        is_moment, is_state = (
            events["role"].to_numpy() == role for role in (_MOMENT, _STATE)
        )
        has_value = events["value"].is_valid().to_numpy(zero_copy_only=False)
        update_indices = np.flatnonzero(~is_moment)
        prev_indices = update_indices[:-1]
        next_indices = update_indices[1:]
        is_applied = (
            is_state[prev_indices]
            & has_value[prev_indices]
            & ~is_state[next_indices]
            & (group_ids[prev_indices] == group_ids[next_indices])
        )
        output_indices = np.flatnonzero(is_moment | (has_value & ~is_state))
        yield events.take(
            np.insert(
                output_indices,
                np.searchsorted(output_indices, next_indices[is_applied]),
                prev_indices[is_applied],
            )
        )
        pending_state = [
            events.slice(index, 1) for index in update_indices[-1:] if is_state[index]
        ]


def _explode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Explode ``item`` and ``value`` into one row per element if they are list columns."""
    if not pa.types.is_nested(batch["item"].type):
        return batch
    parent_rows = batch.drop_columns(["item", "value"]).take(
        pc.list_parent_indices(batch["item"])
    )
    return parent_rows.append_column("item", batch["item"].flatten()).append_column(
        "value", batch["value"].flatten()
    )


def _to_int_array(column: pa.Array) -> np.ndarray:
    """Convert an integer or date column to int64, mapping nulls to the minimum value so they sort first."""
    int_column = column.view(pa.int32()) if pa.types.is_date32(column.type) else column
    return int_column.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()


def _run_end_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the last row of each run of equal rows."""
    is_run_end = np.ones(len(columns[0]), dtype=bool)
    is_run_end[:-1] = np.any([column[:-1] != column[1:] for column in columns], axis=0)
    return is_run_end
