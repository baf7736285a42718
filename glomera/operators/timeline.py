"""Time-ordered operations on patient histories: running totals and as-of joins.

All operations sort rather than join each row to its full history. A non-skewed patient's history is
sorted in a single partition. A skewed (``crowded``) patient, such as the catch-all id for unidentified
persons, is partitioned by calendar day across tasks, and each day is seeded with an aggregate of the
preceding days. Timestamps have second precision, so one day of a deduplicated series is bounded regardless
of table size, and the number of daily aggregates is bounded by the date range.

Every input has a non-null ``patient`` column and an ``entry`` timestamp column.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glomera.operators.sweep import has_array_items, sweep_events, explode_events
from glomera.sources.workspace import materialize

_MAX_LISTED_PATIENTS = 1_000
_OBSERVED_COLUMNS = ("item", "value")

AggregateFn = Callable[[str], Column]


@dataclass(frozen=True)
class Crowded:
    """Skewed patient keys, whose history is too large for one task; ``None`` treats all patients as skewed."""

    patients: tuple[int, ...] | None

    @classmethod
    def find(
        cls, rows: DataFrame, max_rows: int, max_listed: int = _MAX_LISTED_PATIENTS
    ) -> "Crowded":
        """Find patients with more than ``max_rows`` rows; if more than ``max_listed`` match, treat all as skewed."""
        counts = rows.filter(F.col("patient").isNotNull()).groupBy("patient").count()
        skewed = (
            counts.filter(F.col("count") > max_rows)
            .orderBy("patient")
            .take(max_listed + 1)
        )
        return cls(
            tuple(row.patient for row in skewed) if len(skewed) <= max_listed else None
        )

    @property
    def anyone(self) -> bool:
        """Whether any patient is treated as skewed."""
        return self.patients != ()

    @property
    def includes_row(self) -> Column:
        """Predicate that is true for rows of skewed patients."""
        return (
            F.lit(True)
            if self.patients is None
            else F.col("patient").isin(*self.patients)
        )

    @property
    def keys(self) -> list[str]:
        """Partition keys for rows returned by :meth:`cut`."""
        return ["patient", "piece"] if self.anyone else ["patient"]

    def cut(self, rows: DataFrame) -> DataFrame:
        """Add the ``piece`` partition key: the date of ``entry`` for skewed patients, null otherwise."""
        return rows.withColumn(
            "piece", F.when(self.includes_row, F.col("entry").cast("date"))
        )

    def read_twice(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if there is skew, so the skewed and non-skewed branches do not each recompute it."""
        return materialize(rows) if self.anyone else rows

    def reduce(
        self, rows: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a size-bounding aggregation to skewed patients only, avoiding its shuffle for the rest."""
        if not self.anyone:
            return rows
        return aggregate(rows.filter(self.includes_row)).unionByName(
            rows.filter(~self.includes_row)
        )


ALL_SKEWED = Crowded(None)
NONE_SKEWED = Crowded(())


def add_running_totals(
    rows: DataFrame, crowded: Crowded = ALL_SKEWED, **totals: tuple[AggregateFn, Column]
) -> DataFrame:
    """Add per-patient running totals up to and including each row's timestamp.

    Each total is a pair of aggregate function and input column. The function must give the same result when
    reapplied to its own partial aggregates, as ``sum``, ``min`` and ``max`` do. Null timestamps sort first.
    """
    values = {name: value for name, (_, value) in totals.items()}
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in totals.items()}
    partitioned = crowded.cut(rows).withColumns({**values, "is_input": F.lit(True)})
    if crowded.anyone:
        prior_days = (
            Window.partitionBy("patient")
            .orderBy("piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        seed_rows = (
            partitioned.filter(crowded.includes_row)
            .groupBy("patient", "piece")
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
            .withColumns(
                {name: expr.over(prior_days) for name, expr in agg_exprs.items()}
            )
        )
        partitioned = partitioned.unionByName(seed_rows, allowMissingColumns=True)
    running_window = Window.partitionBy(*crowded.keys).orderBy("entry")
    accumulated = partitioned.withColumns(
        {name: expr.over(running_window) for name, expr in agg_exprs.items()}
    )
    return accumulated.filter("is_input").drop("piece", "is_input")


def as_of(
    rows: DataFrame, crowded: Crowded = ALL_SKEWED, **states: DataFrame
) -> DataFrame:
    """As-of join each state table, adding a struct with the patient's latest state at or before each row's timestamp.

    Each table has one row per patient and timestamp. A table without an ``entry`` column has a single
    time-invariant state per patient, which is attached without an additional shuffle of ``rows``.
    """
    merged = rows.withColumn("is_row", F.lit(True))
    for name, table in states.items():
        state = F.struct(
            *(column for column in table.columns if column not in ("patient", "entry"))
        )
        valid_from = (
            F.col("entry")
            if "entry" in table.columns
            else F.lit(None).cast("timestamp_ntz")
        )
        timestamped_state = F.struct(valid_from.alias("since"), state.alias("state"))
        state_changes = table.select(
            "patient", valid_from.alias("entry"), timestamped_state.alias(name)
        )
        merged = merged.unionByName(state_changes, allowMissingColumns=True)
    forward_filled = add_running_totals(
        merged, crowded, **{name: (F.max, F.col(name)) for name in states}
    )
    return forward_filled.filter("is_row").select(
        *rows.columns, *(F.col(f"{name}.state").alias(name) for name in states)
    )


def join_latest_values(
    query_points: DataFrame,
    observations: DataFrame,
    item_col: str,
    value_col: str,
    crowded: Crowded = ALL_SKEWED,
    states: DataFrame | None = None,
) -> DataFrame:
    """As-of join the latest value of each item to every distinct query point.

    Adds ``known``, an array of ``(item, value, observed_at)`` sorted by item. Items are integers, and null
    is a valid item. Timestamp ties resolve to the lowest value. Cost scales with input and output size,
    and the query plan does not depend on the number of items.

    If there is at most one observation per item and timestamp, ``item_col`` and ``value_col`` may be array
    columns of equal length. Observations made together are then shuffled and sorted as one row.

    Scalar observations may be combined with ``states``, which has at most one ``value_col`` value per patient and
    day, timestamped at the start of that day. Each observation then also records the current state, if non-null,
    under the null item. An observation with a null value records only the state.
    """
    observation_events = observations.select(
        "patient",
        "entry",
        F.col(item_col).alias("item"),
        F.col(value_col).alias("value"),
    )
    query_events = query_points.select(
        "patient", "entry", F.struct(*query_points.columns).alias("moment")
    )
    query_events = _align_event_schema(
        observation_events,
        query_events.withColumns(dict.fromkeys(_OBSERVED_COLUMNS, F.lit(None))),
    )
    events = observation_events.unionByName(query_events, allowMissingColumns=True)
    if states is not None:
        state_changes = states.select(
            "patient",
            "entry",
            F.col(value_col).alias("value"),
            F.lit(True).alias("is_state"),
        )
        events = events.unionByName(state_changes, allowMissingColumns=True)
    if crowded.anyone:
        events = _split_skewed_by_day(events, crowded)
    item_type, value_type = (
        explode_events(observation_events).schema[name].dataType.simpleString()
        for name in _OBSERVED_COLUMNS
    )
    known_type = f"array<struct<{item_col}:{item_type},{value_col}:{value_type},observed_at:timestamp_ntz>>"
    return sweep_events(events, crowded.keys).select(
        "moment.*", F.col("known").cast(known_type)
    )


def _split_skewed_by_day(events: DataFrame, crowded: Crowded) -> DataFrame:
    """Partition skewed patients' events by day, seeding days that have a query point with each item's prior value."""
    grouped_events = explode_events(events.filter(crowded.includes_row)).groupBy(
        *events.drop("value").columns
    )
    skewed_events = materialize(
        crowded.cut(grouped_events.agg(F.min("value").alias("value")))
    )
    if "is_state" in skewed_events.columns:
        skewed_events = _resolve_daily_states(skewed_events)
    daily_latest = skewed_events.groupBy(
        "patient", "piece", "item", F.col("moment").isNotNull().alias("is_moment")
    ).agg(F.max("entry").alias("entry"), F.max_by("value", "entry").alias("value"))
    previous_day_end = F.col("piece").cast("timestamp_ntz") - F.expr(
        "INTERVAL 1 MICROSECOND"
    )
    daily_events = daily_latest.select(
        "patient",
        F.when(F.col("is_moment"), previous_day_end)
        .otherwise(F.col("entry"))
        .alias("entry"),
        "item",
        "value",
        F.when(F.col("is_moment"), F.struct("patient", "piece")).alias("moment"),
    )
    seed_rows = sweep_events(daily_events, ["patient"]).select(
        "moment.*", F.inline("known")
    )
    seeded_events = _align_event_schema(
        events, skewed_events.unionByName(seed_rows, allowMissingColumns=True)
    )
    return seeded_events.unionByName(
        events.filter(~crowded.includes_row), allowMissingColumns=True
    )


def _resolve_daily_states(partitioned_events: DataFrame) -> DataFrame:
    """Replace state changes in day-partitioned events with the state in effect at each day's first observation."""
    is_state = F.col("is_state").isNotNull()
    is_query = F.col("moment").isNotNull()
    daily_summary = partitioned_events.groupBy("patient", "piece").agg(
        F.min(F.when(~is_state & ~is_query, F.col("entry"))).alias("entry"),
        F.bool_or(is_state).alias("changes"),
        F.max(F.when(is_state, F.col("value"))).alias("value"),
    )
    state = F.when(F.col("changes"), F.struct("piece", "value"))
    current_state = F.max(state).over(Window.partitionBy("patient").orderBy("piece"))[
        "value"
    ]
    daily_states = daily_summary.select(
        "patient", "piece", "entry", current_state.alias("value")
    ).filter(F.col("entry").isNotNull())
    events = partitioned_events.filter(~is_state).unionByName(
        daily_states, allowMissingColumns=True
    )
    return events.filter(is_query | F.col("value").isNotNull())


def _align_event_schema(reference: DataFrame, scalar_events: DataFrame) -> DataFrame:
    """Wrap the item and value of ``scalar_events`` in arrays if ``reference`` uses arrays, so they can be unioned."""
    return (
        scalar_events.withColumns({name: F.array(name) for name in _OBSERVED_COLUMNS})
        if has_array_items(reference)
        else scalar_events
    )
