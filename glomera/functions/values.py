"""Parse numbers and timestamps from raw rows. Malformed input yields null and never fails the job."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for dd.MM.yyyy H:mm:ss and its most common case, the placeholder date that lab systems prepend to a time.
# Checking that case first lets most rows skip the more expensive regex and the date validation.
_ENTRY_TIME_PATTERN = r"^\d\d\.\d\d\.\d{4} (?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_COMMON_ENTRY_TIME_PATTERN = r"^30\.12\.1899 1?\d:[0-5]\d:[0-5]\d\z"
_DECIMAL_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def lab_number(text: Column) -> Column:
    """Parse a lab result as a finite double. ``1.2E+02`` is accepted, while ``1,5`` and ``<5`` yield null."""
    number = text.cast("double")
    may_overflow = (
        text.contains("E") | text.contains("e") | (F.octet_length(text) > 300)
    )
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        F.when(may_overflow, finite_or_null(number)).otherwise(number),
    )


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a ``TIMESTAMP_NTZ``."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds.try_cast(
        "interval second"
    )


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to whole seconds since the Unix epoch. Inverse of :func:`from_epoch_seconds`."""
    return F.timestamp_diff("SECOND", from_epoch_seconds(F.lit(0)), timestamp)


def entry_timestamp(
    day: Column, time_text: Column, twelve_hour: bool = False
) -> Column:
    """Combine the sample date with the time in ``time_text``, whose date part must be valid but is otherwise ignored.

    The result is a ``TIMESTAMP_NTZ``, so it is unaffected by the session time zone and daylight saving time.
    ``twelve_hour`` takes the hour modulo 12, mapping PM times to AM to match legacy tables.
    """
    date_part = F.concat_ws(
        "-", time_text.substr(7, 4), time_text.substr(4, 2), time_text.substr(1, 2)
    )
    is_valid = (
        time_text.rlike(_ENTRY_TIME_PATTERN) & date_part.try_cast("date").isNotNull()
    )
    is_parseable = time_text.rlike(_COMMON_ENTRY_TIME_PATTERN) | is_valid
    # A parseable time is pure ASCII, and indexing from the end is cheaper on bytes than on characters.
    time_bytes = time_text.cast("binary")
    hour, minute, second = (
        time_bytes.substr(start, 2).cast("string").cast("int") for start in (-8, -5, -2)
    )
    epoch_hours = F.unix_date(day).cast("long") * 24 + (
        hour % 12 if twelve_hour else hour
    )
    return F.when(
        is_parseable, from_epoch_seconds(epoch_hours * 3600 + minute * 60 + second)
    )


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal from a single JSON string, since ``lit`` would build it element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})
