"""Type-strict accessors for JSON stored as VARIANT. Unlike schema-based parsing, they tell ``"1"`` from ``1``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glomera.functions.values import from_epoch_seconds

_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def try_parse_document(payload: Column) -> Column:
    """Parse the payload as a variant, or return null unless the entire payload is exactly one JSON value.

    Spark stops parsing after the first value. To detect trailing content, the payload is wrapped in an array
    with a sentinel as the second element. The sentinel is a hash of the payload, so that a payload cannot
    contain it by accident.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), payload, F.lit(',"'), sentinel, F.lit('"]'))
    )
    validated = F.filter(
        F.array(wrapped), lambda pair: text(get_path(pair, "$[1]")) == sentinel
    )
    return get_path(F.get(validated, 0), "$[0]")


def may_contain_string(payload: Column, word: str) -> Column:
    """Prefilter that is false only if no JSON string, however escaped, can equal ``word`` (ASCII letters only)."""
    return payload.contains(f'"{word}"') | (
        payload.contains(r"\u00") & payload.rlike(r"\\u00[4-7]")
    )


def quote_numbers(payload: Column) -> Column:
    """Quote every number in well-formed JSON so that parsing preserves its original formatting."""
    return F.regexp_replace(payload, _STRING_OR_NUMBER_PATTERN, '"$1$2"')


def get_path(value: Column, path: str) -> Column:
    """Return the variant at a JSON path, or null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def get_array_elements(value: Column) -> Column:
    """Return the elements of a JSON array as variants, or null for any other type."""
    return value.try_cast("array<variant>")


def is_missing_or_null(value: Column) -> Column:
    """Check whether a field is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string. Never null."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. Never null."""
    return value.try_cast("struct<>").isNotNull()


def is_nested(value: Column) -> Column:
    """Check whether a variant is a JSON object or array. Never null."""
    return is_object(value) | get_array_elements(value).isNotNull()


def text(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(is_string(value), value.cast("string"))


def scalar_text(value: Column) -> Column:
    """Cast a JSON string, number or boolean to string, or return null for any other type."""
    return F.when(~is_nested(value), value.cast("string"))


def number(value: Column) -> Column:
    """Cast a JSON number to double, or return null for any other type."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def is_partial_date(date_text: Column) -> Column:
    """Check whether a string is a valid ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` date. Never null."""
    return date_text.try_cast("date").isNotNull() & date_text.rlike(
        r"^(?!0000)\d{4}(?:-\d\d){0,2}\z"
    )


def parse_local_timestamp(timestamp_text: Column) -> Column:
    """Parse an ISO 8601 string as a local timestamp, ignoring fractional seconds and the UTC offset."""
    pattern = rf"^({_DATETIME_PATTERN}){_FRACTION_PATTERN}{_UTC_OFFSET_PATTERN}?\z"
    return F.regexp_extract(timestamp_text, pattern, 1).try_cast("timestamp_ntz")


def parse_utc_timestamp(timestamp_text: Column) -> Column:
    """Parse an ISO 8601 instant as a ``TIMESTAMP_NTZ`` in UTC, or return null if it has no offset."""
    has_offset = timestamp_text.rlike(
        rf"^{_DATETIME_PATTERN}{_FRACTION_PATTERN}{_UTC_OFFSET_PATTERN}\z"
    )
    instant = F.when(has_offset, timestamp_text.try_cast("timestamp_ltz"))
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), from_epoch_seconds(F.lit(0))
    )
