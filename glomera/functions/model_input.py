"""Feature expressions over a model input row, which has ``sex``, ``bmi`` and the sparse array ``tests``.

A feature name is either a test code as a decimal string, or one of the constants ``BMI`` and ``SEX``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from glomera.functions.values import nested_literal

BMI = "BMI"
SEX = "Sex"
# Outside the range of test codes, to avoid collisions.
_RESERVED_FEATURE_CODES = {BMI: 2**31, SEX: 2**31 + 1}


def is_male() -> Column:
    """Encode sex as the deployed model expects: 1 for exactly ``M``, otherwise 0."""
    return F.col("sex").eqNullSafe("M").cast("double")


def build_feature_map(sex_value: Column) -> Column:
    """Build a map from feature name to value for the row's non-null features."""
    names = F.concat(
        F.array(F.lit(BMI), F.lit(SEX)), F.col("tests.nclp").cast("array<string>")
    )
    return F.map_filter(
        F.map_from_arrays(names, _concat_feature_values(sex_value)),
        lambda _, value: value.isNotNull(),
    )


def get_feature_codes(features: Sequence[str]) -> list[int]:
    """Map feature names to the integer codes used by :func:`build_code_value_arrays`, which are faster to match."""
    return [
        (
            int(name)
            if _is_test_code(name)
            else _RESERVED_FEATURE_CODES.get(name, 2**32 + index)
        )
        for index, name in enumerate(features)
    ]


def build_code_value_arrays(sex_value: Column) -> tuple[Column, Column]:
    """Return the row's features as parallel arrays of codes and values."""
    reserved_codes = F.array(
        F.lit(_RESERVED_FEATURE_CODES[BMI]), F.lit(_RESERVED_FEATURE_CODES[SEX])
    )
    return F.concat(
        reserved_codes, F.col("tests.nclp").cast("array<bigint>")
    ), _concat_feature_values(sex_value)


def select_feature_values(features: Sequence[str], sex_value: Column) -> Column:
    """Return the row's values for the given features as an array in the same order, with null for missing ones."""
    null_values = F.array_repeat(F.lit(None).cast("double"), len(features))
    merged = F.map_zip_with(
        F.map_from_arrays(
            nested_literal(get_feature_codes(features), "array<bigint>"), null_values
        ),
        F.map_from_arrays(*build_code_value_arrays(sex_value)),
        lambda _code, _placeholder, value: value,
    )
    return F.slice(F.map_values(merged), 1, len(features))


def _concat_feature_values(sex_value: Column) -> Column:
    return F.concat(F.array(F.col("bmi"), sex_value), F.col("tests.lab_value"))


def _is_test_code(name: str) -> bool:
    return bool(re.fullmatch("0|-?[1-9][0-9]*", name)) and abs(int(name)) < 2**31
