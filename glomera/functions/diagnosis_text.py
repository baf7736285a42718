"""Rules for extracting ICD-10 codes from the free text of medical reports."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from glomera.settings import DEFAULTS, Settings

CODE_LENGTH = 3
_SEPARATOR = ": "
_CODE_PATTERN = "^[a-z][0-9][0-9]"


def split_diagnosis(text: Column) -> tuple[Column, Column]:
    """Split ``<code>: <description>`` into its two parts. The description is truncated at a second separator."""
    description = F.substring_index(
        F.substring_index(text, _SEPARATOR, 2), _SEPARATOR, -1
    )
    return F.substring_index(text, _SEPARATOR, 1), F.when(
        text.contains(_SEPARATOR), description
    )


def extract_code_prefix(text: Column) -> Column:
    """Return the leading characters of the text, which hold the ICD-10 category code if there is one."""
    return text.substr(1, CODE_LENGTH)


def matches_condition(
    lower_text: Column, codes: Sequence[str], phrases: Sequence[str]
) -> Column:
    """Check whether lowercase text starts with any of the codes or contains any of the phrases. Never null."""
    predicates = [lower_text.startswith(code) for code in codes] + [
        lower_text.contains(phrase) for phrase in phrases
    ]
    return lower_text.isNotNull() & reduce(or_, predicates, F.lit(False))


def extract_diagnosis_code(lower_text: Column, settings: Settings = DEFAULTS) -> Column:
    """Extract the diagnosis code from lowercase text. Any mention of CKD, even a negated one, takes precedence."""
    code = extract_code_prefix(lower_text)
    mentions_ckd = matches_condition(
        lower_text, settings.ckd_codes, settings.ckd_phrases
    )
    return F.when(mentions_ckd, settings.ckd_code).when(code.rlike(_CODE_PATTERN), code)


def normalize_code(code: Column, settings: Settings = DEFAULTS) -> Column:
    """Lowercase a dictionary code and map all CKD codes to one canonical code. Legacy mode leaves it unchanged."""
    if settings.legacy:
        return code
    lower_code = F.lower(code)
    return F.when(lower_code.isin(*settings.ckd_codes), settings.ckd_code).otherwise(
        lower_code
    )
