"""Replace PII (personal numbers, dates and addresses) with keyed, format-preserving pseudonyms.

Each value is validated, ranked among all valid values of its format, and mapped through a keyed Feistel permutation.
As a result, pseudonyms pass the same validation, equal values get the same pseudonym in every document without a
shuffle, distinct values never collide, and anyone with the key can reverse the mapping.
"""

import math
import re
import string
from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from glomera.llm.arrays import rebatch_by_size
from glomera.llm.corpus import doc_id, valid_utf8_text
from glomera.llm.feistel import FeistelPermutation
from glomera.llm.tasks import map_batches

_MONTHS = "January February March April May June July August September October November December".split()
_FIRST_DAY = date(1900, 1, 1)
_N_DAYS = (date(2100, 1, 1) - date(1900, 1, 1)).days
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_AREAS = [area for area in range(1, 900) if area != 666]
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)

# Country codes by IBAN length (ISO 13616). The length separates an IBAN from any words or numbers that follow it.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
_KNOWN_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})(?: ?[A-Z0-9]){{{length - 2}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_GENERIC_IBAN_PATTERN = (
    r"[A-Z0-9]{15,34}|[A-Z0-9]{4}(?: [A-Z0-9]{4}){3,7}(?: [0-9]{1,3})?"
)

# Regex for each PII type. If several match at the same position, the first one listed takes precedence.
_MONTH_NAME_PATTERN = f"(?:{'|'.join(_MONTHS)})"
_PII_PATTERNS = {
    "email": r"(?<![.%+-])[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": f"(?=[A-Z]{{2}}[0-9]{{2}})(?:{_KNOWN_IBAN_PATTERN}|{_GENERIC_IBAN_PATTERN})",
    "ip_address": r"(?<![0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.[0-9])",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "card": r"[0-9]{13,19}|[0-9]{4}(?:(?: [0-9]{4}){3}|(?:-[0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})",
    "phone": (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?[0-9]{3}[ .-]|[0-9]{3}[.-][0-9]{3}[.-])[0-9]{4}"
        r"|\+[1-9][0-9]{0,2}(?: ?\([0-9]{1,4}\))?(?:[ -]?[0-9]){7,12}"
    ),
    "date": (
        r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
        rf"|[0-9]{{1,2}} {_MONTH_NAME_PATTERN} [0-9]{{4}}|{_MONTH_NAME_PATTERN} [0-9]{{1,2}}, [0-9]{{4}}"
    ),
}
_COMBINED_PII_PATTERN = "|".join(
    f"(?P<{pii_type}>{pattern})" for pii_type, pattern in _PII_PATTERNS.items()
)
_CANDIDATE_REGEX = re.compile(
    f"(?<![A-Za-z0-9])(?:{_COMBINED_PII_PATTERN})(?:(?![A-Za-z0-9])|(?=T[0-9][0-9]:))"
)
# Every PII match contains a digit or "@" and never spans lines, so lines with neither can be skipped.
_PREFILTER_REGEX = re.compile("[0-9@]")


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, pseudonymised ``text``, ``n_replaced`` and PII ``kinds`` for each row, duplicates included.

    Replaces card numbers (Luhn), IBANs (mod 97), social security numbers, phone numbers, IPv4 addresses, email
    addresses and dates from 1900 to 2099. Values that fail validation and all other text are left unchanged. Null
    text becomes an empty string. The key is sent to executors in the task closure and never appears in a query plan.
    """
    return _rewrite_documents(docs, Pseudonymiser(key))


def depseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymise`.

    Dates are restored to the same day, but zero padding may differ and slash-separated dates may become month-first.
    """
    return _rewrite_documents(docs, Pseudonymiser(key, direction=-1))


class Pseudonymiser:
    """Pseudonymise individual strings. The handler for each PII type returns None if the value is invalid."""

    def __init__(self, key: bytes, direction: int = 1):
        if not key:
            raise ValueError("the key must not be empty")
        self._key, self._direction = key, direction

    def rewrite(self, text: str) -> tuple[str, list[str]]:
        """Return the text with all valid PII values replaced, and the PII type of each replacement."""
        pii_types: list[str] = []
        lines = [
            (
                self._rewrite_line(line, pii_types)
                if _PREFILTER_REGEX.search(line)
                else line
            )
            for line in text.split("\n")
        ]
        return "\n".join(lines), pii_types

    def _rewrite_line(self, line: str, pii_types: list[str]) -> str:
        parts, last_end, search_start = [], 0, 0
        while match := _CANDIDATE_REGEX.search(line, search_start):
            pseudonym = getattr(self, f"_{match.lastgroup}")(match[0])
            if pseudonym is None:
                # A valid value may still begin inside an invalid match.
                search_start = match.start() + 1
                continue
            pii_types.append(match.lastgroup)
            parts += [line[last_end : match.start()], pseudonym]
            last_end = search_start = match.end()
        return "".join(parts) + line[last_end:]

    def _card(self, value: str) -> str | None:
        network, *account, check_digit = _extract_digits(value)
        if check_digit != _luhn_check_digit([network, *account]):
            return None
        permuted = [network, *self._move_characters(f"card {network}", account)]
        return _fill_template(
            value, str.isdigit, [*permuted, _luhn_check_digit(permuted)]
        )

    def _iban(self, value: str) -> str | None:
        country = value[:2]
        check_digits = value[2:4]
        account = value[4:].replace(" ", "")
        if check_digits != _iban_check_digits(country, account):
            return None
        permuted = "".join(self._move_characters(f"iban {country}", account))
        return _fill_template(
            value,
            str.isalnum,
            country + _iban_check_digits(country, permuted) + permuted,
        )

    def _ssn(self, value: str) -> str | None:
        permuted = self._move(
            "ssn",
            list(map(int, value.split("-"))),
            [_SSN_AREAS, range(1, 100), range(1, 10000)],
        )
        return permuted and "{:03}-{:02}-{:04}".format(*permuted)

    def _phone(self, value: str) -> str:
        """Preserve the country code prefix, so a North American number maps the same way with or without +1."""
        digits = _extract_digits(value)
        prefix_length = (
            1 if value.startswith("+1") else 2 if value.startswith("+") else 0
        )
        return _fill_template(
            value,
            str.isdigit,
            digits[:prefix_length]
            + self._move_characters("phone", digits[prefix_length:]),
        )

    def _ip_address(self, value: str) -> str | None:
        octets = value.split(".")
        domains = [_OCTETS_BY_WIDTH[len(str(int(octet)))] for octet in octets]
        permuted = self._move("ip address", list(map(int, octets)), domains)
        return permuted and ".".join(
            str(number).zfill(len(octet)) for number, octet in zip(permuted, octets)
        )

    def _email(self, value: str) -> str:
        """Replace ASCII letters and digits before the last dot. Case is preserved and does not affect the mapping."""
        address, dot, tld = value.rpartition(".")
        original = list(filter(_is_ascii_alnum, address))
        permuted = self._move_characters(
            "email", [character.lower() for character in original]
        )
        case_restored = [
            new.upper() if old.isupper() else new
            for old, new in zip(original, permuted)
        ]
        return _fill_template(address, _is_ascii_alnum, case_restored) + dot + tld

    def _date(self, value: str) -> str | None:
        """Map a date to the same day in every format. Ambiguous slash-separated dates are parsed as month-first."""
        parts = re.split(r"(\W+)", value)
        fields = parts[::2]
        if len(fields[0]) == 4 and fields[0].isdigit():
            order = "ymd"
        else:
            order = (
                "mdy"
                if fields[0] in _MONTHS or parts[1] == "/" and int(fields[0]) <= 12
                else "dmy"
            )
        raw_fields = dict(zip(order, fields))
        has_month_name = raw_fields["m"] in _MONTHS
        try:
            month_no = (
                _MONTHS.index(raw_fields["m"]) + 1
                if has_month_name
                else int(raw_fields["m"])
            )
            date_value = date(int(raw_fields["y"]), month_no, int(raw_fields["d"]))
        except ValueError:
            return None
        permuted = self._move(
            "date", [(date_value - _FIRST_DAY).days], [range(_N_DAYS)]
        )
        if permuted is None:
            return None
        date_value = _FIRST_DAY + timedelta(permuted[0])
        if order == "dmy" and parts[1] == "/" and date_value.day <= 12:
            # Written day-first, this would be parsed as month-first and resolve to a different date.
            order = "mdy"
        width = (
            1 + raw_fields["d"].startswith("0")
            if has_month_name
            else min(len(raw_fields["m"]), len(raw_fields["d"]))
        )
        month = (
            _MONTHS[date_value.month - 1]
            if has_month_name
            else str(date_value.month).zfill(width)
        )
        parts[::2] = [
            {
                "y": str(date_value.year),
                "m": month,
                "d": str(date_value.day).zfill(width),
            }[field]
            for field in order
        ]
        return "".join(parts)

    def _move_characters(self, tweak: str, characters: Sequence[str]) -> list[str]:
        domains = [
            next(alphabet for alphabet in _ALPHABETS if character in alphabet)
            for character in characters
        ]
        return self._move(tweak, characters, domains)

    def _move(
        self, tweak: str, fields: Sequence, domains: Sequence[Sequence]
    ) -> list | None:
        """Permute the fields as a single mixed-radix number. Return None if any field is outside its domain."""
        rank = 0
        for field, domain in zip(fields, domains):
            if field not in domain:
                return None
            rank = rank * len(domain) + domain.index(field)
        rank = FeistelPermutation(self._key, tweak, math.prod(map(len, domains))).step(
            rank, self._direction
        )
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]


def _rewrite_documents(docs: DataFrame, pseudonymiser: Pseudonymiser) -> DataFrame:
    def rewrite_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            candidate_mask = pc.match_substring_regex(
                batch["text"], _PREFILTER_REGEX.pattern
            ).to_pylist()
            rows = zip(batch["text"].to_pylist(), candidate_mask)
            texts, pii_types = zip(
                *(
                    pseudonymiser.rewrite(text) if is_candidate else (text, [])
                    for text, is_candidate in rows
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": pa.array(texts, pa.string()),
                    "n_replaced": pa.array(map(len, pii_types), pa.int64()),
                    "kinds": pa.array(
                        [sorted(set(row_types)) for row_types in pii_types],
                        pa.list_(pa.string()),
                    ),
                }
            )

    texts = docs.select(doc_id().alias("doc_id"), valid_utf8_text().alias("text"))
    return map_batches(
        texts,
        rewrite_batches,
        "doc_id long, text string, n_replaced long, kinds array<string>",
    )


def _is_ascii_alnum(character: str) -> bool:
    return character.isascii() and character.isalnum()


def _extract_digits(value: str) -> list[str]:
    return list(filter(str.isdigit, value))


def _fill_template(
    template: str, is_placeholder: Callable[[str], bool], replacements: Sequence[str]
) -> str:
    replacement_iter = iter(replacements)
    return "".join(
        next(replacement_iter) if is_placeholder(character) else character
        for character in template
    )


def _luhn_check_digit(digits: Sequence[str]) -> str:
    weighted_digits = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted_digits) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"
