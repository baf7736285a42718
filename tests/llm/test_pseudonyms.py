"""Pseudonyms keep formats, stay valid and linked, and can be undone. All values and keys are made up for the test."""

import re
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from glomera.llm.feistel import FeistelPermutation
from glomera.llm.pseudonyms import Pseudonymiser, pseudonymise, depseudonymise
from tests.llm.support import documents
from tests.support import assert_same_rows

SECRET_KEY = b"made up for the test"
FORWARD = Pseudonymiser(SECRET_KEY)
BACKWARD = Pseudonymiser(SECRET_KEY, direction=-1)
PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
    ],
    "ssn": ["078-05-1120"],
    "phone": [
        "+1 (202) 555-0143",
        "202-555-0143",
        "+420 777 000 111",
        "(202) 555 0143",
    ],
    "ip_address": ["192.0.2.17", "203.000.113.009"],
    "email": ["Jan.Novak_7@mail3.example.com", "žofie@example.org"],
    "date": ["2020-02-29", "31.12.1999", "2001/09/09", "March 15, 2020", "4 July 1976"],
}


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 257, 1000])
def test_step_is_invertible_permutation_without_fixed_points(size):
    permutation = FeistelPermutation(SECRET_KEY, "tweak", size)
    permuted = [permutation.step(value) for value in range(size)]
    assert sorted(permuted) == list(range(size)) and all(
        new != old for old, new in enumerate(permuted)
    )
    assert [permutation.step(value, -1) for value in permuted] == list(range(size))


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in PII_VALUES.items() for value in values],
)
def test_pseudonym_is_format_preserving_valid_and_reversible(kind, value):
    text = f"see ({value}), or\n{value}."
    rewritten, pii_types = FORWARD.rewrite(text)
    assert pii_types == [kind] * 2 and value not in rewritten
    assert shape(rewritten) == shape(text) or re.search("March|July", value)
    assert BACKWARD.rewrite(rewritten) == (text, pii_types)
    assert Pseudonymiser(b"another made-up key").rewrite(text)[0] != rewritten


@given(st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_date_pseudonym_is_consistent_across_formats(day):
    pseudonym = date.fromisoformat(FORWARD.rewrite(day.isoformat())[0])
    for date_format in ("%d.%m.%Y", "%m/%d/%Y", "%Y-%m-%dT10:30:00"):
        assert FORWARD.rewrite(day.strftime(date_format))[0] == pseudonym.strftime(
            date_format
        )


def test_slash_separated_dates_do_not_collide():
    def parse_date(text):
        first, second, year = map(int, text.split("/"))
        return date(year, first, second) if first <= 12 else date(year, second, first)

    for day in (date(2020, 1, 13) + timedelta(offset) for offset in range(19)):
        rewritten = FORWARD.rewrite(day.strftime("%d/%m/%Y"))[0]
        assert parse_date(rewritten).isoformat() == FORWARD.rewrite(day.isoformat())[0]
        assert parse_date(BACKWARD.rewrite(rewritten)[0]) == day


@pytest.mark.parametrize("after", [" 100 EUR", " 2020", " IBAN"])
def test_iban_match_ends_at_country_specific_length(after):
    iban = "ES91 2100 0418 4502 0005 1332"
    rewritten, pii_types = FORWARD.rewrite(iban + after)
    assert (rewritten, pii_types) == (FORWARD.rewrite(iban)[0] + after, ["iban"])
    assert BACKWARD.rewrite(rewritten)[0] == iban + after


def test_card_and_phone_pseudonyms_are_consistent_across_formats():
    for kind, n_digits in [("card", 16), ("phone", 10)]:
        first, second = (
            re.sub(r"\D", "", FORWARD.rewrite(value)[0])[-n_digits:]
            for value in PII_VALUES[kind][:2]
        )
        assert first == second


def test_detects_valid_value_after_invalid_prefix():
    assert FORWARD.rewrite("in 2019 4111 1111 1111 1111")[1] == ["card"]


def test_invalid_and_non_pii_values_are_unchanged():
    text = "4111111111111112, DE88 3704 0044 0532 0130 00, 666-12-3456, 256.1.1.1, 1.2.3.4.5, 2021-02-29, v2.0, @me"
    assert FORWARD.rewrite(text) == (text, [])


def test_documents_round_trip_on_edge_cases(spark):
    pii_text = " and ".join(
        value for values in PII_VALUES.values() for value in values[:1]
    )
    rows = [
        (1, pii_text),
        (1, pii_text),
        (None, "filler " * 300_000 + pii_text),
        (3, "clean"),
        (4, ""),
    ]
    rewritten_df = pseudonymise(
        documents(spark, [*rows, (5, None), (6, "7" * 100_000)]), SECRET_KEY
    )
    expected_counts = [(1, 7), (1, 7), (None, 7), (3, 0), (4, 0), (5, 0), (6, 0)]
    assert_same_rows(rewritten_df.select("doc_id", "n_replaced"), expected_counts)
    assert (
        len(
            {
                row.text[-len(pii_text) :]
                for row in rewritten_df.filter("n_replaced > 0").collect()
            }
        )
        == 1
    )
    assert_same_rows(
        depseudonymise(rewritten_df, SECRET_KEY).select("doc_id", "text"),
        [*rows, (5, ""), (6, "7" * 100_000)],
    )
    assert pseudonymise(documents(spark, []), SECRET_KEY).isEmpty()
