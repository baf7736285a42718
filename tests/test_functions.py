"""Tests for column expressions against hand-computed expected values."""

import pytest
from pyspark.sql import functions as F

from glomera import Settings
from glomera.functions import clinical, diagnosis_text, values
from tests.support import parse_timestamp

LEGACY_SETTINGS = Settings(legacy=True)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(spark, configure, request):
    """Apply an expression to rows of arguments, with and without ANSI mode."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression, dtypes, *rows):
        schema = ", ".join(
            f"c{index} {dtype}" for index, dtype in enumerate(dtypes.split())
        )
        df = spark.createDataFrame(
            [row if isinstance(row, tuple) else (row,) for row in rows], schema
        )
        return [
            row[0] for row in df.select(expression(*map(F.col, df.columns))).collect()
        ]

    return evaluate_expression


def test_lab_number_parses_only_plain_finite_decimals(evaluate):
    assert evaluate(
        values.lab_number, "string", " 1.5 ", "+.5", "5.", "-2", "1.200E+02"
    ) == [1.5, 0.5, 5, -2, 120]
    invalid_inputs = (
        "1,5",
        "<5",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1d",
        "0x10",
        "1\n",
        "",
        None,
    )
    assert evaluate(values.lab_number, "string", *invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_entry_timestamp_combines_date_and_time_columns(evaluate):
    entry_date = parse_timestamp("2021-03-28").date()
    rows = [
        (entry_date, "30.12.1899 13:05:00"),
        (entry_date, "01.01.2000 12:30:00"),
        (entry_date, "30.12.1899 2:30:09"),
    ]
    assert evaluate(values.entry_timestamp, "date string", *rows) == [
        parse_timestamp("2021-03-28 13:05"),
        parse_timestamp("2021-03-28 12:30"),
        parse_timestamp("2021-03-28 02:30:09"),
    ]
    timestamps_12h = evaluate(
        lambda *columns: values.entry_timestamp(*columns, twelve_hour=True),
        "date string",
        *rows,
    )
    assert timestamps_12h == [
        parse_timestamp("2021-03-28 01:05"),
        parse_timestamp("2021-03-28 00:30"),
        parse_timestamp("2021-03-28 02:30:09"),
    ]


def test_entry_timestamp_is_null_for_invalid_input(evaluate):
    entry_date = parse_timestamp("2020-03-01").date()
    rows = [
        (entry_date, text)
        for text in ("30.02.2020 8:00:00", "30.12.1899 24:00:00", "7:30", "ř", "", None)
    ]
    assert (
        evaluate(
            values.entry_timestamp, "date string", *rows, (None, "30.12.1899 8:00:00")
        )
        == [None] * 7
    )


def test_body_mass_index(evaluate):
    rows = [(80.0, 180.0), (80.0, 0.0)]
    assert evaluate(clinical.body_mass_index, "double double", *rows) == [
        pytest.approx(24.691358),
        None,
    ]
    legacy_bmi = evaluate(
        lambda *columns: clinical.body_mass_index(*columns, LEGACY_SETTINGS),
        "double double",
        *rows,
    )
    assert legacy_bmi == [pytest.approx(44.444444), None]


def test_height_is_imputed_only_when_missing_and_inputs_are_valid(evaluate):
    rows = [
        (None, 81.0, 25.0),
        (170.0, 81.0, 25.0),
        (None, -1.0, 25.0),
        (None, 81.0, 0.0),
    ]
    assert evaluate(clinical.impute_height, "double double double", *rows) == [
        180,
        170,
        None,
        None,
    ]
    imputed_in_metres = evaluate(
        lambda *columns: clinical.impute_height(*columns, LEGACY_SETTINGS),
        "double double double",
        *rows,
    )
    assert imputed_in_metres == [1.8, 170, None, None]


def test_body_surface_area(evaluate):
    assert evaluate(clinical.bsa_du_bois, "double double", (180.0, 80.0)) == [
        pytest.approx(1.996421)
    ]
    assert evaluate(clinical.bsa_mosteller, "double double", (180.0, 80.0)) == [2.0]


def test_egfr_is_scaled_and_capped(evaluate):
    assert evaluate(clinical.egfr_per_minute, "double", 0.5, 1.0, 2.0, None) == [
        30,
        60,
        100,
        None,
    ]


def test_risk_band_boundaries(evaluate):
    egfr = (44.0, 44.5, 59.9, 60.0, None)
    assert evaluate(clinical.risk_band, "double", *egfr) == [1, 0.5, 0.5, 0, None]
    assert evaluate(
        lambda column: clinical.risk_band(column, LEGACY_SETTINGS), "double", *egfr
    ) == [1, 0.5, 0.5, 0, 0]


def test_split_diagnosis(evaluate):
    parts = evaluate(
        lambda text: F.array(*diagnosis_text.split_diagnosis(text)),
        "string",
        "A00: x: y",
        "Z00",
        ": ",
    )
    assert parts == [["A00", "x"], ["Z00", None], ["", ""]]


def test_ckd_mention_overrides_explicit_code(evaluate):
    texts = (
        "N19: x",
        "susp. CKD",
        "E11.2: DM s CKD",
        "B12 deficit",
        "kontrola",
        " I10",
        None,
    )
    codes = evaluate(
        lambda text: diagnosis_text.extract_diagnosis_code(F.lower(text)),
        "string",
        *texts,
    )
    assert codes == ["n18", "n18", "n18", "b12", None, None, None]
