"""Extracts with all the dirt that the jobs claim to withstand. Every row here is made up for the tests."""

import json
import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

from glomera.sources.schemas import EXTRACTS
from tests.support import lab_row, measurement_row, read_rows, report_row, write_source

_NON_NULLABLE_COLUMNS = {"load_date", "line_id", "exported_at"}

EDGE_CASE_NUMBERS = [
    *(
        "+.5",
        "5.",
        " 1.25 ",
        "-0",
        "1e-2",
        "1.2E+02",
        "1e999",
        "9" * 400,
        "Infinity",
        "NaN",
        "-inf",
    ),
    *(
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        "<5",
        "",
        " ",
        ".",
        "1e",
        "1 2",
        "\t1",
        "1\n",
        "１",
        None,
    ),
]
EDGE_CASE_TIMES = [
    *(
        "30.12.1899 0:00:00",
        "30.12.1899 07:05:09",
        "30.12.1899 12:30:00",
        "30.12.1899 23:59:59",
    ),
    *(
        "29.02.2020 2:30:00",
        "29.02.2021 2:30:00",
        "31.04.2020 8:00:00",
        "30.13.1899 8:00:00",
    ),
    *(
        "30.12.1899 24:00:00",
        "30.12.1899 8:60:00",
        "30.12.1899 8:00:60",
        "30.12.1899 008:00:00",
    ),
    *(
        "30.12.1899  8:00:00",
        "30.12.1899 8:00:00 ",
        "30.12.1899 8:00:00\n",
        "1.1.2020 8:00:00",
        "8:00",
        "",
        None,
    ),
]

LABS = [
    *(lab_row(1, "2021-03-28", 17339, "0.9", time=time) for time in EDGE_CASE_TIMES),
    *(
        lab_row(2, f"2020-01-{day:02d}", 3086, value)
        for day, value in enumerate(EDGE_CASE_NUMBERS, start=1)
    ),
    *(
        lab_row(2, f"2020-01-{day:02d}", 17339, value)
        for day, value in enumerate(EDGE_CASE_NUMBERS, start=1)
    ),
    # A midnight sample with two eGFR values and a duplicate test, one row of which arrives years late.
    lab_row(3, "2019-05-05", 17339, "0.5", time="30.12.1899 0:00:00"),
    lab_row(3, "2019-05-05", 17339, "1.5", time="30.12.1899 0:00:00"),
    lab_row(3, "2019-05-05", 3086, "9", time="30.12.1899 0:00:00"),
    lab_row(
        3, "2019-05-05", 3086, "4", time="30.12.1899 00:00:00", loaded="2023-02-01"
    ),
    lab_row(3, "2019-05-04", 3084, "7", time="30.12.1899 23:59:59"),
    lab_row(3, "2019-08-03", 17339, "0.99"),
    lab_row(3, "2019-09-01", 17339, "1"),
    # Weight and height in different loads, analyte synonyms, a zero height and a pair with null dates.
    lab_row(4, "2016-01-01", 20042, "99", analyte="Hmotnost"),
    lab_row(4, "2016-01-01", 20042, "100", analyte="Hmotnost"),
    lab_row(
        4, "2016-01-01", 20411, "150", analyte="výška pacienta", loaded="2022-12-01"
    ),
    lab_row(4, "2016-02-01", 20042, "80", analyte="váha pacienta", time=None),
    lab_row(4, "2016-02-01", 20411, "0", analyte="výška", time=None),
    lab_row(4, "2016-02-01", 20411, "170", analyte="výška pacienta", time=None),
    lab_row(4, None, 20042, "80", analyte="Hmotnost"),
    lab_row(4, None, 20411, "170", analyte="výška"),
    lab_row(4, "2016-03-01", 17339, "0.7"),
    # Only tests that leak the target; an eGFR in a different unit; a BMI superseded before any sample is taken.
    lab_row(5, "2022-12-20", 17339, "0.3"),
    lab_row(6, "2018-01-01", 17339, "55", unit="ml/min"),
    *(
        lab_row(7, day, 17339, "1.1")
        for day in ("2018-01-15", "2018-04-01", "2018-06-01")
    ),
    lab_row(-8, "1969-12-31", 17339, "0.8"),
    # Creatinine that spikes, recovers and spikes again, with two samples on some days.
    *(
        lab_row(
            9,
            f"2021-03-{day:02d}",
            8574,
            str(value),
            time=f"30.12.1899 {hour}:00:00",
            unit="µmol/l",
        )
        for day, values in {
            1: [80, 70],
            3: [97],
            8: [150, 300],
            15: [90],
            20: [100],
            27: [400],
            28: [60],
        }.items()
        for hour, value in enumerate(values)
    ),
]

REPORTS = [
    report_row(1, "2022-01-01", "n19: Selhání", "CHRONICKÉ ONEMOCNĚNÍ LEDVIN"),
    report_row(2, "2022-01-01", " N18: x", "lockdown"),
    report_row(3, "2019-08-03", "N19", "B12 deficit", loaded="2023-03-01"),
    report_row(4, "2016-05-31", "A00:: : a: b", ""),
    report_row(4, "2016-05-31", "Z99: ", "susp. CKD"),
    report_row(4, None, ": bez kódu", "bez kódu"),
    report_row(6, "2015-02-02", None, "nové znění"),
    report_row(7, "2022-11-11", "N19.1: nové znění", "nové znění"),
    report_row(7, "2022-11-11", "N19.1: nové znění", "nové znění"),
    report_row(7, "2022-11-11", "K1: 😀 úsměv.*", "a 😀 úsměv.* b"),
    report_row(7, "2022-11-11", "E11: x\ny", "😀😀 úsměv.*"),
    report_row(None, None, "N18.9: Ledviny", "řádek\nx\ny\t" * 400),
]

MEASUREMENTS = [
    measurement_row(1, None),
    measurement_row(2, "2020-01-03", nan, inf, -inf),
    measurement_row(2, "2020-01-03", 25.0, 81.0, None),
    measurement_row(2, "2020-01-01", 0.0, 81.0, nan),
    measurement_row(2, "2020-01-02", 25.0, -1.0, None),
    *[measurement_row(3, "2019-05-05")] * 3,
    measurement_row(3, "2019-01-01"),
    measurement_row(3, None),
    measurement_row(7, "2018-01-01", 21.0),
    measurement_row(7, "2018-02-01", 22.0),
    measurement_row(7, "2018-03-01", None),
    measurement_row(7, "2018-06-01", 24.0),
    measurement_row(-8, "1969-01-01", 0.0, 0.0, 0.0),
]

SEXES = [
    (1, "M"),
    (1, "F"),
    (2, ""),
    (3, "M"),
    (3, None),
    (4, "m"),
    (5, "F"),
    (6, None),
    (7, "Ž"),
    (-8, "U"),
]


def _make_patient(resource_id="1", **fields) -> dict:
    return {"resourceType": "Patient", "id": resource_id, **fields}


def _make_bundle(entries) -> dict:
    return {"resourceType": "Bundle", "entry": entries}


def _make_observation(**overrides) -> dict:
    return {
        "resourceType": "Observation",
        "status": "final",
        "code": {
            "coding": [
                {"system": "other", "code": "1"},
                {"system": "urn:example:nclp", "code": "17339"},
            ]
        },
        "subject": {"reference": "Patient/3"},
        "effectiveDateTime": "2022-03-27T02:30:00.75-05:00",
        "valueQuantity": {"value": 1},
        **overrides,
    }


DOCUMENTS = [
    _make_patient(
        meta={"versionId": "1", "lastUpdated": "2022-10-30T02:30:00.5+02:00"},
        name=[{"family": "DRUMELOVÁ"}],
    ),
    _make_patient(
        meta={"versionId": "2", "lastUpdated": "2022-10-30T00:15:00Z"}, name=[]
    ),
    _make_patient(
        meta={"lastUpdated": "yesterday"}, gender=None, birthDate=None, name=None
    ),
    _make_patient(
        "2",
        birthDate="2020-02-29",
        name=[{"given": None}, {"family": "Drumel", "extra": 1}],
        meta=7,
    ),
    *(_make_patient(resource_id) for resource_id in ("", None, 3, ["3"])),
    *(
        _make_patient("3", birthDate=day)
        for day in ("2021-02-29", "2020-13", "2020-1-1", 2020, "0000", "1999-12")
    ),
    *(_make_patient("4", gender=gender) for gender in ("Male", 1, ["male"])),
    *(
        _make_patient("5", name=name)
        for name in ("x", {}, ["x"], [None], [[]], [{"family": 1}], [{"given": "x"}])
    ),
    _make_patient("5", name=[{"given": ["a", 1]}]),
    _make_patient("6", telecom=[{"value": 5}]),
    _make_bundle([{}, None, 5, {"resource": None}, {"resource": _make_patient("7")}]),
    _make_bundle([{"resource": _make_bundle([{"resource": _make_patient()}])}]),
    _make_bundle({"resource": _make_patient()}),
    [_make_patient()],
    "text",
    None,
    _make_observation(),
    _make_observation(valueQuantity={"value": 0.9, "unit": "ml/s/spt"}),
    _make_observation(
        valueQuantity={"value": 0.9, "unit": "ml/s/spt"},
        subject={"reference": "Patient/7"},
    ),
    _make_observation(valueQuantity={"value": 1.5e-7, "unit": "g"}, id="o"),
    _make_observation(valueQuantity={"value": "1"}),
    _make_observation(valueQuantity={"value": True}),
    _make_observation(effectiveDateTime="2022-02-30T10:00:00Z"),
    _make_observation(subject={"reference": "Patient/" + "9" * 20}),
    _make_observation(
        code={"coding": [{"system": "urn:example:nclp", "code": "3000000000"}]}
    ),
    _make_observation(
        code={
            "coding": [
                {"system": "urn:example:nclp"},
                {"system": "urn:example:nclp", "code": "1"},
            ]
        }
    ),
]
MALFORMED_PAYLOADS = [
    json.dumps(_make_patient("9")) + suffix for suffix in (" x", "]", ",1", "{}")
] + ["", " ", "{'id': '9'}"]

TREES = [
    (1000, ["never measured"], [0.0], [0.5, 9.0], [1.0, 3.0]),
    (
        1001,
        ["Sex", "BMI", "Sex"],
        [0.5, 24.0, -1.0],
        [float(leaf) for leaf in range(8)],
        [1.0, 2.0] * 4,
    ),
]


def _generate_tied_rows(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate patient rows from a small set of dates, times and values so that every kind of tie occurs."""
    days = [
        None,
        "2021-10-02",
        "2021-12-31",
        "2021-12-31",
        "2022-01-01",
        "2022-01-01",
        "2022-04-01",
    ]
    times = [
        None,
        *(
            f"30.12.1899 {time}"
            for time in ("0:00:00", "00:00:00", "12:00:00", "23:59:59")
        ),
    ]
    lab_tests = [(17339, "", value) for value in ("0.5", "0.9", "1", "2", "x")]
    lab_tests += [
        (code, "", value) for code in (3086, 3084, 8574) for value in ("1", "9")
    ]
    body_tests = [
        (20042, "Hmotnost", "70"),
        (20042, "váha pacienta", "90"),
        (20411, "výška", "160"),
        (20411, "výška", "0"),
    ]
    texts = [
        None,
        "N18: ledviny",
        "N19: tlak",
        "I10: tlak",
        "E11: cukr",
        "ledviny",
        "tlak",
        "cukr",
        "bez CKD",
    ]
    pick = rng.choice
    rows = {"labs_all": [], "dg_from_report": [], "bmi_dataset": [], "patient_sex": []}
    for patient in range(100, 220):
        for nclp, analyte, value in rng.choices(
            lab_tests + body_tests, k=rng.randrange(25)
        ):
            time = pick(times[:2] if analyte else times)
            rows["labs_all"].append(
                lab_row(
                    patient,
                    pick(days),
                    nclp,
                    value,
                    time,
                    analyte=analyte,
                    loaded=pick(days),
                )
            )
        for _ in range(rng.randrange(5)):
            rows["dg_from_report"].append(
                report_row(patient, pick(days), pick(texts), pick(texts), pick(days))
            )
        for _ in range(rng.randrange(6)):
            values = (
                pick([None, 20.0, 35.0]),
                pick([None, 70.0, 90.0]),
                pick([None, None, 160.0]),
            )
            rows["bmi_dataset"].append(measurement_row(patient, pick(days), *values))
        rows["patient_sex"] += [
            (patient, sex) for sex in rng.choices([None, "F", "M"], k=rng.randrange(4))
        ]
    return rows


def write_edge_case_source(base_source: str, output_dir: Path) -> str:
    """Copy a source, injecting random nulls and duplicate rows, and append the edge cases above."""
    rng = random.Random(7)
    tables = {name: read_rows(base_source, name) for name in EXTRACTS}
    for name in sorted(set(EXTRACTS) - {"egfr_trees", "fhir_export"}):
        rows_with_nulls = [
            tuple(
                (
                    None
                    if column not in _NON_NULLABLE_COLUMNS and rng.random() < 0.02
                    else value
                )
                for column, value in zip(EXTRACTS[name], row)
            )
            for row in tables[name]
        ]
        tables[name] = rows_with_nulls + rng.sample(
            rows_with_nulls, len(rows_with_nulls) // 20
        )
    payloads = [json.dumps(document) for document in DOCUMENTS] + MALFORMED_PAYLOADS
    tables["fhir_export"] += [
        (-line, datetime(2022, 6, 1), text)
        for line, text in enumerate(payloads, start=1)
    ]
    tables["labs_all"] += LABS
    tables["dg_from_report"] += REPORTS
    tables["bmi_dataset"] += MEASUREMENTS
    tables["patient_sex"] += SEXES
    tables["relevant_diseases"] += [
        ("kidneys", "N18"),
        (None, "n18"),
        ("sugar again", "E11"),
    ]
    tables["egfr_trees"] += TREES
    for name, rows in _generate_tied_rows(rng).items():
        tables[name] += rows
    return write_source(output_dir, **tables)
