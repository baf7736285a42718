"""Tests on a synthetic ward of six patients, with expected rows calculated by hand rather than with SQL.

Patient 1 has a CKD diagnosis and a low measured eGFR. Patient 2 has a low measured eGFR, no diagnosis and a normal
predicted eGFR. Patient 3 has diabetes and no lab results. Patient 4 has a low eGFR but is excluded from the cohort
because body measurements are missing. Patient 5 is healthy. Patient 6 has no recorded sex.
"""

import json
from datetime import date

import pytest

from glomera.plans import conditions, coverage, fhir, kidney, preparation, screening
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    lab_row,
    measurement_row,
    report_row,
    write_source,
)

BSA = 0.007184 * 180**0.725 * 81**0.425
LABS = [
    lab_row(1, "2020-01-01", 17339, "0.5"),
    lab_row(1, "2020-01-01", 17339, "0.5"),
    lab_row(1, "2020-03-31", 17339, "0.75"),
    lab_row(1, "2020-03-31", 3086, "12"),
    lab_row(2, "2020-01-01", 17339, "0.9"),
    lab_row(2, "2020-02-01", 17339, "1"),
    lab_row(2, "2020-03-01", 17339, "0.8"),
    lab_row(2, "2020-03-01", 3086, "10"),
    lab_row(4, "2020-01-01", 17339, "0.2"),
    lab_row(5, "2020-01-01", 17339, "2", unit="ml/s/1,73 m2"),
    lab_row(5, "2020-01-02", 17339, "<5"),
    lab_row(5, "2020-01-03", 17339, "30", unit="ml/min"),
    lab_row(6, None, 17339, "0.7"),
    lab_row(6, "2020-01-01", 17339, "1.5"),
    lab_row(None, "2020-01-01", 17339, "0.1"),
]


@pytest.fixture(scope="module")
def ward(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("ward"),
        labs_all=LABS,
        bmi_dataset=[
            measurement_row(patient, "2019-01-01") for patient in (1, 2, 5, 6)
        ],
        patient_sex=[
            (1, "M"),
            (2, "M"),
            (2, "F"),
            (3, "F"),
            (4, "M"),
            (5, "F"),
            (6, None),
        ],
        dg_from_report=[
            report_row(1, None, "N18.3: ledviny", "E11"),
            report_row(3, "2020-01-01", "E11: cukr"),
            report_row(3, "2021-01-01", "E11: cukr"),
            report_row(5, "2020-01-01", "J00: rýma"),
        ],
        relevant_diseases=[
            ("diabetes", "E11"),
            ("diabetes", "e11"),
            ("gout", "M10"),
            (None, "J00"),
        ],
        nclp_naming=[(3086, "Urea")],
        # Leaf order: low urea and not male, high urea and not male, low urea and male, high urea and male.
        egfr_trees=[
            (0, ["3086", "Sex"], [10.0, 0.5], [80.0, 50.0, 70.0, 40.0], [1.0] * 4)
        ],
    )


def test_egfr_results(spark, ward):
    results_df = preparation.egfr_results(spark, ward)
    assert_same_rows(
        results_df.select("bsa", "convert_gfr").distinct(), [(BSA, BSA / 1.73)]
    )
    expected = [
        (1, 30.0, 1.0),
        (1, 30.0, 1.0),
        (1, 45.0, 0.5),
        (2, 54.0, 0.5),
        (2, 60.0, 0.0),
        (2, 48.0, 0.5),
    ]
    expected += [(5, 100.0, 0.0), (5, None, None), (6, 42.0, 1.0), (6, 90.0, 0.0)]
    assert_same_rows(results_df.select("patient", "egfr", "risk_band"), expected)


def test_diagnosis_gap(spark, ward):
    assert_same_rows(
        kidney.diagnosis_gap(spark, ward), [(1, 1.0, 1), (0, 0.5, 1), (0, 1.0, 1)]
    )


def test_cohort_funnel(spark, ward):
    expected = [
        (1, "all", 15, 5),
        (2, "egfr", 13, 5),
        (3, "unit", 12, 5),
        (4, "bsa", 10, 4),
        (5, "readable", 8, 4),
    ]
    assert_same_rows(
        coverage.cohort_funnel(spark, ward),
        [*expected, (6, "sex", 7, 3), (7, "distinct", 6, 3)],
    )


def test_low_egfr_episodes(spark, ward):
    expected = [
        (
            1,
            parse_timestamp("2020-01-01 08:00"),
            parse_timestamp("2020-03-31 08:00"),
            2,
            30.0,
            True,
            True,
        ),
        (
            2,
            parse_timestamp("2020-01-01 08:00"),
            parse_timestamp("2020-01-01 08:00"),
            1,
            54.0,
            False,
            False,
        ),
        (
            2,
            parse_timestamp("2020-03-01 08:00"),
            parse_timestamp("2020-03-01 08:00"),
            1,
            48.0,
            False,
            True,
        ),
    ]
    assert_same_rows(kidney.low_egfr_episodes(spark, ward), expected)


def test_patient_conditions(spark, ward):
    expected = [(1, 1, 2, 1), (3, 0, 2, 1), (5, 0, 0, 0), (None, 0, 0, 1)]
    assert_same_rows(conditions.patient_conditions(spark, ward), expected)


def test_disease_odds_ratios(spark, tmp_path):
    diagnoses = (
        [("E11", "N18")] * 3
        + [("E11", None)] * 2
        + [("N18", None)]
        + [("J00", None)] * 4
    )
    report_rows = [
        report_row(patient, "2020-01-01", *codes)
        for patient, codes in enumerate(diagnoses)
    ]
    source = write_source(
        tmp_path,
        dg_from_report=report_rows * 2,
        relevant_diseases=[("diabetes", "E11"), ("gout", "M10")],
    )
    expected = [("diabetes", 3, 2, 1, 4, 6.0), ("gout", 0, 0, 4, 6, None)]
    assert_same_rows(conditions.risk_disease_odds(spark, source), expected)


def test_patient_scores_and_screening_alerts(spark, ward):
    expected_scores = [(1, 40.0, 1.0), (2, 80.0, 0.0), (4, 70.0, 0.0), (5, 80.0, 0.0)]
    assert_same_rows(screening.score_patients(spark, ward), expected_scores)
    expected_alerts = [
        (1, 40.0, True, ["diabetes"], True),
        (3, None, False, ["diabetes"], True),
    ]
    expected_alerts += [
        (2, 80.0, False, [], False),
        (4, 70.0, False, [], False),
        (5, 80.0, False, [], False),
    ]
    assert_same_rows(screening.screening_alerts(spark, ward), expected_alerts)


def test_patient_advice_and_report_texts(spark, ward):
    advice = {
        row.patient: row for row in screening.patient_advice(spark, ward).collect()
    }
    assert [advice[patient].advice for patient in range(1, 6)] == [
        "known_ckd",
        "low_measured",
        "test",
        "none",
        "none",
    ]
    assert advice[4].factors == [
        ("3086", "3086-Urea", None, None, "raises"),
        ("Sex", "Sex", 1.0, None, "lowers"),
    ]

    reports = screening.patient_report_texts(spark, ward).collect()
    report_lines = {row.patient: row.report_text.split("\n")[:-1] for row in reports}
    assert report_lines[1] == [
        "Please check that the monitoring of this patient's kidney function is up to date.",
        "The last measured eGFR was 45.0 ml/min on 2020-03-31.",
        "From other lab results, BMI and sex, the model estimates an eGFR of 40.0 ml/min, which points to markedly "
        "reduced kidney function. This is an estimate, not a measurement.",
        "What moved it most:",
        "- 3086-Urea, 12.0 on 2020-03-31, lowers the estimate.",
        "- Sex, male, lowers the estimate.",
        "Diagnosed causes of kidney disease, which always call for a test: diabetes.",
        "Chronic kidney disease is mentioned in the reports.",
    ]
    assert report_lines[2] == [
        "Please follow up this patient's low measured kidney function: repeat the eGFR, test urine albumin and "
        "consider the diagnosis of chronic kidney disease.",
        "The last measured eGFR was 48.0 ml/min on 2020-03-01.",
        "From other lab results, BMI and sex, the model estimates an eGFR of 80.0 ml/min, which points to kidney "
        "function at or above the threshold of 60 ml/min. This is an estimate, not a measurement.",
        "What moved it most:",
        "- 3086-Urea, 10.0 on 2020-03-01, raises the estimate.",
        "- Sex, not male, raises the estimate.",
        "No diagnosis of chronic kidney disease is on record.",
    ]
    assert report_lines[3] == [
        "Please send this patient for a kidney test (eGFR and urine albumin).",
        "The screening found no usable eGFR measurement.",
        "The model gives no estimate, because lab results or the sex are not on record.",
        "Diagnosed causes of kidney disease, which always call for a test: diabetes.",
        "No diagnosis of chronic kidney disease is on record.",
    ]


def test_patient_trace(spark, ward):
    expected = [
        (6, None, False, None, None, None, None, None, 1, 42.0, 1.0, BSA),
        (
            6,
            parse_timestamp("2020-01-01 08:00"),
            True,
            1,
            None,
            None,
            25.0,
            1.5,
            1,
            90.0,
            0.0,
            BSA,
        ),
    ]
    assert_same_rows(coverage.patient_trace(spark, ward, patient=6), expected)
    excluded_row = (
        4,
        parse_timestamp("2020-01-01 08:00"),
        True,
        1,
        None,
        "M",
        None,
        0.2,
        0,
        None,
        None,
        None,
    )
    assert_same_rows(coverage.patient_trace(spark, ward, patient=4), [excluded_row])
    assert coverage.patient_trace(spark, ward, patient=99).isEmpty()


def test_body_measures(spark, tmp_path):
    bmi_rows = [
        measurement_row(1, "2020-01-01", height=170.0),
        measurement_row(1, "2020-02-01", height=None),
    ]
    bmi_rows += [
        measurement_row(2, None, bmi=25.0, weight=100.0, height=None),
        measurement_row(None, "2020-01-01"),
    ]
    readings = [(20042, "Hmotnost", "99"), (20042, "váha pacienta", "64")]
    readings += [(20411, "výška", "160"), (20411, "výška", "90")]
    lab_rows = [
        lab_row(1, "2020-03-01", nclp, value, analyte=analyte)
        for nclp, analyte, value in readings
    ]
    january, february, march = (date(2020, month, 1) for month in (1, 2, 3))
    expected = [
        (1, january, 25.0, 81.0, 170.0, january),
        (1, february, 25.0, 81.0, 170.0, january),
    ]
    expected += [
        (1, march, 25.0, 64.0, 160.0, february),
        (2, None, 25.0, 100.0, 200.0, None),
    ]
    source = write_source(tmp_path, bmi_dataset=bmi_rows, labs_all=lab_rows)
    assert_same_rows(preparation.body_measures(spark, source), expected)


def test_fhir_observation_labs(spark, tmp_path):
    observation = {
        "resourceType": "Observation",
        "id": "o1",
        "status": "final",
        "code": {
            "coding": [
                {"system": "other", "code": "1"},
                {"system": "urn:example:nclp", "code": "17339"},
            ]
        },
        "subject": {"reference": "Patient/5000000000"},
        "effectiveDateTime": "2022-03-04T05:06:07.8+02:00",
        "valueQuantity": {"value": 0.5},
    }
    invalid_overrides = [
        {"status": "amended"},
        {"effectiveDateTime": "2022-03-04"},
        {"subject": {"reference": "Group/1"}},
    ]
    bundle = {
        "resourceType": "Bundle",
        "entry": [
            {"resource": observation | override}
            for override in [*invalid_overrides, {}]
        ],
    }
    source = write_source(
        tmp_path, fhir_export=[(7, parse_timestamp("2022-06-01"), json.dumps(bundle))]
    )
    expected = (
        7,
        3,
        "o1",
        5_000_000_000,
        parse_timestamp("2022-03-04 05:06:07"),
        17339,
        0.5,
        None,
    )
    assert_same_rows(fhir.fhir_observation_labs(spark, source), [expected])


def test_ckd_stage_by_guideline(spark, tmp_path):
    acr_results = [
        (2, "2020-01-01", "3", "g/mol"),
        (2, "2020-03-30", "301", "mg/g"),
        (7, "2020-01-01", "-1", "mg/g"),
    ]
    acr_results += [
        (3, "2019-01-01", "1", "mg/mmol"),
        (3, "2020-01-01", "2", "mg/mmol"),
        (3, "2020-01-01", "300", "mg/g"),
    ]
    acr_results += [
        (3, "2020-03-31", "30.1", "mg/mmol"),
        (3, "2020-04-01", "1", "mg/l"),
    ]
    urine_rows = [
        lab_row(patient, day, 39101, value, unit=unit)
        for patient, day, value, unit in acr_results
    ]
    expected = [
        (1, "G3a", "G3a", None, None, True),
        (2, "G3a", None, "A3", None, False),
    ]
    expected += [(3, None, None, "A3", "A2", True)]
    expected += [
        (patient, stage, None, None, None, False)
        for patient, stage in [(4, "G5"), (5, "G1"), (6, "G1")]
    ]
    source = write_source(tmp_path, labs_all=LABS, urine_labs=urine_rows)
    assert_same_rows(kidney.ckd_stage_by_guideline(spark, source), expected)


def test_egfr_from_creatinine(spark, tmp_path):
    samples = [
        (1, "2022-02-28", "61.88"),
        (1, "2022-03-01", "30"),
        (3, "2020-01-01", "80"),
        (4, "2020-01-01", "80"),
    ]
    samples += [
        (2, "2020-01-01", "159.12"),
        (2, "2020-01-01", "200"),
        (2, "2020-02-01", "0"),
    ]
    creatinine_rows = [
        lab_row(patient, day, 8574, value, unit="µmol/l")
        for patient, day, value in samples
    ]
    birth_dates = [("1", "2004-02-29"), ("2", "1950"), ("03", "1950"), ("4", "1950")]
    payloads = [
        json.dumps({"resourceType": "Patient", "id": patient_id, "birthDate": dob})
        for patient_id, dob in birth_dates
    ]
    source = write_source(
        tmp_path,
        labs_all=[*creatinine_rows, lab_row(4, None, 17339, None)],
        patient_sex=[(1, "F"), (2, "M"), (3, "M"), (4, "M")],
        fhir_export=[
            (line_no, parse_timestamp("2022-06-01"), payload)
            for line_no, payload in enumerate(payloads)
        ],
    )
    expected = [
        (1, parse_timestamp("2022-02-28 08:00"), 61.88, "F", 17, None, None),
        (1, parse_timestamp("2022-03-01 08:00"), 30.0, "F", 18, 100.0, 0.0),
        (
            2,
            parse_timestamp("2020-01-01 08:00"),
            159.12,
            "M",
            70,
            142 * 2**-1.2 * 0.9938**70,
            1.0,
        ),
        (3, parse_timestamp("2020-01-01 08:00"), 80.0, "M", None, None, None),
    ]
    assert_same_rows(kidney.egfr_from_creatinine(spark, source), expected)


def test_acute_kidney_injury(spark, tmp_path):
    # Creatinine by day of January: it rises by exactly the threshold for patient 1, one day outside the
    # detection window for patient 2, in two episodes for patient 3, and from a high baseline for patient 4.
    creatinine_by_patient = {
        1: {1: "100.1", 3: "126.6"},
        2: {1: "100", 4: "149", 12: "400"},
        3: {1: "60", 8: "90", 15: "180", 22: "70", 23: "210", 24: "<5"},
        4: {1: "330", 2: "360"},
    }
    lab_rows = [
        lab_row(patient, f"2020-01-{day:02}", 8574, value, unit="µmol/l")
        for patient, values_by_day in creatinine_by_patient.items()
        for day, value in values_by_day.items()
    ]
    expected = [
        (1, date(2020, 1, 3), date(2020, 1, 3), 1, 100.1, 126.6, 1),
        (3, date(2020, 1, 8), date(2020, 1, 15), 2, 60.0, 180.0, 2),
        (3, date(2020, 1, 23), date(2020, 1, 23), 1, 70.0, 210.0, 3),
        (4, date(2020, 1, 2), date(2020, 1, 2), 1, 330.0, 360.0, 3),
    ]
    assert_same_rows(
        kidney.acute_kidney_injury(
            spark, write_source(tmp_path, labs_all=lab_rows * 2)
        ),
        expected,
    )


def test_kidney_failure_risk(spark, tmp_path):
    egfr_results = [
        (1, "2019-01-01", "0.1"),
        (1, "2020-01-01", "0.5"),
        (1, "2020-01-01", "0.9"),
        (2, "2020-01-01", "0.5"),
    ]
    egfr_results += [(3, "2019-01-01", "0.5"), (3, "2020-01-01", "1")]
    acr_results = [
        ("2020-02-01", "50", "mg/mmol"),
        ("2020-02-01", "400", "mg/g"),
        ("2020-03-01", "0", "mg/g"),
    ]
    source = write_source(
        tmp_path,
        labs_all=[
            lab_row(patient, day, 17339, value) for patient, day, value in egfr_results
        ],
        urine_labs=[
            lab_row(1, day, 39101, value, unit=unit) for day, value, unit in acr_results
        ],
        patient_sex=[(1, "M"), (2, "F")],
        fhir_export=[
            (
                1,
                parse_timestamp("2022-06-01"),
                json.dumps({"resourceType": "Patient", "id": "1", "birthDate": "1950"}),
            )
        ],
    )
    scored_row, unscored_row = sorted(
        kidney.kidney_failure_risk(spark, source).collect()
    )
    assert scored_row[:7] == (
        1,
        parse_timestamp("2020-01-01 08:00"),
        30.0,
        parse_timestamp("2020-02-01 08:00"),
        442.0,
        "M",
        70,
    )
    # The log hazard is 0.0079 + 0.1075 + 0.6803 + 0.4304, so the hazard is 3.408 times the average.
    assert scored_row[7:] == pytest.approx((0.0561, 0.2004), abs=1e-4)
    assert unscored_row[:] == (
        2,
        parse_timestamp("2020-01-01 08:00"),
        30.0,
        None,
        None,
        "F",
        None,
        None,
        None,
    )


def test_patient_counts_include_total_row_for_empty_input(spark, tmp_path):
    assert_same_rows(
        coverage.approx_patient_counts(spark, write_source(tmp_path)),
        [(None, None, 0, 0)],
    )


def test_feature_labels_support_high_cardinality_test_codes(spark, tmp_path):
    source = write_source(
        tmp_path,
        labs_all=[
            lab_row(1, "2020-01-01", 100_000 + code, "1") for code in range(100_001)
        ],
    )
    assert (
        preparation.feature_labels(spark, source)
        .filter("feature = 'Sex'")
        .first()
        .feature_no
        == 100_002
    )
