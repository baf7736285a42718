"""Current features are computed from one row per lab test and one row per sample date."""

from glomera.operators import features
from glomera.study import Study
from tests.support import lab_row, write_source


def test_bmi_is_looked_up_once_per_patient_day_regardless_of_test_count(
    spark, tmp_path, monkeypatch
):
    days = ["2020-01-01", "2020-01-02"]
    rows = [lab_row(1, day, code, day[-1]) for day in days for code in range(1, 21)] + [
        lab_row(2, days[0], 17339, "1")
    ]
    study = Study(spark, write_source(tmp_path / "in", labs_all=rows))
    original_as_of, lookup_counts = features.as_of, []

    def spy_as_of(left_df, *args, **kwargs):
        lookup_counts.append(left_df.count())
        return original_as_of(left_df, *args, **kwargs)

    monkeypatch.setattr(features, "as_of", spy_as_of)
    patient_sex_df = spark.createDataFrame(
        [(1, "F"), (2, "M")], "patient long, sex string"
    )
    feature_rows = (
        features.current_features(study.results, study.body, patient_sex_df)
        .orderBy("patient")
        .collect()
    )
    assert [[test[:2] for test in row.tests] for row in feature_rows] == [
        [(code, 2.0) for code in range(1, 21)],
        [],
    ]
    assert lookup_counts == [3]
