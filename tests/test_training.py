"""End-to-end tests of the training and screening jobs, run on raw extracts and evaluated on held-out patients."""

import numpy as np
import pandas as pd
import pytest

from glomera import Settings, Training
from glomera.models.boosting import EgfrModel
from glomera.plans import incremental, screening, training
from glomera.sources import files
from glomera.sources.store import VersionedFolder
from glomera.sources.workspace import materialize
from glomera.study import Study
from tests.support import assert_same_rows, run_definition

KEYS = ["patient", "g_entry", "target"]
FAST_SETTINGS = Settings(training=Training(trees=3))


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def patient_weighted_rmse(pdf: pd.DataFrame, prediction) -> float:
    """Return the root mean squared error with each patient weighted equally."""
    return ((pdf.target - prediction) ** 2).groupby(pdf.patient).mean().mean() ** 0.5


@pytest.fixture(scope="module")
def training_rows(medium_source):
    return run_definition(medium_source, "training_features")


@pytest.fixture(scope="module")
def trained(spark, medium_source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trained")
    return training.egfr_model_train(spark, medium_source, str(output_dir)), output_dir


def test_model_beats_mean_baseline_on_held_out_patients(
    spark, medium_source, training_rows, trained
):
    scored_df, _ = trained
    assert_same_rows(scored_df.select(KEYS), training_rows.select(KEYS))
    assert_same_rows(
        scored_df.drop("prediction"), training.validation_split(spark, medium_source)
    )
    pdf = to_pandas(scored_df)
    val_pdf = pdf[pdf.is_validation]
    train_mean = pdf[~pdf.is_validation].target.mean()
    assert pdf.groupby("patient").is_validation.nunique().max() == 1
    assert patient_weighted_rmse(
        val_pdf, val_pdf.prediction
    ) < 0.8 * patient_weighted_rmse(val_pdf, train_mean)


def test_saved_model_reproduces_predictions(spark, medium_source, trained):
    scored_df, output_dir = trained
    model = EgfrModel.load(
        spark, VersionedFolder(spark, str(output_dir / "validated_model")).latest().path
    )
    rescored_df = model.score(Study(spark, medium_source).training_rows)
    assert_same_rows(
        rescored_df.select(*KEYS, "prediction"), scored_df.drop("is_validation")
    )


def test_validation_curve_ends_at_trained_model_rmse(spark, medium_source, trained):
    curve = to_pandas(training.validation_curve(spark, medium_source))
    scored_pdf = to_pandas(trained[0])
    rmse_by_split = ((scored_pdf.prediction - scored_pdf.target) ** 2).groupby(
        scored_pdf.is_validation
    ).mean() ** 0.5
    assert list(curve.n_trees) == list(range(1, 21))
    assert list(curve.iloc[-1][["train_rmse", "validation_rmse"]]) == pytest.approx(
        list(rmse_by_split)
    )
    assert curve.train_rmse.is_monotonic_decreasing
    assert list(curve.index[curve.is_best]) == [curve.validation_rmse.idxmin()]


def test_shap_values_are_additive_and_determine_feature_importance(
    spark, medium_source, training_rows
):
    shap_pdf = to_pandas(training.egfr_model_shap(spark, medium_source))
    phi = pd.DataFrame(
        [
            {item["feature"]: item["phi"] for item in row}
            for row in shap_pdf.contributions
        ]
    )
    assert len(shap_pdf) == len(training_rows) and list(phi) == sorted(phi)
    assert np.allclose(
        shap_pdf.base_value, shap_pdf.prediction.mean(), rtol=0, atol=1e-9
    )
    assert np.allclose(
        shap_pdf.base_value + phi.sum(axis=1), shap_pdf.prediction, rtol=0, atol=1e-9
    )

    importance_df = training.egfr_model_importance(spark, medium_source)
    labels = run_definition(medium_source, "feature_labels").drop_columns("feature_no")
    assert_same_rows(importance_df.select("feature", "label"), labels)
    ranking = (
        to_pandas(importance_df).sort_values("importance_rank").set_index("feature")
    )
    assert list(ranking.importance_rank) == list(range(1, len(ranking) + 1))
    assert ranking.mean_abs_phi.is_monotonic_decreasing and "3086" in ranking.index[:5]
    assert np.allclose(
        ranking.mean_abs_phi, phi.abs().mean().reindex(ranking.index, fill_value=0)
    )


def test_elimination_keeps_twenty_features_including_strongest_predictor(
    spark, medium_source
):
    selection = to_pandas(training.feature_elimination(spark, medium_source)).set_index(
        "feature"
    )
    n_to_drop = len(run_definition(medium_source, "feature_labels")) - 20
    assert [(selection.dropped_at <= step).sum() for step in (1, 2, 3)] == [
        n_to_drop // 3,
        n_to_drop * 2 // 3,
        n_to_drop,
    ]
    assert selection.dropped_at.isna().sum() == 20 and pd.isna(
        selection.dropped_at["3086"]
    )


def test_backtest_beats_historical_mean_baseline(spark, medium_source, training_rows):
    backtest_pdf = to_pandas(training.screening_backtest(spark, medium_source))
    features_pdf = training_rows.to_pandas()
    is_test_period = features_pdf.g_entry >= "2022-01-01"
    assert len(backtest_pdf) == is_test_period.sum()
    assert patient_weighted_rmse(
        backtest_pdf, backtest_pdf.prediction
    ) < 0.8 * patient_weighted_rmse(
        backtest_pdf, features_pdf[~is_test_period].target.mean()
    )
    for egfr, band in [
        (backtest_pdf.target, backtest_pdf.actual_band),
        (backtest_pdf.prediction, backtest_pdf.predicted_band),
    ]:
        assert (band == np.select([egfr <= 44, egfr < 60], [1, 0.5], 0)).all()


def test_dense_feature_matrix_matches_training_rows(spark, awkward_source):
    feature_names = (
        run_definition(awkward_source, "feature_labels")
        .sort_by("feature_no")["feature"]
        .to_pylist()
    )
    expected = []
    for row in run_definition(awkward_source, "training_features").to_pylist():
        values = {str(test["nclp"]): test["lab_value"] for test in row["tests"]}
        values |= {"BMI": row["bmi"], "Sex": float(row["sex"] == "M")}
        expected.append(
            (*(row[key] for key in KEYS), [values.get(name) for name in feature_names])
        )
    assert_same_rows(training.assemble_features(spark, awkward_source), expected)


def test_rollout_check_compares_saved_model_without_refitting(
    spark, medium_source, trained, monkeypatch
):
    monkeypatch.setattr(EgfrModel, "fit", pytest.fail)
    val_pdf = to_pandas(trained[0].where("is_validation"))
    model_dir = str(trained[1] / "validated_model")
    comparison_df = materialize(
        training.model_rollout_check(spark, medium_source, model_dir)
    )
    deployed_scores = run_definition(medium_source, "score_patients")
    assert_same_rows(
        comparison_df.select("patient", "deployed_prediction", "deployed_band"),
        deployed_scores,
    )
    candidate_df = screening.score_patients(spark, medium_source, model=model_dir)
    assert_same_rows(
        comparison_df.select("patient", "candidate_prediction", "candidate_band"),
        candidate_df,
    )
    assert {
        row.band_changed == (row.deployed_band != row.candidate_band)
        for row in comparison_df.collect()
    } == {True}

    study = Study(spark, medium_source)
    deployed_pdf = to_pandas(study.deployed_model.score(study.training_rows)).merge(
        val_pdf[KEYS]
    )
    expected_rmse = tuple(
        float(((pdf.prediction - pdf.target) ** 2).mean() ** 0.5)
        for pdf in (deployed_pdf, val_pdf)
    )
    assert_same_rows(
        comparison_df.select("deployed_rmse", "candidate_rmse").distinct(),
        [expected_rmse],
    )


def test_explains_selected_row_or_patient_with_saved_model(
    spark, small_source, tmp_path, monkeypatch
):
    shap_rows = (
        training.egfr_model_shap(spark, small_source, str(tmp_path), FAST_SETTINGS)
        .orderBy("target", *KEYS)
        .collect()
    )
    monkeypatch.setattr(EgfrModel, "fit", pytest.fail)
    model_dir = str(tmp_path / "final_model")
    labels = run_definition(small_source, "feature_labels").drop_columns("feature_no")
    inputs_by_key = {
        tuple(row[key] for key in KEYS): row
        for row in run_definition(small_source, "training_features").to_pylist()
    }
    for row, key in [(shap_rows[0], ()), (shap_rows[-1], shap_rows[-1][:3])]:
        steps = (
            training.explain_training_row(spark, small_source, model_dir, *key)
            .orderBy("step_no")
            .collect()
        )
        input_row = inputs_by_key[row[:3]]
        values = {str(test["nclp"]): test["lab_value"] for test in input_row["tests"]}
        values |= {"BMI": input_row["bmi"], "Sex": float(input_row["sex"] == "M")}
        assert_same_rows([(step.feature, step.label) for step in steps], labels)
        assert {step[:3] for step in steps} == {row[:3]}
        assert [step.feature_value for step in steps] == pytest.approx(
            [values.get(step.feature) for step in steps]
        )
        assert [step.phi for step in steps] == [
            dict(row.contributions).get(step.feature, 0) for step in steps
        ]
        assert steps == sorted(
            steps, key=lambda step: (-round(abs(step.phi), 9), step.feature)
        )
        assert (
            steps[-1].running_value
            == pytest.approx(row.prediction)
            == steps[-1].prediction
        )
    assert training.explain_training_row(
        spark, small_source, model_dir, patient=-1
    ).isEmpty()

    explanation_df = screening.explain_predictions(
        spark, small_source, model=model_dir, patient=row.patient
    )
    steps = explanation_df.orderBy("step_no").collect()
    assert {step.patient for step in steps} == {row.patient}
    assert steps[-1].running_value == pytest.approx(steps[-1].prediction)
    streamed_df = incremental.stream_patient_scores(
        spark, small_source, batches=1, model=model_dir
    )
    assert_same_rows(
        streamed_df.drop("last_entry"),
        screening.score_patients(spark, small_source, model=model_dir),
    )
