"""Every job with a SQL definition returns the same columns and rows as that definition."""

import pytest
from glomera.cli import discover_jobs
from glomera.models.deployed import DeployedModel
from glomera.plans import sql
from tests.support import assert_matches_definition

JOBS = discover_jobs()
ORDER_DEPENDENT = (
    "lab_panels",
    "labeled_dataset",
    "labeled_dataset_as_written",
    "training_features",
    "feature_staleness",
    "lab_history_depth",
    "low_egfr_episodes",
    "patient_trace",
)


@pytest.mark.parametrize(
    "name", ["score_patients", "explain_predictions", "deployed_model_error"]
)
def test_results_match_definition_when_model_exceeds_broadcast_limit(
    spark, awkward_source, monkeypatch, name
):
    monkeypatch.setattr(DeployedModel.__init__, "__defaults__", (10_000,))
    assert_matches_definition(JOBS[name](spark, awkward_source), awkward_source, name)


@pytest.mark.parametrize(
    "name", ["egfr_trend", "fhir_patient_upsert", "latest_features"]
)
def test_results_are_independent_of_session_config(
    spark, awkward_source, configure, name
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.caseSensitive": "true",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.timestampType": "TIMESTAMP_NTZ",
        }
    )
    assert_matches_definition(JOBS[name](spark, awkward_source), awkward_source, name)
