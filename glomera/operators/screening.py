"""Screening alerts and per-patient reports for doctors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glomera.functions.clinical import risk_band
from glomera.functions.model_input import SEX
from glomera.functions.values import nested_literal
from glomera.operators.relational import aggregate_to_rows
from glomera.settings import DEFAULTS, Settings

REPORT_COLUMNS = (
    "patient",
    "prediction",
    "risk_band",
    "recommend",
    "risk_diseases",
    "was_diagnosed",
    "last_entry",
    "last_egfr",
    "top_features",
)
_OPENING_SENTENCES = {
    "known_ckd": "Please check that the monitoring of this patient's kidney function is up to date.",
    "low_measured": (
        "Please follow up this patient's low measured kidney function: repeat the eGFR, test urine albumin "
        "and consider the diagnosis of chronic kidney disease."
    ),
    "test": "Please send this patient for a kidney test (eGFR and urine albumin).",
    "none": "The screening gives no reason for an additional kidney test.",
}
_EFFECT_PHRASES = {
    "raises": "raises the estimate",
    "lowers": "lowers the estimate",
    "neutral": "does not move the estimate",
}


def add_risk_band(scored: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add a ``risk_band`` column derived from ``prediction``."""
    return scored.withColumn("risk_band", risk_band(F.col("prediction"), settings))


def build_screening_alerts(
    scores: DataFrame, profiles: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend a kidney test for patients with a low predicted eGFR or a diagnosed risk disease.

    Both inputs have one row per patient. The result includes every patient with a score or a risk disease.
    """
    low_prediction = (F.col("prediction") < settings.low_egfr).eqNullSafe(True)
    risk_diseases = F.coalesce("risk_diseases", F.array())
    has_risk_disease = F.size(risk_diseases) > 0
    screened = scores.join(profiles, "patient", "full").filter(
        F.col("prediction").isNotNull() | has_risk_disease
    )
    return screened.select(
        *scores.columns,
        low_prediction.alias("low_prediction"),
        risk_diseases.alias("risk_diseases"),
        (low_prediction | has_risk_disease).alias("recommend"),
        F.col("has_ckd").eqNullSafe(True).cast("int").alias("was_diagnosed"),
    )


def compute_threshold_curve(
    scored: DataFrame, thresholds: Sequence[float], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute classification metrics per threshold, using ``prediction < threshold`` to detect a low ``target``."""
    is_low = F.col("target") < settings.low_egfr

    def build_metrics(threshold: float) -> Column:
        is_flagged = F.col("prediction") < threshold
        n_flagged = F.count_if(is_flagged)
        n_true_positives = F.count_if(is_flagged & is_low)
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            n_flagged.alias("n_flagged"),
            n_true_positives.alias("n_found"),
            F.try_divide(n_true_positives, F.count_if(is_low)).alias("sensitivity"),
            (1 - F.try_divide(n_flagged - n_true_positives, F.count_if(~is_low))).alias(
                "specificity"
            ),
            F.try_divide(n_true_positives, n_flagged).alias("hit_rate"),
        )

    return aggregate_to_rows(scored, map(build_metrics, thresholds))


def build_explained_alerts(
    explained: DataFrame,
    factors: Column,
    profiles: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extend :func:`build_screening_alerts` with ``factors`` and their labels (``top_features``), empty if unscored."""
    alerts = build_screening_alerts(
        explained.select("patient", "prediction", factors.alias("factors")),
        profiles,
        settings,
    )
    factors_or_empty = F.coalesce("factors", F.array())
    return alerts.withColumns(
        {"factors": factors_or_empty, "top_features": factors_or_empty.label}
    )


def patient_report(
    alerts: DataFrame, status: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the predicted risk band, last measured eGFR and ``advice`` to the output of :func:`build_explained_alerts`.

    Measurements take precedence over predictions: undiagnosed patients whose last eGFR is low always get advice.
    """
    advice = (
        F.when(F.col("was_diagnosed") == 1, "known_ckd")
        .when(F.col("last_egfr") < settings.low_egfr, "low_measured")
        .when(F.col("recommend"), "test")
        .otherwise("none")
    )
    joined = add_risk_band(alerts, settings).join(status, "patient", "left")
    return joined.select(*REPORT_COLUMNS, advice.alias("advice"), "factors")


def render_report_texts(reports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Render each :func:`patient_report` row as plain-language text with the advice and its rationale."""
    threshold = f"{settings.low_egfr:g} ml/min"
    interpretation = (
        F.when(F.col("risk_band") == 1, "markedly reduced kidney function")
        .when(F.col("risk_band") > 0, "moderately reduced kidney function")
        .otherwise(f"kidney function at or above the threshold of {threshold}")
    )
    estimate_text = F.concat(
        F.lit("From other lab results, BMI and sex, the model estimates an eGFR of "),
        _format_egfr(F.col("prediction")),
        F.lit(", which points to "),
        interpretation,
        F.lit(". This is an estimate, not a measurement."),
    )
    measurement_text = F.concat(
        F.lit("The last measured eGFR was "),
        _format_egfr(F.col("last_egfr")),
        F.lit(" on "),
        F.col("last_entry").cast("date").cast("string"),
        F.lit("."),
    )
    sentences = [
        nested_literal(_OPENING_SENTENCES, "map<string,string>")[F.col("advice")],
        F.coalesce(
            measurement_text, F.lit("The screening found no usable eGFR measurement.")
        ),
        F.coalesce(
            estimate_text,
            F.lit(
                "The model gives no estimate, because lab results or the sex are not on record."
            ),
        ),
        _format_list_sentence(
            "What moved it most:\n%s", F.transform("factors", _format_factor_line), "\n"
        ),
        _format_list_sentence(
            "Diagnosed causes of kidney disease, which always call for a test: %s.",
            F.col("risk_diseases"),
            ", ",
        ),
        F.when(
            F.col("was_diagnosed") == 1,
            "Chronic kidney disease is mentioned in the reports.",
        ).otherwise("No diagnosis of chronic kidney disease is on record."),
        F.lit(
            f"An eGFR that stays below {threshold} for three months means chronic kidney disease. "
            "It causes no symptoms for years and is therefore often missed."
        ),
    ]
    return reports.select(
        "patient",
        "recommend",
        "advice",
        F.concat_ws("\n", *sentences).alias("report_text"),
    )


def _format_egfr(egfr: Column) -> Column:
    """Format an eGFR floored to one decimal, so a value just below a threshold is not rounded up to it."""
    return F.concat(
        F.floor(egfr.try_cast("decimal(30,6)"), 1).cast("string"), F.lit(" ml/min")
    )


def _format_factor_line(factor: Column) -> Column:
    value = factor.feature_value
    date_text = factor.observed_at.cast("date").cast("string")
    value_text = (
        F.when(F.abs(value) >= 1, F.round(value, 3)).otherwise(value).cast("string")
    )
    finding = (
        F.when(factor.feature == SEX, F.when(value == 1, "male").otherwise("not male"))
        .when(value.isNull(), "not measured")
        .otherwise(F.concat_ws(" on ", value_text, date_text))
    )
    effect = nested_literal(_EFFECT_PHRASES, "map<string,string>")[factor.direction]
    return F.format_string("- %s, %s, %s.", factor.label, finding, effect)


def _format_list_sentence(template: str, items: Column, separator: str) -> Column:
    return F.when(
        F.size(items) > 0, F.format_string(template, F.array_join(items, separator))
    )
