"""Domain constants and training parameters, with default values."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Training:
    """Hyperparameters for model training and validation."""

    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.2
    bins: int = 64
    min_leaf_rows: int = 5
    validation_share: float = 0.2
    seed: int = 42
    kept_features: int = 20
    elimination_steps: int = 3


@dataclass(frozen=True)
class Settings:
    """Hospital code mappings and clinical thresholds."""

    # Lab codes (NCLP) for weight and height, and their analyte names in priority order.
    body_tests: tuple[int, ...] = (20042, 20411)
    weight_analytes: tuple[str, ...] = ("váha pacienta", "Hmotnost")
    height_analytes: tuple[str, ...] = ("výška", "výška pacienta")

    # The eGFR test code, its accepted per-second units, and its thresholds in ml/min.
    egfr_test: int = 17339
    egfr_units: tuple[str, ...] = ("ml/s/spt", "ml/s/1,73 m2")
    egfr_scale: float = 60.0
    egfr_cap: float = 100.0
    high_risk_egfr: float = 44.0
    low_egfr: float = 60.0

    # Tests that leak the eGFR target (eight filtration rates, then two creatinine tests), and other kidney markers.
    leaking_tests: tuple[int, ...] = (
        17339,
        17341,
        14845,
        18066,
        1450,
        1451,
        14691,
        8553,
        8574,
        8572,
    )
    marker_tests: tuple[int, ...] = (3086, 3084)

    # Blood creatinine tests, their accepted units (using the micro sign), and the urine albumin-to-creatinine ratio.
    creatinine_tests: tuple[int, ...] = (8574, 8572)
    creatinine_units: tuple[str, ...] = ("µmol/l", "µmol/L")
    albumin_ratio_test: int = 39101

    # Lowercase ICD-10 codes and phrases. Any match on ckd_codes or ckd_phrases is normalized to ckd_code.
    ckd_code: str = "n18"
    ckd_codes: tuple[str, ...] = ("n18", "n19")
    ckd_phrases: tuple[str, ...] = ("chronické onemocnění ledvin", "ckd")
    ckd_disease_name: str = "chronic kidney failure"
    diabetes_code: str = "e11"

    label_year: int = 2022
    label_codes: tuple[str, ...] = ("n18",)

    # Enable bug-for-bug compatibility with tables produced by legacy tooling; see glomera.plans.legacy.
    legacy: bool = False

    # The next two settings never affect results.
    # Skew threshold: a patient with more lab rows than this is processed per day.
    crowded_rows: int = 200_000
    # The output folder of preparation_run. If set, jobs read its tables instead of recomputing them,
    # after refreshing any stale tables they need.
    prepared: str | None = None

    training: Training = Training()

    @property
    def kidney_tests(self) -> tuple[int, ...]:
        """All tests whose coverage is tracked."""
        return self.leaking_tests + self.marker_tests


DEFAULTS = Settings()
