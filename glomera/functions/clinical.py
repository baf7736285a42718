"""Clinical formulas. Weights are in kilograms, heights in centimetres."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from glomera.functions.values import finite_or_null
from glomera.settings import DEFAULTS, Settings

# The body surface area in square metres to which eGFR is normalised.
STANDARD_BSA = 1.73
# CKD-EPI 2021 coefficients by sex: kappa (creatinine knot in mg/dl), alpha (exponent below the knot) and sex factor.
_CKD_EPI = {"F": (0.7, -0.241, 1.012), "M": (0.9, -0.302, 1.0)}
_CREATININE_UMOL_L_PER_MG_DL = 88.4
_ADULT_AGE = 18
# Baseline kidney survival probability for patients outside North America, keyed by prediction horizon in years.
BASELINE_SURVIVAL_BY_HORIZON = {2: 0.9832, 5: 0.9365}


def body_mass_index(
    weight: Column, height: Column, settings: Settings = DEFAULTS
) -> Column:
    """Compute BMI in kg/m^2, or null if the height is zero. Legacy mode does not square the height."""
    height_m = height / 100
    return finite_or_null(
        F.try_divide(weight, height_m if settings.legacy else height_m * height_m)
    )


def impute_height(
    height: Column, weight: Column, bmi: Column, settings: Settings = DEFAULTS
) -> Column:
    """Impute a missing height from weight and BMI. Legacy mode leaves the imputed value in metres."""
    imputed_m = F.when((weight >= 0) & (bmi > 0), F.sqrt(F.try_divide(weight, bmi)))
    return F.coalesce(
        height, finite_or_null(imputed_m if settings.legacy else 100 * imputed_m)
    )


def bsa_du_bois(height: Column, weight: Column) -> Column:
    """Compute body surface area in square metres using the Du Bois and Du Bois (1916) formula."""
    return 0.007184 * height**0.725 * weight**0.425


def bsa_mosteller(height: Column, weight: Column) -> Column:
    """Compute body surface area in square metres using the Mosteller (1987) formula."""
    return F.sqrt(height * weight / 3600)


def egfr_per_minute(per_second: Column, settings: Settings = DEFAULTS) -> Column:
    """Convert a per-second eGFR to ml/min and apply the configured cap. Nulls are preserved."""
    scaled = per_second * settings.egfr_scale
    return F.when(scaled > settings.egfr_cap, settings.egfr_cap).otherwise(
        finite_or_null(scaled)
    )


def egfr_from_creatinine(
    creatinine: Column, sex: Column, age: Column, settings: Settings = DEFAULTS
) -> Column:
    """Compute the capped CKD-EPI 2021 eGFR (Inker et al.) from creatinine in micromoles per litre.

    Returns null unless the patient is an adult with sex ``F`` or ``M``.
    """

    def estimate_egfr(kappa: float, alpha: float, sex_factor: float) -> Column:
        ratio = creatinine / (_CREATININE_UMOL_L_PER_MG_DL * kappa)
        one = F.lit(1.0)
        uncapped = (
            142
            * F.least(ratio, one) ** alpha
            * F.greatest(ratio, one) ** -1.2
            * 0.9938**age
            * sex_factor
        )
        return F.least(uncapped, F.lit(settings.egfr_cap))

    eligible = creatinine.isNotNull() & (age >= _ADULT_AGE)
    return F.coalesce(
        *(
            F.when(eligible & (sex == code), estimate_egfr(*coeffs))
            for code, coeffs in _CKD_EPI.items()
        )
    )


def kidney_failure_risk(
    age: Column, sex: Column, egfr: Column, albumin_mg_g: Column, years: int
) -> Column:
    """Compute the four-variable Kidney Failure Risk Equation (Tangri et al., 2016).

    Returns null unless the patient is an adult with sex ``F`` or ``M``.
    """
    log_hazard = (
        -0.2201 * (age / 10 - 7.036)
        + 0.2467 * ((sex == "M").cast("double") - 0.5642)
        - 0.5567 * (egfr / 5 - 7.222)
        + 0.4510 * (F.ln(albumin_mg_g) - 5.137)
    )
    return F.when(
        sex.isin("F", "M") & (age >= _ADULT_AGE),
        1 - BASELINE_SURVIVAL_BY_HORIZON[years] ** F.exp(log_hazard),
    )


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age on a given date, or null before birth. A leap-day birthday falls on 1 March in non-leap years."""
    before_birthday = F.month(as_of) * 100 + F.dayofmonth(as_of) < F.month(
        birth_date
    ) * 100 + F.dayofmonth(birth_date)
    return F.when(
        as_of >= birth_date,
        F.year(as_of) - F.year(birth_date) - before_birthday.cast("int"),
    )


def risk_band(egfr: Column, settings: Settings = DEFAULTS) -> Column:
    """Return 1 for high risk, 0.5 for reduced function, otherwise 0. A null eGFR gives null, or 0 in legacy mode."""
    band = F.when(egfr <= settings.high_risk_egfr, 1.0).when(
        egfr < settings.low_egfr, 0.5
    )
    return band.otherwise(0.0) if settings.legacy else band.when(egfr.isNotNull(), 0.0)
