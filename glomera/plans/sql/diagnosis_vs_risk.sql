-- uses: egfr_results, ckd_patients
SELECT patient, max(was_diagnosed) AS was_diagnosed, max(risk_band) AS risk_band
FROM (
    SELECT patient, 1 AS was_diagnosed, 0::DOUBLE AS risk_band FROM ckd_patients
    UNION ALL
    SELECT patient, 0, risk_band FROM egfr_results WHERE risk_band > 0
)
GROUP BY patient
