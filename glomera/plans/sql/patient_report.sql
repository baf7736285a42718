-- uses: screening_alerts, explanation_steps, egfr_series, ckd_patients
SELECT patient, a.prediction, risk_band, recommend, risk_diseases,
    (patient IN (SELECT patient FROM ckd_patients))::INT AS was_diagnosed,
    last_entry, last_egfr, coalesce(strongest, []) AS top_features
FROM screening_alerts a
LEFT JOIN score_patients USING (patient)
LEFT JOIN (
    SELECT patient, max(entry) AS last_entry, arg_max(egfr, entry) AS last_egfr FROM egfr_series GROUP BY patient
) USING (patient)
LEFT JOIN (
    SELECT patient, list(label ORDER BY step_no) AS strongest
    FROM explanation_steps
    WHERE step_no <= 5
    GROUP BY patient
) USING (patient)
