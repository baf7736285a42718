-- uses: patient_report, explanation_steps, latest_features
SELECT patient,
    CASE WHEN was_diagnosed = 1 THEN 'known_ckd' WHEN last_egfr < 60 THEN 'low_measured' WHEN recommend THEN 'test'
        ELSE 'none' END AS advice,
    coalesce(strongest, []) AS factors
FROM patient_report
LEFT JOIN (
    SELECT patient, list({
        'feature': feature, 'label': label, 'feature_value': known.feature_value, 'observed_at': observed_at,
        'direction': CASE sign(round(phi, 9)) WHEN 1 THEN 'raises' WHEN -1 THEN 'lowers' ELSE 'neutral' END
    } ORDER BY step_no) AS strongest
    FROM explanation_steps LEFT JOIN latest_features known USING (patient, feature)
    WHERE step_no <= 5
    GROUP BY patient
) USING (patient)
