-- uses: patient_shap, score_patients, test_labels
SELECT patient, feature, coalesce(label, feature) AS label, feature_value, phi,
    (row_number() OVER strongest_first)::INT AS step_no,
    base_value + sum(phi) OVER strongest_first AS running_value, prediction
FROM patient_shap
JOIN score_patients USING (patient)
LEFT JOIN test_labels USING (feature)
WINDOW strongest_first AS (PARTITION BY patient ORDER BY round(abs(phi), 9) DESC, feature)
