-- uses: score_patients, risk_diagnoses
SELECT patient, prediction, coalesce(prediction < 60, false) AS low_prediction,
    coalesce(diseases, []) AS risk_diseases, low_prediction OR diseases IS NOT NULL AS recommend
FROM score_patients
FULL JOIN (
    SELECT patient, list_sort(list(DISTINCT disease_name)) AS diseases FROM risk_diagnoses GROUP BY patient
) USING (patient)
