-- uses: labeled_dataset, panel_values, egfr_results, patient_bsa
SELECT patient, entry, n_tests IS NOT NULL AS in_labeled, n_tests, ckd, sex, bmi, panel_value,
    coalesce(n_results, 0) AS n_results, egfr, risk_band, bsa
FROM labeled_dataset
LEFT JOIN (SELECT patient, entry, lab_value AS panel_value FROM panel_values WHERE nclp = 17339) USING (patient, entry)
FULL JOIN (
    SELECT patient, entry, count(*) AS n_results, min(egfr) AS egfr, max(risk_band) AS risk_band
    FROM egfr_results
    GROUP BY ALL
) USING (patient, entry)
LEFT JOIN patient_bsa USING (patient)
WHERE patient = (
    SELECT patient FROM labs_all WHERE patient IS NOT NULL GROUP BY patient ORDER BY count(*) DESC, patient LIMIT 1
)
