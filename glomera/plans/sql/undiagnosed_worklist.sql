-- uses: egfr_results, ckd_patients
SELECT patient, max(risk_band) AS risk_band, min(egfr) AS min_egfr,
    count(DISTINCT entry) FILTER (egfr < 60) AS n_low,
    min(entry) FILTER (egfr < 60) AS first_low,
    max(entry) AS last_entry,
    first(egfr ORDER BY entry DESC, egfr) FILTER (entry IS NOT NULL) AS last_egfr
FROM egfr_results
ANTI JOIN ckd_patients USING (patient)
WHERE egfr IS NOT NULL
GROUP BY patient
HAVING max(risk_band) > 0
