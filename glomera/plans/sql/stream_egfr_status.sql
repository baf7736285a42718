-- uses: egfr_readings
SELECT patient, max(entry) AS last_entry,
    first(egfr ORDER BY entry DESC, egfr) AS last_egfr,
    first(risk_band ORDER BY entry DESC, egfr) AS last_band,
    max(risk_band) AS worst_band, min(entry) FILTER (egfr < 60) AS first_low, count(*) AS n_results
FROM egfr_readings
WHERE patient IS NOT NULL AND entry IS NOT NULL AND egfr IS NOT NULL
GROUP BY patient
