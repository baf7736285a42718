-- uses: egfr_results
SELECT patient, entry, min(egfr) AS egfr
FROM egfr_results
WHERE entry IS NOT NULL AND egfr IS NOT NULL
GROUP BY patient, entry
