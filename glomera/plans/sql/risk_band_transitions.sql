-- uses: egfr_results
WITH bands AS (
    SELECT patient, year(entry)::INT AS lab_year, max(risk_band) AS band
    FROM egfr_results
    WHERE entry IS NOT NULL AND risk_band IS NOT NULL
    GROUP BY ALL
)
SELECT a.lab_year, a.band AS from_band, b.band AS to_band, count(*) AS n_patients,
    count(*) / sum(count(*)) OVER (PARTITION BY a.lab_year, a.band) AS patient_share
FROM bands a
LEFT JOIN bands b ON a.patient = b.patient AND b.lab_year = a.lab_year + 1
GROUP BY a.lab_year, a.band, b.band
