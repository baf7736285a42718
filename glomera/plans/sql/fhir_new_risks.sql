-- uses: fhir_observation_labs, egfr_readings
SELECT *
FROM (
    SELECT patient, min(lab_value * 60) AS min_egfr, min(entry) AS first_low,
        CASE WHEN min_egfr <= 44 THEN 1 ELSE 0.5 END::DOUBLE AS worst_band
    FROM fhir_observation_labs
    WHERE nclp = 17339 AND unit IN ('ml/s/spt', 'ml/s/1,73 m2') AND lab_value * 60 < 60
    GROUP BY patient
)
LEFT JOIN (SELECT patient, max(risk_band) AS known_band FROM egfr_readings GROUP BY patient) USING (patient)
WHERE worst_band > coalesce(known_band, 0)
