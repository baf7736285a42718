-- uses: egfr_readings, body_measures_as_written
SELECT patient, entry - to_hours(hour(entry) // 12 * 12) AS entry, unit, lab_value,
    bsa, bsa / 1.73 AS convert_gfr, egfr, coalesce(risk_band, 0) AS risk_band
FROM egfr_readings
JOIN (
    SELECT patient, max(0.007184 * pow(height, 0.725) * pow(weight_kg, 0.425)) AS bsa
    FROM body_measures_as_written
    WHERE height >= 0 AND weight_kg >= 0
    GROUP BY patient
) USING (patient)
