-- uses: egfr_readings, patient_bsa
SELECT patient, entry, unit, lab_value, bsa, bsa / 1.73 AS convert_gfr, egfr, risk_band
FROM egfr_readings
JOIN patient_bsa USING (patient)
