-- uses: measured_panels, year_labels, recorded_sex
SELECT patient, entry, n_tests, ckd, sex, measure_date, bmi, weight_kg, height
FROM measured_panels
LEFT JOIN year_labels USING (patient)
LEFT JOIN recorded_sex USING (patient)
