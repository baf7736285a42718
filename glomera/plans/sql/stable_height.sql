SELECT patient, measure_date,
    CASE WHEN isfinite(bmi) THEN bmi END AS bmi,
    CASE WHEN isfinite(weight_kg) THEN weight_kg END AS weight_kg,
    max(CASE WHEN isfinite(height) THEN height END) OVER (PARTITION BY patient) AS height
FROM bmi_dataset
WHERE patient IS NOT NULL
