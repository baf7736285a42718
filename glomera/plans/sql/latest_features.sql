-- uses: measured_panels, recorded_sex, leaking_tests
SELECT *
FROM (
    SELECT patient, nclp::VARCHAR AS feature, arg_max(lab_value, entry) AS feature_value,
        max(entry) AS observed_at
    FROM panel_values ANTI JOIN leaking_tests USING (nclp)
    GROUP BY patient, nclp
    UNION ALL
    SELECT patient, 'BMI', arg_max(bmi, entry), max(entry)
    FROM measured_panels
    WHERE bmi IS NOT NULL
    GROUP BY patient
    UNION ALL
    SELECT patient, 'Sex', (sex = 'M')::DOUBLE, NULL FROM recorded_sex SEMI JOIN lab_panels USING (patient)
)
SEMI JOIN recorded_sex USING (patient)
