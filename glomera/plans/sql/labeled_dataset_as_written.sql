-- uses: clean_labs, diagnoses_as_written, body_measures_as_written
WITH panels AS (
    SELECT patient, entry - to_hours(hour(entry) // 12 * 12) AS entry, count(DISTINCT nclp)::INT AS n_tests
    FROM clean_labs
    GROUP BY 1, 2
), year_codes AS (
    SELECT patient, max(code = 'n18')::INT AS ckd FROM diagnoses_as_written WHERE dg_year = 2022 GROUP BY 1
)
SELECT patient, entry, n_tests, ckd, sex, measure_date, date_lagged, bmi, weight_kg, height
FROM panels
LEFT JOIN year_codes USING (patient)
LEFT JOIN patient_sex USING (patient)
JOIN body_measures_as_written USING (patient)
WHERE (date_lagged <= entry AND entry < measure_date) OR (entry >= measure_date AND measure_date = date_lagged)
