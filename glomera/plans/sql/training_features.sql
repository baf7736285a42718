-- uses: known_values, measured_panels
WITH lists AS (
    SELECT patient, g_entry, target, list({'nclp': nclp, 'lab_value': lab_value} ORDER BY nclp) AS tests
    FROM known_values
    GROUP BY ALL
), targets AS (
    SELECT * FROM target_events JOIN recorded_sex USING (patient) LEFT JOIN lists USING (patient, g_entry, target)
)
SELECT t.patient, g_entry, target, sex, bmi, coalesce(tests, []) AS tests
FROM targets t
ASOF LEFT JOIN (SELECT * FROM measured_panels WHERE bmi IS NOT NULL) p
    ON t.patient = p.patient AND g_entry >= entry
