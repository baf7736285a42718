-- uses: select_test, target_events, recorded_sex
WITH readable AS (
    SELECT patient FROM egfr_results WHERE entry IS NOT NULL AND egfr IS NOT NULL
), survivors AS (
    SELECT 'all' AS stage, patient FROM labs_all
    UNION ALL SELECT 'egfr', patient FROM labs_all WHERE nclp = 17339
    UNION ALL SELECT 'unit', patient FROM select_test
    UNION ALL SELECT 'bsa', patient FROM egfr_results
    UNION ALL SELECT 'readable', patient FROM readable
    UNION ALL SELECT 'sex', patient FROM readable JOIN recorded_sex USING (patient)
    UNION ALL SELECT 'distinct', patient FROM target_events JOIN recorded_sex USING (patient)
)
SELECT stage_no, s.stage, count(r.stage) AS n_rows, count(DISTINCT patient) AS n_patients
FROM (VALUES (1, 'all'), (2, 'egfr'), (3, 'unit'), (4, 'bsa'), (5, 'readable'), (6, 'sex'), (7, 'distinct'))
    s (stage_no, stage)
LEFT JOIN survivors r ON r.stage = s.stage
GROUP BY ALL
