-- uses: egfr_readings, typed_urine_labs
-- The categories' names sort from mildest to worst.
WITH results AS (
    SELECT patient, entry,
        CASE WHEN egfr >= 90 THEN 'G1' WHEN egfr >= 60 THEN 'G2' WHEN egfr >= 45 THEN 'G3a'
            WHEN egfr >= 30 THEN 'G3b' WHEN egfr >= 15 THEN 'G4' ELSE 'G5' END AS category
    FROM egfr_readings
    WHERE egfr IS NOT NULL
    UNION ALL
    SELECT patient, entry,
        CASE WHEN lab_value < if(unit = 'mg/g', 30, 3) THEN 'A1'
            WHEN lab_value > if(unit = 'mg/g', 300, 30) THEN 'A3' ELSE 'A2' END
    FROM typed_urine_labs
    WHERE nclp = 39101 AND lab_value >= 0 AND unit IN ('mg/mmol', 'g/mol', 'mg/g')
), days AS (
    SELECT patient, category[1] AS kind, entry::DATE AS day, max(category) AS category
    FROM results
    WHERE patient IS NOT NULL AND entry IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT patient, kind, max(day) AS last_day, arg_max(category, day) AS latest FROM days GROUP BY ALL
), anchors AS (
    SELECT patient, kind, latest, max(day) FILTER (last_day - day >= 90) AS anchor
    FROM days JOIN latest USING (patient, kind)
    GROUP BY ALL
), stages AS (
    SELECT patient, kind, latest, min(category) FILTER (day >= anchor) AS stage
    FROM days JOIN anchors USING (patient, kind)
    GROUP BY ALL
)
SELECT patient, max(latest) FILTER (kind = 'G') AS g_latest, max(stage) FILTER (kind = 'G') AS g_stage,
    max(latest) FILTER (kind = 'A') AS a_latest, max(stage) FILTER (kind = 'A') AS a_stage,
    coalesce(g_stage >= 'G3a' OR a_stage >= 'A2', false) AS has_ckd
FROM stages
GROUP BY patient
