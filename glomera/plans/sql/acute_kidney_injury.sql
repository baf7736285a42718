-- uses: typed_labs
WITH samples AS (
    SELECT patient, entry, min(lab_value) AS creatinine
    FROM typed_labs
    WHERE patient IS NOT NULL AND entry IS NOT NULL AND nclp IN (8574, 8572) AND lab_value > 0
        AND unit IN ('µmol/l', 'µmol/L')
    GROUP BY ALL
), compared AS (
    SELECT patient, later.entry::DATE AS day, max(later.creatinine) AS highest, min(earlier.creatinine) AS baseline,
        min(earlier.creatinine) FILTER (later.entry::DATE - earlier.entry::DATE <= 2) AS recent
    FROM samples AS later JOIN samples AS earlier USING (patient)
    WHERE later.entry::DATE - earlier.entry::DATE BETWEEN 1 AND 7
    GROUP BY ALL
), affected AS (
    SELECT *, round(highest / baseline, 6) AS ratio
    FROM compared
    WHERE round(highest - recent, 6) >= 26.5 OR ratio >= 1.5
), onsets AS (
    SELECT patient, day AS onset
    FROM affected AS own
    WHERE NOT EXISTS (FROM affected WHERE patient = own.patient AND own.day - day BETWEEN 1 AND 7)
)
SELECT affected.patient, onset, max(day) AS last_day, count(*) AS n_days, arg_min(baseline, day) AS baseline,
    max(highest) AS peak,
    max(CASE WHEN ratio >= 3 OR highest >= 353.6 THEN 3 WHEN ratio >= 2 THEN 2 ELSE 1 END) AS stage
FROM affected ASOF JOIN onsets ON affected.patient = onsets.patient AND day >= onset
GROUP BY affected.patient, onset
