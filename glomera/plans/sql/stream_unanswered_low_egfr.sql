-- uses: egfr_readings, stated_codes
SELECT l.patient, low_date, min(egfr) AS min_egfr, min(report_date) AS answer_date,
    CASE WHEN answer_date IS NOT NULL THEN 'answered'
        WHEN (SELECT max(report_date) FROM dg_from_report) > low_date + 90 THEN 'overdue'
        ELSE 'waiting'
    END AS status
FROM (SELECT patient, entry::DATE AS low_date, egfr FROM egfr_readings WHERE egfr < 60) l
LEFT JOIN (SELECT * FROM stated_codes WHERE code = 'n18') c
    ON c.patient = l.patient AND report_date BETWEEN low_date AND low_date + 90
WHERE l.patient IS NOT NULL AND low_date IS NOT NULL
GROUP BY l.patient, low_date
