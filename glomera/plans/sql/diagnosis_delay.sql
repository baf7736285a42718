-- uses: egfr_series, stated_codes, looked_up_codes
SELECT patient, first_low_date, first_ckd_date, (first_ckd_date - first_low_date)::INT AS delay_days
FROM (SELECT patient, min(entry)::DATE AS first_low_date FROM egfr_series WHERE egfr < 60 GROUP BY patient)
LEFT JOIN (
    SELECT patient, min(report_date) AS first_ckd_date
    FROM (SELECT * FROM stated_codes UNION ALL BY NAME SELECT * FROM looked_up_codes)
    WHERE code = 'n18'
    GROUP BY patient
) USING (patient)
