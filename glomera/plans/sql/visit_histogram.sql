SELECT dg_year, n_events, count(*) AS n_patients
FROM (
    SELECT patient, year(report_date)::INT AS dg_year, count(main_dg_code) AS n_events
    FROM dg_from_report
    GROUP BY ALL
)
GROUP BY ALL
