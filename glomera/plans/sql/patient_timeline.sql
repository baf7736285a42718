SELECT patient, dense_rank() OVER (ORDER BY report_date NULLS FIRST)::INT AS visit_no,
    report_date, main_dg_code, other_dg_code
FROM dg_from_report
WHERE patient = (
    SELECT patient FROM dg_from_report WHERE patient IS NOT NULL
    GROUP BY patient ORDER BY count(*) DESC, patient LIMIT 1
)
