SELECT patient, year(report_date)::INT AS dg_year, unnest([main_dg_code, other_dg_code]) AS text
FROM dg_from_report
