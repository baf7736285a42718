SELECT DISTINCT patient, year(report_date)::INT AS dg_year, main_dg_code, other_dg_code,
    'N18' AS code, 'N' AS code_short, 1 AS is_n, 1 AS is_ckd
FROM dg_from_report
WHERE starts_with(main_dg_code, 'N18')
