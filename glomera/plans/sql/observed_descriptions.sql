SELECT DISTINCT left(main_dg_code, 3) AS code, string_split(main_dg_code, ': ')[2] AS description
FROM dg_from_report
WHERE description IS NOT NULL
