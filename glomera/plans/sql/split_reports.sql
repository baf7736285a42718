SELECT *, string_split(main_dg_code, ': ')[1] AS main_code, string_split(main_dg_code, ': ')[2] AS description
FROM dg_from_report
