-- uses: looked_up_codes
SELECT DISTINCT patient, year(report_date)::INT AS dg_year, code FROM looked_up_codes
