-- uses: split_reports
SELECT patient, report_date, main_dg_code, main_code, description
FROM split_reports
WHERE description = other_dg_code
