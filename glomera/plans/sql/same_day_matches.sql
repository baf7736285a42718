-- uses: split_reports
SELECT m.*, l.main_dg_code AS line_main_dg_code
FROM (SELECT DISTINCT patient, report_date, description, main_dg_code FROM split_reports) m
JOIN dg_from_report l ON l.patient = m.patient AND l.report_date = m.report_date AND l.other_dg_code = description
