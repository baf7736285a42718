-- uses: normalize_diagnoses, looked_up_codes
SELECT * FROM normalize_diagnoses
UNION SELECT patient, year(report_date)::INT, written_code FROM looked_up_codes
