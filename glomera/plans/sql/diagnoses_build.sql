-- uses: normalize_diagnoses, code_by_description
SELECT * FROM normalize_diagnoses UNION SELECT * FROM code_by_description
