-- uses: stated_codes, code_dictionary
SELECT other_dg_code, count(*) AS n_lines, count(DISTINCT patient) AS n_patients
FROM dg_from_report
WHERE other_dg_code IS NOT NULL
    AND other_dg_code NOT IN (SELECT text FROM stated_codes UNION SELECT description FROM code_dictionary)
GROUP BY other_dg_code
