-- uses: split_reports
SELECT main_dg_code, main_code, description, n_codes, n_descriptions, n_codes <> n_descriptions AS mismatch
FROM (SELECT main_dg_code, main_code, count(patient) AS n_codes FROM split_reports GROUP BY ALL)
JOIN (SELECT main_dg_code, description, count(patient) AS n_descriptions FROM split_reports GROUP BY ALL)
    USING (main_dg_code)
