-- uses: code_dictionary
SELECT other_dg_code, coalesce(min(code), 'NA') AS matched_code, n_lines
FROM (SELECT other_dg_code, count(*) AS n_lines FROM dg_from_report WHERE other_dg_code IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT * FROM code_dictionary WHERE description <> '') ON contains(other_dg_code, description)
GROUP BY other_dg_code, n_lines
