-- uses: risk_diagnoses, clean_labs
SELECT disease_name, dg_year, count(*) AS n_patients, count(nclp) AS n_tested, n_tested / n_patients AS tested_share
FROM risk_diagnoses
LEFT JOIN (SELECT DISTINCT patient, year(entry)::INT AS dg_year, nclp FROM clean_labs WHERE nclp = 17339)
    USING (patient, dg_year)
WHERE dg_year IS NOT NULL
GROUP BY disease_name, dg_year
