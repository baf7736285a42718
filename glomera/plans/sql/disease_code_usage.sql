-- uses: codes_per_disease, diagnoses_build
SELECT disease_name, code, count(DISTINCT patient) AS n_patients
FROM (SELECT disease_name, unnest(codes) AS code FROM codes_per_disease)
LEFT JOIN diagnoses_build USING (code)
GROUP BY ALL
