-- uses: diagnoses_build
SELECT patient, code, disease_name,
    coalesce(code = 'n18', false)::INT AS is_ckd,
    coalesce(code = 'e11', false)::INT AS is_diabetes_2,
    (disease_name IS NOT NULL)::INT AS relevant
FROM (SELECT DISTINCT patient, code FROM diagnoses_build)
FULL JOIN (SELECT disease_name, lower(code) AS code FROM relevant_diseases) USING (code)
