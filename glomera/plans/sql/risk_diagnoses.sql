-- uses: diagnoses_build
SELECT DISTINCT patient, dg_year, disease_name
FROM diagnoses_build d
JOIN relevant_diseases r ON d.code = lower(r.code)
WHERE patient IS NOT NULL AND disease_name IS NOT NULL
