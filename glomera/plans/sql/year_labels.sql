-- uses: diagnoses_build
SELECT patient, max(code = 'n18')::INT AS ckd
FROM diagnoses_build
WHERE dg_year = 2022 AND patient IS NOT NULL
GROUP BY patient
