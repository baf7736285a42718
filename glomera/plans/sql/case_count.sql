-- uses: diagnoses_build
SELECT count(*) AS n_rows, count(DISTINCT patient) FILTER (code = 'n18') AS n_ckd_patients
FROM diagnoses_build
