-- uses: diagnoses_build
SELECT DISTINCT patient FROM diagnoses_build WHERE code = 'n18' AND patient IS NOT NULL
