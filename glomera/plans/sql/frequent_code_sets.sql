-- uses: diagnoses_build, ckd_patients
WITH RECURSIVE held AS (
    SELECT DISTINCT patient, code FROM diagnoses_build WHERE patient IS NOT NULL
), needed AS (
    SELECT greatest(count(DISTINCT patient) / 100, 5) AS n_needed FROM held
), holders (patient, codes) AS (
    SELECT DISTINCT patient, []::VARCHAR[] FROM held
    UNION ALL
    SELECT patient, list_append(codes, code)
    FROM holders JOIN held USING (patient)
    WHERE code <> 'n18' AND coalesce(code > codes[-1], true)
    QUALIFY count(*) OVER (PARTITION BY codes, code) >= (SELECT n_needed FROM needed)
)
SELECT codes, len(codes)::INT AS set_size, count(*) AS n_patients, count(c.patient) AS n_ckd,
    n_ckd / n_patients AS ckd_share
FROM holders h
LEFT JOIN ckd_patients c ON c.patient = h.patient
WHERE len(codes) > 0
GROUP BY codes
