-- uses: risk_diagnoses, ckd_patients
SELECT disease_name,
    count(*) FILTER (has_disease AND has_ckd) AS n_both,
    count(*) FILTER (has_disease AND NOT has_ckd) AS n_disease_only,
    count(*) FILTER (NOT has_disease AND has_ckd) AS n_ckd_only,
    count(*) FILTER (NOT has_disease AND NOT has_ckd) AS n_neither,
    n_both::DOUBLE * n_neither / nullif(n_disease_only * n_ckd_only, 0) AS odds_ratio
FROM (
    SELECT disease_name, patient IN (SELECT patient FROM ckd_patients) AS has_ckd,
        EXISTS (FROM risk_diagnoses r WHERE r.patient = p.patient AND r.disease_name = d.disease_name) AS has_disease
    FROM (SELECT DISTINCT patient FROM diagnoses_build WHERE patient IS NOT NULL) p,
        (SELECT DISTINCT disease_name FROM relevant_diseases WHERE disease_name IS NOT NULL) d
)
GROUP BY disease_name
