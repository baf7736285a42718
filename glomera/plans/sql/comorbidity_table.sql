-- uses: patient_conditions
SELECT is_ckd, is_diabetes_2, count(patient) AS n_patients FROM patient_conditions GROUP BY ALL
