SELECT patient, min(sex) AS sex FROM patient_sex WHERE sex IS NOT NULL GROUP BY patient
