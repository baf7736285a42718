-- uses: fhir_newest_patients
SELECT resource_id IS NOT NULL AS in_fhir, patient IS NOT NULL AS in_sex_table, gender, sex, count(*) AS n_patients
FROM fhir_newest_patients
FULL JOIN (SELECT patient, min(sex) AS sex FROM patient_sex WHERE patient IS NOT NULL GROUP BY patient)
    ON resource_id = patient::VARCHAR
GROUP BY ALL
