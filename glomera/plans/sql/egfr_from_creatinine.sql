-- uses: typed_labs, recorded_sex, fhir_patient_upsert
WITH samples AS (
    SELECT patient, entry, min(lab_value) AS creatinine
    FROM typed_labs ANTI JOIN (SELECT patient FROM labs_all WHERE nclp = 17339) USING (patient)
    WHERE patient IS NOT NULL AND entry IS NOT NULL AND nclp IN (8574, 8572) AND lab_value > 0
        AND unit IN ('µmol/l', 'µmol/L')
    GROUP BY ALL
), people AS (
    SELECT samples.*, sex, left(birth_date || '-01-01', 10)::DATE AS born,
        if(entry >= born, (strftime(entry, '%Y%m%d')::INT - strftime(born, '%Y%m%d')::INT) // 10000, NULL) AS age,
        creatinine / (88.4::DOUBLE * if(sex = 'F', 0.7, 0.9)) AS x
    FROM samples
    LEFT JOIN recorded_sex USING (patient)
    LEFT JOIN fhir_patient_upsert ON resource_id = patient::VARCHAR
)
SELECT patient, entry, creatinine, sex, age,
    CASE WHEN sex IN ('F', 'M') AND age >= 18 THEN least(
        142 * pow(least(x, 1), if(sex = 'F', -0.241, -0.302)) * pow(greatest(x, 1), -1.2) * pow(0.9938, age)
            * if(sex = 'F', 1.012, 1),
        100
    ) END AS egfr,
    CASE WHEN egfr <= 44 THEN 1 WHEN egfr < 60 THEN 0.5 WHEN egfr >= 60 THEN 0 END::DOUBLE AS risk_band
FROM people
