-- uses: egfr_readings, typed_urine_labs, recorded_sex, fhir_patient_upsert
WITH latest_egfr AS (
    SELECT patient, entry AS egfr_at, egfr
    FROM egfr_readings
    WHERE patient IS NOT NULL AND entry IS NOT NULL AND egfr > 0
    QUALIFY row_number() OVER (PARTITION BY patient ORDER BY entry DESC, egfr) = 1
), latest_ratio AS (
    SELECT patient, entry AS ratio_at, lab_value * if(unit = 'mg/g', 1, 8.84)::DOUBLE AS albumin_ratio
    FROM typed_urine_labs
    WHERE entry IS NOT NULL AND nclp = 39101 AND lab_value > 0 AND unit IN ('mg/mmol', 'g/mol', 'mg/g')
    QUALIFY row_number() OVER (PARTITION BY patient ORDER BY entry DESC, albumin_ratio DESC) = 1
), people AS (
    SELECT patient, egfr_at, egfr, ratio_at, albumin_ratio, sex, left(birth_date || '-01-01', 10)::DATE AS born,
        if(egfr_at >= born, (strftime(egfr_at, '%Y%m%d')::INT - strftime(born, '%Y%m%d')::INT) // 10000, NULL) AS age,
        CASE WHEN sex IN ('F', 'M') AND age >= 18 THEN exp(
            -0.2201 * (age / 10 - 7.036) + 0.2467 * ((sex = 'M')::DOUBLE - 0.5642)
                - 0.5567 * (egfr / 5 - 7.222) + 0.4510 * (ln(albumin_ratio) - 5.137)
        ) END AS hazard
    FROM latest_egfr
    LEFT JOIN latest_ratio USING (patient)
    LEFT JOIN recorded_sex USING (patient)
    LEFT JOIN fhir_patient_upsert ON resource_id = patient::VARCHAR
    WHERE egfr < 60
)
SELECT * EXCLUDE (born, hazard), 1 - pow(0.9832, hazard) AS risk_2_years, 1 - pow(0.9365, hazard) AS risk_5_years
FROM people
