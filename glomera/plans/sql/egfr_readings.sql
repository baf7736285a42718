-- uses: typed_labs
SELECT patient, entry, unit, lab_value,
    CASE WHEN lab_value * 60 > 100 THEN 100 ELSE lab_value * 60 END AS egfr,
    CASE WHEN egfr <= 44 THEN 1 WHEN egfr < 60 THEN 0.5 WHEN egfr >= 60 THEN 0 END::DOUBLE AS risk_band
FROM typed_labs
WHERE nclp = 17339 AND unit IN ('ml/s/spt', 'ml/s/1,73 m2')
