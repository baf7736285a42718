-- uses: body_measures
SELECT patient,
    max(0.007184 * pow(height, 0.725) * pow(weight_kg, 0.425)) AS bsa,
    max(sqrt(height * weight_kg / 3600)) AS bsa_mosteller,
    count(*) AS n_measures
FROM body_measures
WHERE height >= 0 AND weight_kg >= 0
GROUP BY patient
