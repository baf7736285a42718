-- uses: typed_labs
SELECT patient, nclp, entry, value_number, lab_value, unit
FROM typed_labs
WHERE nclp = 17339 AND patient = (
    SELECT patient FROM labs_all WHERE patient IS NOT NULL GROUP BY patient ORDER BY count(*) DESC, patient LIMIT 1
)
