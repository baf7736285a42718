-- uses: typed_labs
SELECT patient, entry, nclp, lab_value
FROM typed_labs
WHERE patient IS NOT NULL AND entry IS NOT NULL AND lab_value IS NOT NULL AND nclp NOT IN (20042, 20411)
