-- uses: clean_labs
SELECT patient, entry, nclp, min(lab_value) AS lab_value FROM clean_labs GROUP BY ALL
