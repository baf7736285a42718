-- uses: score_patients
SELECT * FROM score_patients
JOIN (SELECT patient, max(entry) AS last_entry FROM clean_labs GROUP BY patient) USING (patient)
