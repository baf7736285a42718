-- uses: clean_labs
PIVOT clean_labs
ON nclp IN (17339, 17341, 14845, 18066, 1450, 1451, 14691, 8553, 8574, 8572, 3086, 3084)
USING min(lab_value)
GROUP BY patient, entry
