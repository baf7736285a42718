-- uses: lab_panels
SELECT *
FROM lab_panels
JOIN (
    SELECT patient, entry, min(load_date) AS first_load, max(load_date) AS last_load
    FROM typed_labs
    WHERE lab_value IS NOT NULL AND nclp NOT IN (20042, 20411)
    GROUP BY ALL
) USING (patient, entry)
