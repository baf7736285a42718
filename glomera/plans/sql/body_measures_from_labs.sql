-- uses: typed_labs
SELECT patient, measure_date, weight_kg / pow(height / 100, 2) AS bmi, weight_kg, height
FROM (
    SELECT patient, entry_date AS measure_date,
        coalesce(max(lab_value) FILTER (analyte = 'váha pacienta'),
                 max(lab_value) FILTER (analyte = 'Hmotnost')) AS weight_kg,
        coalesce(max(lab_value) FILTER (analyte = 'výška'),
                 max(lab_value) FILTER (analyte = 'výška pacienta')) AS height
    FROM typed_labs
    WHERE nclp IN (20042, 20411)
    GROUP BY patient, entry_date, entry_time
)
WHERE patient IS NOT NULL AND measure_date IS NOT NULL AND weight_kg IS NOT NULL AND height <> 0
