-- uses: typed_labs
SELECT nclp, unit,
    CASE WHEN nclp IS NULL THEN 'no_test'
        WHEN nclp IN (20042, 20411) THEN 'body_measure'
        WHEN patient IS NULL THEN 'no_patient'
        WHEN entry_date IS NULL THEN 'no_date'
        WHEN entry IS NULL THEN 'bad_time'
        WHEN value_number IS NULL THEN 'no_value'
        WHEN lab_value IS NULL THEN 'bad_value'
        ELSE 'kept'
    END AS outcome,
    count(*) AS n_rows
FROM typed_labs
GROUP BY ALL
