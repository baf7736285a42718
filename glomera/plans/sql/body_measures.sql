-- uses: stable_height, body_measures_from_labs
SELECT *, coalesce(lag(measure_date) OVER in_order, measure_date) AS date_lagged
FROM (
    SELECT * REPLACE (
        coalesce(height, CASE WHEN weight_kg >= 0 AND bmi > 0 THEN 100 * sqrt(weight_kg / bmi) END) AS height
    )
    FROM stable_height
    UNION ALL
    SELECT * FROM body_measures_from_labs
)
WINDOW in_order AS (
    PARTITION BY patient
    ORDER BY measure_date NULLS FIRST, weight_kg NULLS FIRST, height NULLS FIRST, bmi NULLS FIRST
)
