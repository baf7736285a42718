-- uses: lab_panels, body_measures
-- Every panel with the body measurement in force on its day.
SELECT p.patient, entry, n_tests, measure_date, bmi, weight_kg, height
FROM lab_panels p
LEFT JOIN body_measures b ON b.patient = p.patient AND measure_date <= entry::DATE
QUALIFY 1 = row_number() OVER (
    PARTITION BY p.patient, entry
    ORDER BY measure_date DESC, weight_kg DESC NULLS LAST, height DESC NULLS LAST, bmi DESC NULLS LAST
)
