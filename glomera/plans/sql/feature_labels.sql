-- uses: clean_labs, leaking_tests, test_labels
SELECT feature, (row_number() OVER (ORDER BY feature) - 1)::INT AS feature_no, coalesce(label, feature) AS label
FROM (
    SELECT nclp::VARCHAR AS feature FROM clean_labs ANTI JOIN leaking_tests USING (nclp)
    UNION SELECT unnest(['BMI', 'Sex'])
)
LEFT JOIN test_labels USING (feature)
