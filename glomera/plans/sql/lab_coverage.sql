-- uses: clean_labs, leaking_tests
SELECT nclp, count(DISTINCT patient) AS n_patients,
    n_patients / nullif((SELECT count(DISTINCT patient) FROM clean_labs), 0) AS patient_share
FROM (SELECT nclp FROM leaking_tests UNION ALL SELECT unnest([3086, 3084]))
LEFT JOIN clean_labs USING (nclp)
GROUP BY nclp
