-- uses: panel_values
SELECT patient, entry, count(*)::INT AS n_tests,
    list({'nclp': nclp, 'lab_value': lab_value} ORDER BY nclp) AS tests
FROM panel_values
GROUP BY ALL
