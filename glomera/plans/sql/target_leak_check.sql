-- uses: egfr_series, panel_values, leaking_tests
SELECT nclp, count(*) AS n_pairs,
    CASE WHEN count(DISTINCT lab_value) > 1 AND count(DISTINCT egfr) > 1 THEN corr(lab_value, egfr) END AS correlation,
    nclp IN (SELECT nclp FROM leaking_tests) AS is_excluded
FROM egfr_series
JOIN panel_values USING (patient, entry)
GROUP BY nclp
