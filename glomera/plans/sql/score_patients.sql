-- uses: patient_leaves
SELECT patient, sum(leaf_values[leaf + 1] ORDER BY tree_id) AS prediction,
    CASE WHEN prediction <= 44 THEN 1 WHEN prediction < 60 THEN 0.5 ELSE 0 END::DOUBLE AS risk_band
FROM patient_leaves
JOIN egfr_trees USING (tree_id)
GROUP BY patient
