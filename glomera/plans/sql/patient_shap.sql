-- uses: patient_leaves, leaf_attributions
SELECT patient, feature, feature_value, phi,
    (SELECT sum(list_dot_product(leaf_values, leaf_weights) / list_sum(leaf_weights)) FROM egfr_trees) AS base_value
FROM (
    SELECT patient, feature, sum(phi) AS phi
    FROM patient_leaves JOIN leaf_attributions USING (tree_id, leaf)
    GROUP BY ALL
)
LEFT JOIN latest_features USING (patient, feature)
