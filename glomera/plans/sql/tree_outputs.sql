-- uses: training_features, tree_levels
-- What each tree of the deployed model adds to the prediction for each training row.
WITH inputs AS (
    SELECT patient, g_entry, target, nclp::VARCHAR AS feature, lab_value AS feature_value FROM known_values
    UNION ALL SELECT patient, g_entry, target, 'BMI', bmi FROM training_features
    UNION ALL SELECT patient, g_entry, target, 'Sex', (sex = 'M')::DOUBLE FROM training_features
), row_leaves AS (
    SELECT patient, g_entry, target, tree_id,
        sum(CASE WHEN feature_value > border THEN 1 << level ELSE 0 END)::INT AS leaf
    FROM (SELECT patient, g_entry, target, l.* FROM training_features, tree_levels l)
    LEFT JOIN inputs USING (patient, g_entry, target, feature)
    GROUP BY ALL
)
SELECT patient, g_entry, target, tree_id, leaf_values[leaf + 1] AS leaf_value
FROM row_leaves JOIN egfr_trees USING (tree_id)
