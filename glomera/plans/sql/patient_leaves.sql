-- uses: latest_features, tree_levels
SELECT patient, tree_id, sum(CASE WHEN feature_value > border THEN 1 << level ELSE 0 END)::INT AS leaf
FROM (SELECT * FROM (SELECT DISTINCT patient FROM latest_features), tree_levels)
LEFT JOIN latest_features USING (patient, feature)
GROUP BY ALL
