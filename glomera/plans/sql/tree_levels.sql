SELECT tree_id, unnest(range(len(split_features))) AS level,
    unnest(split_features) AS feature, unnest(split_borders) AS border
FROM egfr_trees
