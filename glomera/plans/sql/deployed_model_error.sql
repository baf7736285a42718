-- uses: tree_outputs
SELECT lab_year, n_trees, count(*) AS n_rows, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (
    SELECT year(g_entry)::INT AS lab_year, (row_number() OVER so_far)::INT AS n_trees,
        sum(leaf_value) OVER so_far - target AS miss
    FROM tree_outputs
    WINDOW so_far AS (PARTITION BY patient, g_entry, target ORDER BY tree_id)
)
GROUP BY ALL
