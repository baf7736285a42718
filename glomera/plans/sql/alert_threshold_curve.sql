-- uses: tree_outputs
WITH latest AS (
    SELECT target < 60 AS is_low, sum(leaf_value) AS prediction
    FROM tree_outputs
    GROUP BY patient, g_entry, target
    QUALIFY row_number() OVER (PARTITION BY patient ORDER BY g_entry DESC, target) = 1
)
SELECT threshold::DOUBLE AS threshold,
    count(*) FILTER (is_flagged) AS n_flagged,
    count(*) FILTER (is_flagged AND is_low) AS n_found,
    avg(is_flagged::INT) FILTER (is_low) AS sensitivity,
    avg((NOT is_flagged)::INT) FILTER (NOT is_low) AS specificity,
    avg(is_low::INT) FILTER (is_flagged) AS hit_rate
FROM (SELECT *, prediction < threshold AS is_flagged FROM latest, range(5, 101, 5) t (threshold))
GROUP BY ALL
