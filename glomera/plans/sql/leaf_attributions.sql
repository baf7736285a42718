-- uses: tree_levels
-- Shapley values by their definition, for a row in each leaf of each tree. A coalition is a bit set of players.
WITH players AS (
    SELECT *, (dense_rank() OVER (PARTITION BY tree_id ORDER BY feature) - 1)::INT AS player FROM tree_levels
), coalitions AS (
    SELECT tree_id, max(player) + 1 AS n_players, unnest(range(1 << (max(player) + 1))) AS coalition
    FROM players
    GROUP BY tree_id
), leaves AS (
    SELECT tree_id, unnest(range(len(leaf_values))) AS leaf,
        unnest(leaf_values) AS leaf_value, unnest(leaf_weights) AS weight
    FROM egfr_trees
), branches AS (
    SELECT tree_id, leaf AS reached, leaf_value, level, player,
        sum(weight) OVER (PARTITION BY tree_id, level, leaf % (2 << level))
            / sum(weight) OVER (PARTITION BY tree_id, level, leaf % (1 << level)) AS share
    FROM leaves JOIN players USING (tree_id)
), walks AS (
    SELECT tree_id, leaf, coalition, n_players, reached, b.leaf_value,
        product(CASE WHEN (coalition >> player) & 1 = 0 THEN share
                     ELSE 1 - ((xor(leaf, reached) >> level) & 1) END) AS chance
    FROM leaves JOIN coalitions USING (tree_id) JOIN branches b USING (tree_id)
    GROUP BY ALL
), worths AS (
    SELECT tree_id, leaf, coalition, n_players, sum(chance * leaf_value) AS worth FROM walks GROUP BY ALL
)
SELECT a.tree_id, a.leaf, feature,
    sum((b.worth - a.worth) * factorial(bit_count(a.coalition))
        * factorial(a.n_players - bit_count(a.coalition) - 1) / factorial(a.n_players)) AS phi
FROM worths a
JOIN (SELECT DISTINCT tree_id, feature, player FROM players) p
    ON p.tree_id = a.tree_id AND (a.coalition >> player) & 1 = 0
JOIN worths b ON b.tree_id = a.tree_id AND b.leaf = a.leaf AND b.coalition = a.coalition + (1 << player)
GROUP BY ALL
