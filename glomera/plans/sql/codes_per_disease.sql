SELECT disease_name, coalesce(list(lower(code) ORDER BY lower(code)) FILTER (code IS NOT NULL), []) AS codes
FROM (SELECT * FROM relevant_diseases UNION ALL SELECT 'chronic kidney failure', 'N18')
GROUP BY disease_name
