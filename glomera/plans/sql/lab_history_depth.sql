-- uses: egfr_results, lab_panels
SELECT t.patient, g_entry, count(entry) AS n_panels, coalesce(sum(n_tests), 0)::BIGINT AS n_results,
    min(entry) AS first_entry, max(entry) AS last_entry
FROM (SELECT DISTINCT patient, entry AS g_entry FROM egfr_results WHERE entry IS NOT NULL) t
LEFT JOIN lab_panels p ON p.patient = t.patient AND entry <= g_entry
GROUP BY ALL
