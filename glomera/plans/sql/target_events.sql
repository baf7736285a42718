-- uses: egfr_results
SELECT DISTINCT patient, entry AS g_entry, egfr AS target
FROM egfr_results
WHERE entry IS NOT NULL AND egfr IS NOT NULL
