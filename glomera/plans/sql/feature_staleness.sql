-- uses: known_values
SELECT nclp, count(*) AS n_known,
    count(*) / (SELECT count(*) FROM target_events JOIN recorded_sex USING (patient)) AS known_share,
    avg(g_entry::DATE - observed_at::DATE) AS mean_age_days,
    max(g_entry::DATE - observed_at::DATE)::INT AS max_age_days,
    count(*) FILTER (observed_at = g_entry) AS n_same_sample
FROM known_values
GROUP BY nclp
