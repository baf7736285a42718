-- uses: egfr_series
SELECT patient, count(*) AS n_points, min(entry) AS first_entry, max(entry) AS last_entry,
    avg(egfr) AS mean_egfr, regr_slope(egfr, epoch(entry)) * 86400 * 365.25 AS slope_per_year
FROM egfr_series
GROUP BY patient
HAVING count(DISTINCT entry::DATE) >= 3
