-- uses: clean_labs
SELECT nclp, count(DISTINCT patient) AS n_patients, count(DISTINCT patient) FILTER (gap IS NOT NULL) AS n_retested,
    count(gap) AS n_gaps, avg(gap) AS mean_days, median(gap) AS median_days
FROM (
    SELECT *, sample_day - lag(sample_day) OVER (PARTITION BY patient, nclp ORDER BY sample_day) AS gap
    FROM (SELECT DISTINCT patient, nclp, entry::DATE AS sample_day FROM clean_labs)
)
GROUP BY nclp
