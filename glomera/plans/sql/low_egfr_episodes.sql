-- uses: egfr_series
SELECT patient, min(entry) AS first_entry, max(entry) AS last_entry, count(*) AS n_points,
    min(egfr) AS min_egfr,
    max(entry)::DATE - min(entry)::DATE >= 90 AS is_chronic,
    max(entry) = max(series_end) AS is_open
FROM (
    SELECT *, max(entry) OVER (PARTITION BY patient) AS series_end,
        row_number() OVER (PARTITION BY patient ORDER BY entry)
            - row_number() OVER (PARTITION BY patient, egfr < 60 ORDER BY entry) AS run
    FROM egfr_series
)
WHERE egfr < 60
GROUP BY patient, run
