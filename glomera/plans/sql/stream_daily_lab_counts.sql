-- uses: typed_labs
SELECT entry_date, nclp, count(*) AS n_rows, count(lab_value) AS n_numeric,
    count(*) FILTER (load_date - entry_date > 7) AS n_late
FROM typed_labs
GROUP BY ALL
