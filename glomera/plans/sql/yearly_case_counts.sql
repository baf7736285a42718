-- uses: diagnoses_build
WITH dated AS (
    SELECT * FROM diagnoses_build WHERE patient IS NOT NULL AND dg_year IS NOT NULL
), onsets AS (
    SELECT patient, code, min(dg_year) AS onset FROM dated GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM onsets o WHERE o.code = y.code AND onset = dg_year) AS n_new,
    (SELECT count(*) FROM onsets o WHERE o.code = y.code AND onset <= dg_year) AS n_ever
FROM (SELECT code, dg_year, count(*) AS n_patients FROM dated GROUP BY ALL) y
