-- uses: ckd_mentions
SELECT dg_year, mentioned::INT AS is_ckd, count(patient) AS n_patients FROM ckd_mentions GROUP BY ALL
