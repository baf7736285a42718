-- uses: stack_diagnoses
SELECT patient, dg_year,
    coalesce(bool_or(regexp_matches(lower(text), '^n18|ckd|chronické onemocnění ledvin')), false) AS mentioned
FROM stack_diagnoses
GROUP BY ALL
