-- The code that each main or secondary text states itself.
SELECT patient, report_date, load_date, text,
    CASE WHEN regexp_matches(lower(text), '^n18|^n19|ckd|chronické onemocnění ledvin') THEN 'n18'
        WHEN regexp_matches(lower(text), '^[a-z][0-9][0-9]') THEN left(lower(text), 3)
    END AS code
FROM (SELECT *, unnest([main_dg_code, other_dg_code]) AS text FROM dg_from_report)
WHERE code IS NOT NULL
