-- uses: ckd_mentions, stated_codes, looked_up_codes, primary_cases
SELECT *, count(*) AS n_patients
FROM (
    SELECT EXISTS (FROM primary_cases c WHERE c.patient = p.patient) AS by_main_code,
        EXISTS (FROM ckd_mentions c WHERE c.patient = p.patient AND mentioned) AS by_mention,
        EXISTS (FROM stated_codes c WHERE c.patient = p.patient AND code = 'n18') AS by_text_rule,
        EXISTS (FROM looked_up_codes c WHERE c.patient = p.patient AND code = 'n18') AS by_dictionary
    FROM (SELECT DISTINCT patient FROM dg_from_report WHERE patient IS NOT NULL) p
)
GROUP BY ALL
