-- uses: stated_codes, looked_up_codes
WITH wordings AS (
    SELECT written_code, description, min(since) AS since
    FROM (
        SELECT left(kod_s_teckou, 3) AS written_code, unnest([nazev, nazev_plny]) AS description,
            DATE '-infinity' AS since
        FROM mkn_10
        UNION ALL
        SELECT left(main_dg_code, 3), string_split(main_dg_code, ': ')[2], load_date FROM dg_from_report
    )
    GROUP BY ALL
)
SELECT patient, year(report_date)::INT AS dg_year, code, min(load_date) AS known_since
FROM (
    SELECT patient, report_date, code, load_date FROM stated_codes
    UNION ALL
    SELECT patient, report_date, code, greatest(load_date, since)
    FROM looked_up_codes JOIN wordings USING (written_code, description)
)
GROUP BY ALL
