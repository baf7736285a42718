-- uses: observed_descriptions
SELECT *
FROM (
    SELECT left(kod_s_teckou, 3) AS code, nazev AS description FROM mkn_10
    UNION SELECT left(kod_s_teckou, 3), nazev_plny FROM mkn_10
    UNION SELECT code, description FROM observed_descriptions
)
WHERE code IS NOT NULL AND description IS NOT NULL
