-- uses: code_dictionary
SELECT patient, report_date, load_date, description, d.code AS written_code,
    CASE WHEN lower(d.code) = 'n19' THEN 'n18' ELSE lower(d.code) END AS code
FROM dg_from_report
JOIN code_dictionary d ON other_dg_code = description
