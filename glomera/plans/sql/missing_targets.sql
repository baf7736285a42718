-- uses: clean_labs, egfr_results, select_test
SELECT patient,
    NOT EXISTS (FROM patient_bsa b WHERE b.patient = p.patient) AS lacks_bsa,
    NOT EXISTS (FROM select_test t WHERE t.patient = p.patient) AS lacks_unit
FROM (SELECT patient FROM clean_labs WHERE nclp = 17339 EXCEPT SELECT patient FROM egfr_results) p
