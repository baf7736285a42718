-- uses: fhir_newest_patients
SELECT resource_id, line_id, entry_no, version_id, last_updated, gender, birth_date, names[1].family AS family
FROM fhir_newest_patients
