-- uses: fhir_valid_patients
SELECT * EXCLUDE (resource) FROM fhir_valid_patients
