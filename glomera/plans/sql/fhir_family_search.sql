-- uses: fhir_newest_patients
SELECT *, resource_id = min(resource_id) OVER () AS is_first
FROM (
    SELECT resource_id,
        list_filter(names, lambda name: starts_with(lower(name.family), 'drumel'))[1].family AS family,
        gender, birth_date
    FROM fhir_newest_patients
)
WHERE family IS NOT NULL
