-- uses: fhir_resources
SELECT *, resource ->> 'id' AS resource_id, resource ->> 'gender' AS gender, resource ->> 'birthDate' AS birth_date,
    from_json(resource -> 'name', '[{"use": "VARCHAR", "family": "VARCHAR", "given": ["VARCHAR"]}]') AS names,
    from_json(resource -> 'telecom', '[{"system": "VARCHAR", "value": "VARCHAR", "use": "VARCHAR"}]') AS telecoms
FROM fhir_resources
WHERE (resource ->> 'resourceType') = 'Patient'
    AND json_type(resource, '$.id') = 'VARCHAR' AND resource_id <> ''
    AND coalesce(gender, 'unknown') IN ('male', 'female', 'other', 'unknown')
    AND (birth_date IS NULL OR (
        json_type(resource, '$.birthDate') = 'VARCHAR'
        AND regexp_full_match(birth_date, '\d{4}(-\d\d){0,2}')
        AND try_cast(left(birth_date || '-01-01', 10) AS DATE) >= DATE '0001-01-01'
    ))
    AND list_has_all(['ARRAY', 'NULL'], json_type(resource, ['$.name', '$.telecom']))
    AND list_has_all(['OBJECT'], json_type(resource, '$.name[*]') || json_type(resource, '$.telecom[*]'))
    AND list_has_all(['ARRAY', 'NULL'], json_type(resource, '$.name[*].given'))
    AND list_has_all(['VARCHAR', 'NULL'], flatten([
        json_type(resource, '$.name[*].use'), json_type(resource, '$.name[*].family'),
        json_type(resource, '$.name[*].given[*]'), json_type(resource, '$.telecom[*].system'),
        json_type(resource, '$.telecom[*].value'), json_type(resource, '$.telecom[*].use')
    ]))
