-- uses: fhir_resources
WITH observations AS (
    SELECT line_id, entry_no, resource ->> 'id' AS observation_id,
        try_cast(regexp_extract(resource ->> '$.subject.reference', '^Patient/(\d+)$', 1) AS BIGINT) AS patient,
        try_cast(regexp_extract(
            resource ->> 'effectiveDateTime', '^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?(Z|[+-]\d\d:\d\d)?$', 1
        ) AS TIMESTAMP) AS entry,
        try_cast(regexp_extract(list_filter(
            json_extract(resource, '$.code.coding[*]'), lambda coding: (coding ->> 'system') = 'urn:example:nclp'
        )[1] ->> 'code', '^\d+$') AS INT) AS nclp,
        CASE WHEN json_type(resource, '$.valueQuantity.value') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (resource ->> '$.valueQuantity.value')::DOUBLE
        END AS lab_value,
        resource ->> '$.valueQuantity.unit' AS unit
    FROM fhir_resources
    WHERE (resource ->> 'resourceType') = 'Observation' AND (resource ->> 'status') = 'final'
)
SELECT * FROM observations
WHERE patient IS NOT NULL AND entry IS NOT NULL AND nclp IS NOT NULL AND isfinite(lab_value)
