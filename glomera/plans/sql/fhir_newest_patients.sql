-- uses: fhir_valid_patients
SELECT *, resource ->> '$.meta.versionId' AS version_id, resource ->> '$.meta.lastUpdated' AS written,
    CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(written AS TIMESTAMPTZ)))
    END AS last_updated
FROM fhir_valid_patients
QUALIFY 1 = row_number() OVER (
    PARTITION BY resource_id ORDER BY last_updated DESC NULLS LAST, line_id DESC, entry_no DESC
)
