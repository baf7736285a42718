WITH parsed AS (
    SELECT line_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM fhir_export
), listed AS (
    SELECT line_id,
        CASE WHEN (doc ->> 'resourceType') = 'Bundle'
            THEN list_transform(json_extract(doc, '$.entry[*]'), lambda entry: json_extract(entry, '$.resource'))
            ELSE [doc]
        END AS found
    FROM parsed
)
SELECT line_id, unnest(range(len(found)))::INT AS entry_no, unnest(found) AS resource FROM listed
