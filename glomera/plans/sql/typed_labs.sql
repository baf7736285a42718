-- Every raw lab row with its time and number, null where unreadable.
SELECT *,
    CASE WHEN regexp_full_match(entry_time, '\d\d\.\d\d\.\d{4} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
        THEN entry_date + try_strptime(entry_time, '%d.%m.%Y %H:%M:%S')::TIME
    END AS entry,
    CASE WHEN regexp_full_match(value_number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(value_number AS DOUBLE))
        THEN try_cast(value_number AS DOUBLE)
    END AS lab_value
FROM labs_all
