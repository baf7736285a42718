-- uses: pivot_labs
SELECT patient, (count(COLUMNS('^(\d+)$')) > 0)::INT AS "has_\1" FROM pivot_labs GROUP BY patient
