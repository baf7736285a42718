-- uses: uncoded_texts
-- DuckDB's levenshtein counts bytes, so each character that descriptions use is first mapped to one byte,
-- and every other character to a further one. That is exact for up to 126 distinct characters.
WITH alphabet AS (
    SELECT list(DISTINCT letter) AS letters
    FROM (SELECT unnest(string_split(lower(description), '')) AS letter FROM code_dictionary)
), spelled AS (
    SELECT written, array_to_string(list_transform(
        string_split(lower(written), ''), lambda letter: chr(1 + coalesce(list_position(letters, letter), 0))
    ), '') AS bytes
    FROM (SELECT other_dg_code AS written FROM uncoded_texts UNION SELECT description FROM code_dictionary), alphabet
), texts AS (
    SELECT other_dg_code, n_lines, bytes, length(bytes) + unnest(range(-2, 3)) AS size
    FROM uncoded_texts JOIN spelled ON written = other_dg_code
    WHERE length(other_dg_code) >= 8
), entries AS (
    SELECT code, description, bytes, length(bytes) AS size FROM code_dictionary JOIN spelled ON written = description
)
SELECT other_dg_code, description, code, levenshtein(t.bytes, e.bytes)::INT AS distance, n_lines
FROM texts t JOIN entries e USING (size)
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY other_dg_code ORDER BY distance, code, description) = 1
