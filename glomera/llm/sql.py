"""What two of the jobs return, as plain DuckDB SQL that compares everything with everything. Tests hold both equal."""

_WORDS_EXPR = (
    r"regexp_extract_all(lower(coalesce(text, '')), '(?:[\p{L}\p{N}]\p{M}*)+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, {_WORDS_EXPR} AS words FROM documents
    UNION
    SELECT true, item_id, {_WORDS_EXPR} FROM benchmark
), sets AS (
    SELECT is_item, id, row_number() OVER () AS text_no,
        list_distinct([array_to_string(words[start:start + 4], ' ') FOR start IN range(1, len(words) - 3)]) AS own
    FROM texts
), shingles AS (
    SELECT is_item, id, text_no, len(own) AS size, unnest(own) AS shingle FROM sets
), held AS (
    SELECT doc.id AS doc_id, item.id AS item_id, count(*) / item.size AS share
    FROM shingles doc JOIN shingles item USING (shingle)
    WHERE item.is_item AND NOT doc.is_item
    GROUP BY doc.id, item.id, item.text_no, item.size
    HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, list_sort(list_distinct(list(item_id))) AS item_ids,
    coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN held USING (doc_id)
GROUP BY doc_id
"""

SIMILAR_DOCUMENTS = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_EXPR} AS words FROM documents
), counts AS (
    SELECT doc_id, length, word, count(*) AS tf
    FROM (SELECT doc_id, len(words) AS length, unnest(words) AS word FROM texts)
    GROUP BY ALL
), rarity AS (
    SELECT word, ln(1 + ((SELECT count(*) FROM texts) - count(*) + 0.5) / (count(*) + 0.5)) AS idf
    FROM counts
    GROUP BY word
), scores AS (
    SELECT asked.doc_id AS query_id, doc.doc_id, round(sum(
        asked.tf * idf * 2.2 * doc.tf
            / (doc.tf + 1.2 * (0.25 + 0.75 * doc.length / (SELECT avg(len(words)) FROM texts)))
    ), 6) AS score
    FROM counts asked JOIN counts doc USING (word) JOIN rarity USING (word)
    WHERE asked.doc_id % 50 = 0
    GROUP BY 1, 2
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
QUALIFY rank <= 10
"""
