"""Brute-force DuckDB SQL reference implementations of selected queries, used as test oracles."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_OVERLAP = rf"""
WITH docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark),
sized AS (SELECT *, least(len(words), 10) AS span FROM items WHERE len(words) > 0),
windows AS (
    SELECT item_id, span,
        unnest([array_to_string(words[i : i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS passage
    FROM sized
),
stretches AS (
    SELECT doc_id, span, unnest(range(1, len(words) - span + 2)) AS start,
        unnest([array_to_string(words[i : i + span - 1], ' ') FOR i IN range(1, len(words) - span + 2)]) AS passage
    FROM docs, (SELECT DISTINCT span FROM sized)
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + span)) AS place
    FROM stretches JOIN windows USING (span, passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM docs WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

_TERMS = rf"unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"

RANKED_DOCUMENTS = f"""
WITH postings AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY doc_id),
corpus AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM lengths),
factors AS (SELECT doc_id, 100 - 75 + (75 * n * n_documents) // n_terms AS m FROM lengths, corpus),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_documents
),
scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN factors USING (doc_id) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
