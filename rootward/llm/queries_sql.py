"""Brute-force DuckDB reference queries for the corpus reports that can be expressed in SQL."""

_WORDS = r"""
worded AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
"""

THRESHOLD_TOP_K = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

REPEATED_PASSAGES = f"""
WITH {_WORDS},
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
later AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
),
covered AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

SITE_BOILERPLATE = """
WITH split AS (SELECT doc_id, [source] AS host, string_split(text, chr(10)) AS lines FROM documents),
placed AS (SELECT doc_id, host, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM placed),
totals AS (SELECT host, count(*) AS host_pages FROM split GROUP BY host),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY host, bare) AS pages,
        bare <> '' AND pages >= 5 AND pages / host_pages > 0.02 AS dropped
    FROM trimmed JOIN totals USING (host)
),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS rest,
        count(*) FILTER (dropped) AS n_dropped
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, rest AS text, lang, source, length(rest) AS n_chars, coalesce(n_dropped, 0) AS n_lines_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
