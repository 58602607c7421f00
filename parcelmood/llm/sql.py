"""DuckDB reference implementations of the corpus queries that can be expressed in SQL, used as test oracles."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATE_GROUPS = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
), urls AS (
    SELECT page_id, {_LOWER.format("part.host")} AS host, part.path AS path FROM parts
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

BACKOFF_SCORES = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWER.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), tokens AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS w3 FROM split
), trigrams AS (
    SELECT *, lag(w3, 1) OVER text AS w2, lag(w3, 2) OVER text AS w1
    FROM tokens WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT doc_id, place, greatest(count(*) OVER () - n_words, 1) AS c0,
           count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY doc_id, w3) AS c1,
           count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY doc_id, w2, w3) AS c2,
           count(w1) OVER (PARTITION BY w1, w2, w3) - count(w1) OVER (PARTITION BY doc_id, w1, w2, w3) AS c3
    FROM trigrams
), scored AS (
    SELECT doc_id, c1, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS steps_back,
           CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text WHEN c2 > 0 THEN c2 / lag(c1) OVER text
                ELSE greatest(c1, 1) / c0 END AS ratio
    FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), summed AS (
    SELECT doc_id, count(ratio) AS n_words, count(*) FILTER (c1 = 0) AS unknown_words,
           count(*) FILTER (steps_back = 0) AS full_matches,
           coalesce(sum(log10(ratio) + steps_back * log10(0.4)), 0) AS log10_score
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id
)
SELECT *, pow(10, -log10_score / nullif(n_words, 0)) AS perplexity FROM summed
"""
