"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pN_]+')"

_SHINGLES = """
SELECT DISTINCT {id}, n_words, word
           || if(n_words > 1, ' ' || lead(word, 1) OVER text, '')
           || if(n_words > 2, ' ' || lead(word, 2) OVER text, '')
           || if(n_words > 3, ' ' || lead(word, 3) OVER text, '')
           || if(n_words > 4, ' ' || lead(word, 4) OVER text, '') AS shingle
FROM (
    SELECT {id}, n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM {table})
WINDOW text AS (PARTITION BY {id}, n_words ORDER BY place)
QUALIFY shingle IS NOT NULL"""

CONTAINED_ITEMS_SQL = f"""
WITH item_words AS (
    SELECT item_id, words, least(len(words), 5) AS n_words
    FROM (SELECT item_id, {_WORDS} AS words FROM benchmark)
    WHERE len(words) > 0
), doc_words AS (
    SELECT doc_id, {_WORDS} AS words, n_words
    FROM documents, (SELECT DISTINCT n_words FROM item_words)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles
    FROM ({_SHINGLES.format(id="item_id", table="item_words")})
)
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles,
       count(*) / item_shingles AS containment
FROM ({_SHINGLES.format(id="doc_id", table="doc_words")}) JOIN items USING (shingle)
GROUP BY doc_id, item_id, item_shingles
HAVING containment >= 0.8"""
