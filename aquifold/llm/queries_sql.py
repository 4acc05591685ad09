"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JACCARD_COMPONENTS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS.format(_LOWER_ASCII.format("text"))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 2], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS place FROM texts WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, other_id, 2 * common = a.n_shingles + b.n_shingles AS equal
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    coalesce((SELECT min(other_id) FROM links WHERE links.doc_id = sizes.doc_id AND equal), doc_id) AS representative
FROM sizes
"""

REPEATED_WORD_REMOVAL = f"""
WITH
texts AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS content
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT *, content IS NOT NULL AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeated
    FROM windows
),
covered AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

TOP_INNER_PRODUCTS = """
WITH
components AS (
    SELECT vec_id, unnest(range(len(embedding))) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS component
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.component * c.component)::BIGINT AS score
    FROM components q JOIN components c USING (place)
    WHERE q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

TOP_COLLOCATIONS = rf"""
WITH
pieces AS (
    SELECT lang, unnest(regexp_split_to_array({_LOWER_ASCII.format("text")}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
places AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS place FROM split),
counts AS (
    SELECT lang, w[place : place + size - 1] AS words, count(*) AS f
    FROM places, range(1, 4) sizes(size) WHERE place + size - 1 <= len(w) GROUP BY ALL
),
candidates AS (SELECT * FROM counts WHERE len(words) > 1 AND f >= 10),
hosts AS (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (FROM hosts h WHERE h.lang = c.lang AND h.words = c.words AND 100 * h.f >= 50 * c.f)
),
scored AS (
    SELECT
        c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * c.f * c.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
