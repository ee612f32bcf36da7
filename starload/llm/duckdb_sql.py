"""DuckDB reference queries for the corpus jobs with exact results, enumerating every window and pair by brute force."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

BYTE_DEDUP_QUERY = """
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(doc_id, 9223372036854775807) AS seniority,
        hex(coalesce(text, '')) AS digits
    FROM documents),
pieces AS MATERIALIZED (
    SELECT row_no, seniority, skipped, substr(digits, 2 * skipped + 1, 2 * (100 + 49)) AS piece
    FROM (SELECT *, unnest(range(0, strlen(digits) // 2, 100)) AS skipped FROM texts)),
singles AS MATERIALIZED (
    SELECT row_no, seniority, skipped + i AS place, substr(piece, 2 * i + 1, 100) AS content, content[:2] AS byte
    FROM (SELECT *, unnest(range(least(strlen(piece) // 2, 100))) AS i FROM pieces)),
later AS (
    SELECT row_no, place FROM singles WHERE strlen(content) = 100
    QUALIFY seniority > min(seniority) OVER (PARTITION BY content)),
judged AS (
    SELECT singles.*, coalesce(singles.place < later.place + 50, false) AS removed,
        removed AND NOT lag(removed, 1, false) OVER (PARTITION BY singles.row_no ORDER BY singles.place) AS opens
    FROM singles ASOF LEFT JOIN later ON singles.row_no = later.row_no AND singles.place >= later.place)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT row_no, doc_id FROM texts) LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id"""

WORD_DEDUP_QUERY = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS.format("text")} AS words FROM documents),
windows AS (
    SELECT row_no, unnest(range(1, len(words) - 33)) AS place,
        unnest([array_to_string(words[i:i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS content
    FROM texts),
repeated AS (SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1),
singles AS (SELECT row_no, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM texts),
judged AS (
    SELECT singles.*, coalesce(singles.place < repeated.place + 35, false) AS removed
    FROM singles ASOF LEFT JOIN repeated ON singles.row_no = repeated.row_no AND singles.place >= repeated.place)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT row_no, doc_id FROM texts) LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, list_distinct([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM (SELECT doc_id, {_WORDS.format(_LOWER_CASE)} AS words FROM documents)),
entries AS (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (row_no))
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE row_no = sets.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE row_no = sets.row_no) AS n_links
FROM sets"""
