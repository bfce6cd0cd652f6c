"""DuckDB reference SQL for the corpus query outputs that have an exact specification."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NUMBERED_WORDS = "SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(size)) AS place FROM split"


def _word_ngrams_sql(n: int) -> str:
    """Build SQL for each word n-gram (`run`) and its position (`place`). A text under `n` words yields one run of all its words."""
    word_exprs = ", ".join(f"lead(word, {offset}) OVER in_text" for offset in range(n))
    return f"""
        SELECT doc_id, place, concat_ws(' ', {word_exprs}) AS run FROM ({_NUMBERED_WORDS})
        WINDOW in_text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(size - {n}, 0)
    """


BASE_QUALITY_SIGNALS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, run) AS times FROM ({_word_ngrams_sql(8)})
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS words
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS covered FROM windows WHERE times > 1) GROUP BY doc_id
)
SELECT doc_id, len(split.words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats.words, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

LICENSE_FAMILY_MENTIONS = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), families(phrase, label) AS (
    VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
        (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')
), mentions AS (
    SELECT doc_id, label,
        unnest(list_filter(range(len(words)), lambda place: words[place + 1:place + len(phrase)] = phrase)) AS place
    FROM split JOIN families ON list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WORDS.format(_LOWERED)} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, run AS shingle FROM ({_word_ngrams_sql(3)})
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS.format("text")}) AS size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
