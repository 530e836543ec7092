"""What the corpus queries with one right answer must return, stated plainly in DuckDB SQL. Tests compare the two."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words_cte_sql(table: str, key: str, text: str, word: str) -> str:
    words = f"regexp_extract_all(coalesce({text}, ''), '{word}')"
    return f"MATERIALIZED (SELECT {key}, row_number() OVER () AS row_no, {words} AS words FROM {table})"


def _ngrams_sql(texts: str, widths: str) -> str:
    """For each width and each word's place, the phrase of that many words from there, or up to the end of its text."""
    return f"""(
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY row_no, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
        ) AS phrase
        FROM (
            SELECT * EXCLUDE (words), len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) start
            FROM {texts}
        ), ({widths}) widths(width)
    )"""


BENCHMARK_CONTAMINATION_SQL = f"""
    WITH texts AS {_words_cte_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN)},
    items AS {_words_cte_sql("benchmark", "item_id", _LOWERCASE_TEXT_SQL, _ALPHANUMERIC_PATTERN)},
    windows AS (
        SELECT item_id::VARCHAR AS item_id, least(n_words, 10) AS width, phrase
        FROM {_ngrams_sql("items", "SELECT 10")} WHERE start <= greatest(n_words - 9, 1)
    ),
    phrases AS {_ngrams_sql("texts", "SELECT DISTINCT width FROM windows")},
    hits AS (
        SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
               string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
        FROM (SELECT *, unnest(range(start, start + width)) AS place FROM phrases JOIN windows USING (width, phrase))
        GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit NOTNULL AS contaminated
    FROM texts LEFT JOIN hits USING (row_no)
"""

NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE texts AS {_words_cte_sql("documents", "doc_id", _LOWERCASE_TEXT_SQL, _NON_WHITESPACE_PATTERN)},
    shingles AS (
        SELECT DISTINCT row_no, phrase AS shingle
        FROM {_ngrams_sql("texts", "SELECT 3")} WHERE start <= greatest(n_words - 2, 1)
    ),
    sizes AS (SELECT row_no, doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL),
    links AS (
        SELECT one.doc_id AS source, other.doc_id AS target
        FROM (
            SELECT a.row_no AS one_row, b.row_no AS other_row, count(*) AS shared
            FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
        )
        JOIN sizes one ON one.row_no = one_row JOIN sizes other ON other.row_no = other_row
        WHERE 100 * shared >= 85 * (one.size + other.size - shared)
    ),
    reached AS (
        SELECT doc_id, doc_id AS source FROM sizes UNION SELECT doc_id, target FROM reached JOIN links USING (source)
    )
    SELECT doc_id, size AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
    FROM sizes LEFT JOIN (SELECT doc_id, min(source) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

REPEATED_PASSAGES_SQL = f"""
    WITH texts AS {_words_cte_sql("documents", "doc_id", "text", _NON_WHITESPACE_PATTERN)},
    windows AS (FROM {_ngrams_sql("texts", "SELECT 13")} WHERE start <= n_words - 12),
    removed AS (
        SELECT row_no, unnest(range(start, start + 13)) AS place
        FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
    ),
    kept AS (
        SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
        FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        ANTI JOIN removed USING (row_no, place) GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(kept_words, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (row_no)
"""
