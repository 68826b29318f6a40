"""DuckDB SQL for the expected results of the tokenization and free-text queries."""

from cardveil.plans.shared_sql import (
    EFFECTIVE_MAP_CTE,
    NOTE_SEGMENTS_CTES,
    PROTECTED_NOTES_CTES,
    key,
    protected_texts_sql,
    token,
)


def _token_origin_sql(column: str) -> str:
    return f"""CASE WHEN {key(column)} IN (SELECT stored_key FROM in_force) THEN 'stored'
                    WHEN {key(column)} IS NOT NULL THEN 'minted' END"""


def _protected_page_texts_sql(column: str) -> str:
    return protected_texts_sql(
        f"(SELECT page_id, {column} AS cell FROM pages)", "page_id"
    )


TOKENIZE_KEY_COLUMNS = f"""
    WITH {EFFECTIVE_MAP_CTE}
    SELECT auth_id, file_name, {token(key("card_no"))} AS card_token, {_token_origin_sql("card_no")} AS card_origin,
           {token(key("account_no"))} AS account_token, {_token_origin_sql("account_no")} AS account_origin
    FROM card_auths"""

TOKENIZE_TEXT = f"""
    WITH {EFFECTIVE_MAP_CTE},
    rewritten AS ({protected_texts_sql("(SELECT doc_id, text AS cell FROM documents)", "doc_id")})
    SELECT doc_id, rewritten.text AS protected_text, coalesce(cards, 0) AS cards_replaced
    FROM documents LEFT JOIN rewritten USING (doc_id)"""

TOKENIZE_TEXT_COLUMNS = f"""
    WITH {EFFECTIVE_MAP_CTE}, addresses AS ({_protected_page_texts_sql("url")}), markup AS ({_protected_page_texts_sql("html")})
    SELECT page_id, addresses.text AS url, markup.text AS html
    FROM pages LEFT JOIN addresses USING (page_id) LEFT JOIN markup USING (page_id)"""

EXTRACT_CANDIDATES = f"""
    WITH {NOTE_SEGMENTS_CTES}
    SELECT note_id, column_name, ordinal,
           (sum(length(gap || candidate)) OVER (PARTITION BY note_id, column_name ORDER BY ordinal)
              - length(candidate) + 1)::INT AS start_pos,
           candidate, card_key IS NOT NULL AS luhn_valid, card_key
    FROM note_segments WHERE candidate IS NOT NULL"""

SEGMENT_TEXT = f"""
    WITH {EFFECTIVE_MAP_CTE}, {NOTE_SEGMENTS_CTES}
    SELECT note_id, column_name, ordinal, gap, coalesce(candidate, '') AS candidate, {token("card_key")} AS token
    FROM note_segments s WHERE s.candidate IS NOT NULL OR gap <> '' OR ordinal = 1"""

REASSEMBLE_TEXT = f"""
    WITH {EFFECTIVE_MAP_CTE}, {PROTECTED_NOTES_CTES}
    SELECT * FROM (SELECT note_id FROM card_notes) LEFT JOIN protected_notes USING (note_id)"""

SCAN_BLIND_SPOTS = rf"""
    WITH {EFFECTIVE_MAP_CTE}, {NOTE_SEGMENTS_CTES},
    blanked AS (
        SELECT note_id, column_name,
               translate(string_agg(gap || CASE WHEN card_key IS NULL THEN coalesce(candidate, '') ELSE 'X' END,
                                    '' ORDER BY ordinal), '０１２３４５６７８９', '0123456789') AS text
        FROM note_segments GROUP BY 1, 2),
    chains AS (
        SELECT note_id, column_name, regexp_extract_all(
                 unnest(regexp_extract_all(text, '[0-9]+(?:[-\s\x0B./\x{{A0}}\x{{3000}}]{{1,3}}[0-9]+)*')), '[0-9]+')
                 AS runs
        FROM blanked),
    spans AS (
        SELECT note_id, column_name, array_to_string(runs[start:start + more], '') AS number
        FROM (SELECT *, unnest(range(least(16, len(runs) - start + 1))) AS more
              FROM (SELECT *, generate_subscripts(runs, 1) AS start FROM chains)))
    SELECT note_id, column_name, stored_token AS token, count(*) AS misses
    FROM spans JOIN in_force ON stored_key = lpad(number, 16, '0')
    WHERE length(number) BETWEEN 14 AND 16 GROUP BY ALL"""

MISTYPED_CARDS = f"""
    WITH {EFFECTIVE_MAP_CTE}, {NOTE_SEGMENTS_CTES},
    variants AS (
        SELECT *, left(typed, place - 1) || unnest(range(10)) || substr(typed, place + 1) AS variant
        FROM (SELECT note_id, column_name, ordinal, lpad(right(number, 16), 16, '0') AS typed,
                     unnest(range(1, 17)) AS place
              FROM note_segments WHERE candidate IS NOT NULL AND card_key IS NULL))
    SELECT note_id, column_name, ordinal, count(*)::INT AS neighbours, arg_min(stored_token, stored_key) AS token,
           arg_min(place, stored_key)::INT AS wrong_pos
    FROM variants JOIN in_force ON stored_key = variant WHERE variant <> typed GROUP BY ALL"""
