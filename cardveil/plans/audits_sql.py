"""DuckDB reference queries for the validation reports and column profiles."""

from cardveil.plans.shared_sql import (
    CARD_VALUES_CTE,
    EXTRACT_CELLS_CTES,
    EFFECTIVE_MAP_CTE,
    candidates,
    digits,
    leaks,
    is_luhn_valid,
    token,
)

OVERLENGTH_REPORT = f"""
    WITH {EXTRACT_CELLS_CTES}
    SELECT table_name, file_name, column_name, count(*) AS overlong_values, max(length(cell))::INT AS max_length
    FROM extract_cells WHERE role = 'key' AND length(cell) > 16 GROUP BY ALL"""

SCAN_LEAKS = f"""
    WITH {EXTRACT_CELLS_CTES}
    SELECT DISTINCT table_name, file_name, row_id, column_name, ordinal, '************' || right(number, 4) AS masked
    FROM extract_leaks"""

RECONCILE_ROW_COUNTS = f"""
    WITH {EFFECTIVE_MAP_CTE}, {CARD_VALUES_CTE}
    SELECT table_name, file_name, count(*) AS rows_in, count(*) AS rows_out,
           count(card_key) AS keyed_in, count(token) AS keyed_out,
           count(DISTINCT card_key) AS distinct_keys, count(DISTINCT token) AS distinct_tokens,
           distinct_keys = distinct_tokens AS balanced
    FROM (SELECT *, {token("card_key")} AS token FROM card_values WHERE column_name = 'card_no') GROUP BY 1, 2"""

KEY_COLUMN_QUALITY = f"""
    WITH {CARD_VALUES_CTE}
    SELECT table_name, column_name,
           CASE WHEN value IS NULL THEN 'missing' WHEN length(value) > 16 THEN 'overlength'
                WHEN number = '' THEN 'no_digits' WHEN length(number) < 14 THEN 'too_short'
                WHEN NOT {is_luhn_valid("number")} THEN 'luhn_failed' WHEN number <> value THEN 'decorated'
                ELSE 'clean' END AS value_class,
           count(*) AS value_count, count(DISTINCT value) AS distinct_values
    FROM (SELECT *, {digits("value")} AS number FROM card_values) GROUP BY 1, 2, 3"""

MERGED_SPELLINGS = f"""
    WITH {EFFECTIVE_MAP_CTE}, {CARD_VALUES_CTE}
    SELECT {token("card_key")} AS token, spellings, value_count, card_key = '0000000000000000' AS zero_key
    FROM (SELECT card_key, count(DISTINCT value) AS spellings, count(*) AS value_count
          FROM card_values WHERE card_key IS NOT NULL GROUP BY 1 HAVING spellings > 1)"""

ALREADY_TOKENIZED_FILES = f"""
    WITH {CARD_VALUES_CTE}
    SELECT table_name, file_name, count(card_key) AS distinct_keys,
           count(*) FILTER (card_key IN (SELECT card_key FROM token_map)) AS known_as_key,
           count(*) FILTER (card_key IN (SELECT token FROM token_map)) AS known_as_token,
           count(*) FILTER ({is_luhn_valid("card_key")}) AS luhn_valid_keys, known_as_token > known_as_key AS suspect
    FROM (SELECT DISTINCT table_name, file_name, card_key FROM card_values WHERE column_name = 'card_no')
    GROUP BY 1, 2"""

AUDIT_SKIP_LISTS = f"""
    WITH {EFFECTIVE_MAP_CTE}, {EXTRACT_CELLS_CTES},
    skipped AS (SELECT * FROM extract_cells WHERE role = 'skipped')
    SELECT table_name, column_name, filled_cells, count(card_key) AS leaks, count(stored_key) AS known_cards,
           CASE WHEN known_cards > 0 THEN 'exposed' WHEN leaks > 0 THEN 'noisy' ELSE 'quiet' END AS verdict
    FROM (SELECT table_name, column_name, count(cell) AS filled_cells
          FROM extract_columns c LEFT JOIN skipped USING (table_name, column_name)
          WHERE c.role = 'skipped' GROUP BY 1, 2)
    LEFT JOIN ({leaks("skipped")}) USING (table_name, column_name) LEFT JOIN in_force ON stored_key = card_key
    GROUP BY 1, 2, 3"""

DISCOVER_CARD_COLUMNS = f"""
    WITH {EXTRACT_CELLS_CTES},
    searched AS (SELECT *, list_filter(found, lambda candidate: {is_luhn_valid(digits("candidate"))}) AS cards
                 FROM (SELECT *, {candidates("cell")} AS found FROM extract_cells))
    SELECT table_name, column_name, count(cell) AS filled_cells, count(*) FILTER (len(found) > 0) AS candidate_cells,
           count(*) FILTER (len(cards) > 0) AS card_cells, count(*) FILTER (cards[1] = cell) AS whole_card_cells,
           sum(len(cards)) / nullif(sum(len(found)), 0) AS luhn_share
    FROM extract_columns LEFT JOIN searched USING (table_name, column_name) GROUP BY 1, 2"""
