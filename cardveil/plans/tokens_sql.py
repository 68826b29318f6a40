"""DuckDB SQL for the expected results of the token map queries."""

from cardveil.plans.shared_sql import (
    CARD_COLUMNS,
    CARD_VALUES_CTE,
    EFFECTIVE_MAP_CTE,
    USED_KEYS_CTES,
    key,
    token,
)

_IS_NEW_KEY = (
    "card_key IS NOT NULL AND card_key NOT IN (SELECT stored_key FROM in_force)"
)

MERGE_TOKEN_MAP = f"""
    WITH {EFFECTIVE_MAP_CTE}
    SELECT stored_key AS card_key, stored_token AS token, NULL::BIGINT AS delivery_id FROM in_force
    UNION ALL
    SELECT card_key, token, delivery_id FROM map_imports
    WHERE {_IS_NEW_KEY} AND delivery_id NOT IN (SELECT delivery_id FROM map_imports WHERE token IS NULL)
    QUALIFY row_number() OVER (PARTITION BY card_key ORDER BY delivery_id, token) = 1"""

NEW_SEED_ROWS = f"SELECT * FROM ({MERGE_TOKEN_MAP}) WHERE delivery_id IS NOT NULL"

COMPACT_TOKEN_MAP = """
    SELECT card_key, min(token) AS token, count(*) AS stored_rows, count(DISTINCT token) AS distinct_tokens
    FROM token_map WHERE card_key IS NOT NULL GROUP BY 1"""

GROW_TOKEN_MAP = f"""
    WITH {EFFECTIVE_MAP_CTE}, {USED_KEYS_CTES}
    SELECT card_key, {token("card_key")} AS token FROM used_keys WHERE {_IS_NEW_KEY}"""

MINT_VIA_SERVICE = f"""
    WITH {EFFECTIVE_MAP_CTE}, {CARD_VALUES_CTE}
    SELECT DISTINCT card_key, {token("card_key")} AS token FROM card_values
    WHERE table_name = 'card_auths' AND {_IS_NEW_KEY}"""

MINT_COMPLETENESS = """
    SELECT request_id, len(batch_input)::INT AS keys_sent, len(batch_results)::INT AS items_returned,
           coalesce(len(list_filter(batch_results,
                                    lambda item, place: place <= len(batch_input) AND item.encoded_value IS NULL)),
                    0)::INT AS missing_values,
           CASE WHEN batch_results IS NULL THEN 'no_reply' WHEN missing_values > 0 THEN 'missing_value'
                WHEN items_returned < keys_sent THEN 'short_reply' ELSE 'complete' END AS verdict
    FROM mint_batches"""

APPEND_MINTED_PAIRS = f"""
    WITH {EFFECTIVE_MAP_CTE},
    answers AS (SELECT request_id, sent_at, place, card_key, batch_results[place].encoded_value AS token
                FROM (SELECT *, generate_subscripts(batch_input, 1) AS place, unnest(batch_input) AS card_key
                      FROM mint_batches))
    SELECT card_key, token, request_id FROM answers
    WHERE {_IS_NEW_KEY} AND request_id NOT IN (SELECT request_id FROM answers WHERE token IS NULL)
    QUALIFY row_number() OVER (PARTITION BY card_key ORDER BY sent_at, request_id, place) = 1"""

MINT_DEMAND = f"""
    WITH {EFFECTIVE_MAP_CTE}, {CARD_VALUES_CTE},
    uses AS (SELECT DISTINCT file_name, card_key, {_IS_NEW_KEY} AS unseen,
                    file_name = min(file_name) OVER (PARTITION BY card_key) AS is_first
             FROM card_values WHERE table_name = 'card_auths'),
    counts AS (SELECT file_name, count(card_key) FILTER (NOT unseen) AS stored_keys,
                      count(*) FILTER (unseen AND NOT is_first) AS reused_keys,
                      count(*) FILTER (unseen AND is_first) AS new_keys
               FROM uses GROUP BY 1)
    SELECT *, (new_keys + 99999) // 100000 AS requests,
           ((SELECT count(*) FROM in_force) + sum(new_keys) OVER (ORDER BY file_name))::BIGINT AS map_size
    FROM counts"""


def _integrity_check_sql(table: str) -> str:
    complete_pairs = f"{table} WHERE card_key IS NOT NULL AND token IS NOT NULL"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS pair_rows,
           count(*) - count(card_key) AS null_keys, count(*) - count(token) AS null_tokens,
           count(*) FILTER (NOT regexp_full_match(card_key, '[0-9]{{16}}')) AS malformed_keys,
           count(*) FILTER (NOT regexp_full_match(token, '[0-9]{{16}}')) AS malformed_tokens,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT card_key, token FROM {table})) AS repeated_rows,
           (SELECT count(*) FROM (SELECT 1 FROM {complete_pairs} GROUP BY card_key HAVING count(DISTINCT token) > 1))
             AS conflicting_keys,
           (SELECT count(*) FROM (SELECT 1 FROM {complete_pairs} GROUP BY token HAVING count(DISTINCT card_key) > 1))
             AS shared_tokens,
           count(DISTINCT card_key) FILTER (card_key = token) AS self_mapped_keys, count(*) = count(token) AS usable
    FROM {table}"""


TOKEN_MAP_INTEGRITY = f"{_integrity_check_sql('token_map')} UNION ALL {_integrity_check_sql('map_imports')}"

TOKEN_COLLISIONS = f"""
    WITH {EFFECTIVE_MAP_CTE}
    SELECT stored_token AS token, count(DISTINCT stored_key) AS key_count, count(DISTINCT card_key) AS keys_in_use,
           count(card_key) AS auth_rows
    FROM in_force LEFT JOIN (SELECT {key("card_no")} AS card_key FROM card_auths) ON card_key = stored_key
    GROUP BY 1 HAVING key_count > 1"""

PREVIEW_MAP_IMPORTS = f"""
    WITH {EFFECTIVE_MAP_CTE},
    offers AS (SELECT delivery_id, card_key, min(token) AS offered, count(DISTINCT token) AS tokens
               FROM map_imports WHERE card_key IS NOT NULL AND token IS NOT NULL GROUP BY 1, 2)
    SELECT delivery_id, pair_rows, null_tokens, null_tokens > 0 AS refused,
           count(card_key) FILTER (stored_token IS NULL) AS new_keys,
           count(*) FILTER (offered = stored_token) AS confirmed_keys,
           count(*) FILTER (offered <> stored_token) AS overruled_keys, count(*) FILTER (tokens > 1) AS conflicting_keys
    FROM (SELECT delivery_id, count(*) AS pair_rows, count(*) - count(token) AS null_tokens FROM map_imports GROUP BY 1)
    LEFT JOIN offers USING (delivery_id) LEFT JOIN in_force ON stored_key = card_key
    GROUP BY 1, 2, 3"""

MAP_COVERAGE = f"""
    WITH {EFFECTIVE_MAP_CTE}, {CARD_VALUES_CTE}
    SELECT table_name, column_name, count(card_key) AS keyed_values, count(stored_key) AS stored_values,
           count(DISTINCT card_key) AS distinct_keys, count(DISTINCT stored_key) AS distinct_stored_keys,
           stored_values / nullif(keyed_values, 0) AS hit_rate
    FROM (VALUES {", ".join(map(str, CARD_COLUMNS))}) listed(table_name, column_name)
    LEFT JOIN card_values USING (table_name, column_name) LEFT JOIN in_force ON stored_key = card_key
    GROUP BY 1, 2"""

UNUSED_MAP_ENTRIES = f"""
    WITH {EFFECTIVE_MAP_CTE}, {USED_KEYS_CTES}
    SELECT stored_key AS card_key, stored_token AS token, regexp_full_match(stored_key, '[0-9]{{16}}') AS reachable
    FROM in_force WHERE stored_key NOT IN (SELECT card_key FROM used_keys)"""

RESOLVE_TOKEN_CHAINS = f"""
    WITH RECURSIVE {EFFECTIVE_MAP_CTE},
    ending(card_key, final_token, hops) AS (
        SELECT stored_key, stored_token, 1 FROM in_force WHERE stored_token NOT IN (SELECT stored_key FROM in_force)
        UNION ALL SELECT stored_key, final_token, hops + 1 FROM ending JOIN in_force ON stored_token = card_key)
    SELECT stored_key AS card_key, final_token, hops, hops IS NULL AS looping
    FROM in_force LEFT JOIN ending ON ending.card_key = stored_key WHERE hops IS DISTINCT FROM 1"""

TOKEN_CONFLICT_GROUPS = """
    WITH RECURSIVE
    pairs AS (SELECT * FROM (SELECT card_key, token FROM token_map UNION SELECT card_key, token FROM map_imports)
              WHERE card_key IS NOT NULL AND token IS NOT NULL),
    links AS (SELECT 'k' || card_key AS here, 't' || token AS there FROM pairs
              UNION ALL SELECT 't' || token, 'k' || card_key FROM pairs),
    reached(node, origin) AS (
        SELECT DISTINCT 'k' || min(card_key), min(card_key) FROM pairs GROUP BY token
        UNION SELECT there, origin FROM reached JOIN links ON here = node WHERE there > 'k' || origin),
    grouped AS (SELECT node, min(origin) AS group_key FROM reached GROUP BY 1)
    SELECT node[2:] AS card_key, group_key,
           count(*) FILTER (node[1] = 'k') OVER tangle AS key_count,
           count(*) FILTER (node[1] = 't') OVER tangle AS token_count
    FROM grouped WINDOW tangle AS (PARTITION BY group_key)
    QUALIFY node[1] = 'k' AND key_count + token_count > 2"""
