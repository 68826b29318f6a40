"""DuckDB reference queries that define the expected results of the analytics plans."""

from cardveil.plans.shared_sql import (
    CARD_VALUES_CTE,
    EXTRACT_CELLS_CTES,
    EFFECTIVE_MAP_CTE,
    NOTE_SEGMENTS_CTES,
    PROTECTED_AUTHS_CTES,
    key,
    parse_strict_timestamp,
    token,
)

_MASTER_CTES = f"""
    master AS (SELECT {token(key("card_no"))} AS card_token, record_id, {token(key("parent_card_no"))} AS parent_token,
                      product, card_status, updated_stamp
               FROM card_master),
    current_cards AS (
        SELECT * FROM master WHERE card_token IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY card_token
                                   ORDER BY updated_stamp DESC NULLS LAST, record_id DESC) = 1)"""

_TOKEN_VALUES_CTES = f"""{CARD_VALUES_CTE},
    token_values AS (SELECT table_name || '.' || column_name AS source, card_key, {token("card_key")} AS token
                     FROM card_values WHERE card_key IS NOT NULL)"""

SPEND_PER_TOKEN = f"""
    WITH {EFFECTIVE_MAP_CTE}, {PROTECTED_AUTHS_CTES}
    SELECT card_token AS token, count(*) AS auth_rows, sum(amount)::BIGINT AS total_amount,
           count(DISTINCT merchant_code) AS merchants
    FROM auths GROUP BY 1"""

TOKENS_WITHOUT_MASTER = f"""
    WITH {EFFECTIVE_MAP_CTE}, {_TOKEN_VALUES_CTES}
    SELECT token, count(*) FILTER (source = 'card_auths.card_no') AS auth_rows,
           count(*) FILTER (source = 'card_notes.card_no') AS note_rows,
           bool_or(source = 'card_master.parent_card_no') AS named_as_parent
    FROM token_values GROUP BY 1 HAVING auth_rows + note_rows > 0 AND NOT bool_or(source = 'card_master.card_no')"""


def _join_check_sql(name: str, left: str, right: str) -> str:
    def count_sql(join_key: str) -> str:
        return f"""(SELECT count(*) FROM token_values l JOIN token_values r USING ({join_key})
                    WHERE l.source = '{left}' AND r.source = '{right}')"""

    return f"SELECT '{name}' AS link_name, {count_sql('card_key')} AS pairs_by_key, {count_sql('token')} AS pairs_by_token"


CHECK_JOIN_PRESERVATION = f"""
    WITH {EFFECTIVE_MAP_CTE}, {_TOKEN_VALUES_CTES}
    SELECT *, pairs_by_key = pairs_by_token AS preserved
    FROM ({_join_check_sql("auths_master", "card_auths.card_no", "card_master.card_no")}
          UNION ALL {_join_check_sql("auths_notes", "card_auths.card_no", "card_notes.card_no")}
          UNION ALL {_join_check_sql("accounts_parents", "card_auths.account_no", "card_master.parent_card_no")})"""

UPSERT_AUTHS = f"""
    WITH {EFFECTIVE_MAP_CTE}, {PROTECTED_AUTHS_CTES}
    SELECT auth_id, file_name, deliveries, auth_time, card_token, account_token, amount
    FROM last_auths
    JOIN (SELECT auth_id, count(DISTINCT file_name) AS deliveries FROM card_auths GROUP BY 1) USING (auth_id)"""

UPSERT_CARD_MASTER = (
    f"WITH {EFFECTIVE_MAP_CTE}, {_MASTER_CTES} SELECT * FROM current_cards"
)

CARD_STATUS_HISTORY = f"""
    WITH {EFFECTIVE_MAP_CTE}, {_MASTER_CTES},
    kept AS (SELECT * FROM master WHERE card_token IS NOT NULL AND updated_stamp IS NOT NULL
             QUALIFY record_id = max(record_id) OVER (PARTITION BY card_token, updated_stamp)),
    periods AS (
        SELECT card_token, card_status, min(updated_stamp) AS valid_from, count(*) AS record_count
        FROM (SELECT *, row_number() OVER (PARTITION BY card_token ORDER BY updated_stamp)
                        - row_number() OVER (PARTITION BY card_token, card_status ORDER BY updated_stamp) AS run
              FROM kept)
        GROUP BY card_token, card_status, run)
    SELECT card_token, valid_from, lead(valid_from) OVER (PARTITION BY card_token ORDER BY valid_from) AS valid_to,
           card_status, record_count
    FROM periods"""

CARD_FAMILY_ROOTS = f"""
    WITH RECURSIVE {EFFECTIVE_MAP_CTE}, {_MASTER_CTES},
    children AS (SELECT * FROM current_cards WHERE parent_token <> card_token),
    descent(card_token, root_token, hops) AS (
        SELECT root, root, 0
        FROM (SELECT DISTINCT unnest([card_token, parent_token]) AS root FROM current_cards)
        WHERE root NOT IN (SELECT card_token FROM children)
        UNION ALL
        SELECT c.card_token, root_token, hops + 1 FROM descent d JOIN children c ON c.parent_token = d.card_token)
    SELECT card_token, root_token, hops, nullif(count(root_token) OVER (PARTITION BY root_token), 0) AS family_size,
           root_token IS NULL AS looping
    FROM current_cards LEFT JOIN descent USING (card_token)"""

SPEND_BY_PRODUCT = f"""
    WITH {EFFECTIVE_MAP_CTE}, {PROTECTED_AUTHS_CTES}, {_MASTER_CTES},
    kept AS (SELECT * FROM master WHERE updated_stamp IS NOT NULL
             QUALIFY record_id = max(record_id) OVER (PARTITION BY card_token, updated_stamp)),
    spent AS (SELECT *, strftime(auth_time, '%Y%m%d%H%M%S') AS stamp FROM auths
              WHERE card_token IS NOT NULL AND auth_time IS NOT NULL)
    SELECT strftime(auth_time, '%Y-%m') AS auth_month, product, count(*) AS auth_rows,
           count(DISTINCT spent.card_token) AS cards, sum(amount)::BIGINT AS total_amount
    FROM spent ASOF LEFT JOIN kept ON spent.card_token = kept.card_token AND stamp >= updated_stamp
    GROUP BY 1, 2"""

AUTHS_BEFORE_MENTIONS = f"""
    WITH {EFFECTIVE_MAP_CTE}, {PROTECTED_AUTHS_CTES}, {NOTE_SEGMENTS_CTES},
    mentions AS (SELECT DISTINCT note_id, {parse_strict_timestamp("logged_stamp", "%Y%m%d%H%M%S")} AS logged_at,
                        {token("card_key")} AS token
                 FROM note_segments JOIN card_notes USING (note_id) WHERE card_key IS NOT NULL)
    SELECT note_id, token, count(auth_id) AS auth_rows, coalesce(sum(amount), 0)::BIGINT AS total_amount
    FROM mentions LEFT JOIN auths
         ON card_token = token AND auth_time >= logged_at - INTERVAL 168 HOURS AND auth_time < logged_at
    WHERE logged_at IS NOT NULL GROUP BY 1, 2"""

LEAK_EXPOSURE = f"""
    WITH {EFFECTIVE_MAP_CTE}, {EXTRACT_CELLS_CTES}, {_MASTER_CTES},
    exposed AS (SELECT DISTINCT table_name, file_name, row_id, column_name, ordinal, {token("card_key")} AS token
                FROM extract_leaks)
    SELECT token, count(*) AS leaks, count(DISTINCT (table_name, file_name)) AS leaking_files, card_status
    FROM exposed LEFT JOIN current_cards ON card_token = token GROUP BY token, card_status"""
