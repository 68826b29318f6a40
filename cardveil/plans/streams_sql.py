"""DuckDB SQL for the expected output of each streaming job after it has processed a whole table."""

from cardveil.plans.shared_sql import (
    EXTRACT_CELLS_CTES,
    EFFECTIVE_MAP_CTE,
    LISTED_AT,
    PROTECTED_AUTHS_CTES,
    PROTECTED_NOTES_CTES,
    QUEUE_CTES,
    key,
    table_name,
    token,
)

STREAM_ARRIVALS = """
    SELECT *
    FROM (SELECT file_name, min(event_id) AS first_event_id, min(seen_at) AS first_seen,
                 count(DISTINCT event_id) AS event_count
          FROM watch_events WHERE ends_with(file_name, '.csv') GROUP BY 1)
    LEFT JOIN (SELECT DISTINCT file_name, seen_at AS completed_at, size_bytes
               FROM watch_events WHERE event_kind IN ('close_write', 'moved_to')
               QUALIFY event_id = max(event_id) OVER (PARTITION BY file_name)) USING (file_name)"""

STREAM_UPLOAD_TIMEOUTS = rf"""
    WITH uploads AS (
        SELECT file_name, regexp_replace(file_name, '(\.csv)?\.(tmp|filepart)$', '.csv') AS final_name,
               min(seen_at) AS started_at
        FROM watch_events WHERE regexp_matches(file_name, '\.(tmp|filepart)$') GROUP BY 1)
    SELECT *
    FROM (SELECT *, (SELECT min(seen_at) FROM watch_events e
                     WHERE e.file_name = final_name AND event_kind = 'moved_to' AND seen_at >= started_at)
                      AS finished_at
          FROM uploads)
    WHERE coalesce(finished_at, {LISTED_AT}) > started_at + INTERVAL 1 HOUR"""

STREAM_QUEUE_METRICS = f"""
    WITH {QUEUE_CTES}
    SELECT {table_name("e.file_name")} AS table_name, count(*) FILTER (e.status = 'processed') AS processed,
           count(*) FILTER (l.status = 'failed') AS failed,
           count(*) FILTER (l.status IN ('pending', 'processing')) AS queue_size
    FROM queue_log e LEFT JOIN last_events l USING (event_id) GROUP BY 1"""

STREAM_TOKENIZE_NOTES = f"""
    WITH {EFFECTIVE_MAP_CTE}, {PROTECTED_NOTES_CTES}
    SELECT *
    FROM (SELECT note_id, {token(key("card_no"))} AS card_no FROM card_notes)
    LEFT JOIN protected_notes USING (note_id)"""

STREAM_DAILY_SPEND = f"""
    WITH {EFFECTIVE_MAP_CTE}, {PROTECTED_AUTHS_CTES}
    SELECT card_token AS token, auth_time::DATE AS auth_date, count(*) AS auth_count,
           coalesce(sum(amount), 0)::BIGINT AS total_amount
    FROM last_auths WHERE card_token IS NOT NULL AND auth_time IS NOT NULL GROUP BY 1, 2"""

STREAM_LEAK_ALERTS = f"""
    WITH {EXTRACT_CELLS_CTES}
    SELECT file_name, column_name, count(*) AS leaks, count(*) FILTER (is_first) AS leaking_rows,
           count(DISTINCT card_key) AS distinct_cards, min(row_id) AS first_auth_id
    FROM (SELECT *, ordinal = min(ordinal) OVER (PARTITION BY file_name, row_id, column_name) AS is_first
          FROM extract_leaks WHERE table_name = 'card_auths')
    GROUP BY 1, 2"""
