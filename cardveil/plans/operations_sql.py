"""DuckDB reference queries for the queue and file watcher reports."""

from cardveil.plans.shared_sql import (
    LISTED_AT,
    STORAGE_OBJECTS_CTES,
    QUEUE_CTES,
    name_date,
    seconds,
    parse_strict_timestamp,
    table_name,
)


def _event_count_sql(status: str) -> str:
    return f"(SELECT count(*) FROM queue_log e WHERE e.file_name = last_events.file_name AND e.status = '{status}')"


CURRENT_FILE_STATUS = f"""
    WITH {QUEUE_CTES}
    SELECT file_name, event_id, event_at, status, reason, {_event_count_sql("processing")} AS attempts,
           CASE status WHEN 'processing' THEN 'pending' WHEN 'processed' THEN NULL ELSE status END AS restart_status
    FROM last_events"""

RECONCILE_QUEUE = f"""
    WITH {QUEUE_CTES}
    SELECT file_name,
           CASE WHEN modified_at IS NULL THEN 'vanished' WHEN queued THEN 'known' ELSE 'new' END AS finding,
           status AS last_status, modified_at, file_name IN (SELECT file_name FROM watch_events) AS watched
    FROM (SELECT file_name, true AS queued FROM last_events WHERE status IN ('pending', 'processing', 'failed'))
    FULL JOIN (FROM landing_files WHERE ends_with(file_name, '.csv')) USING (file_name)
    LEFT JOIN last_events USING (file_name)"""

UNRESOLVED_FAILURES = f"""
    WITH {QUEUE_CTES}
    SELECT file_name, event_at AS failed_at, reason, {_event_count_sql("failed")} AS failures,
           CASE WHEN event_at > {LISTED_AT} THEN 0
                ELSE floor({seconds("event_at", LISTED_AT)} / 3600) END::BIGINT AS hours_open
    FROM last_events WHERE status = 'failed' AND file_name IN (SELECT file_name FROM landing_files)"""

OLDEST_PENDING = f"""
    WITH {QUEUE_CTES}
    SELECT file_name, modified_at, row_number() OVER backlog AS queue_pos, size_bytes,
           (sum(size_bytes) OVER backlog - size_bytes)::BIGINT AS bytes_ahead
    FROM (SELECT *, coalesce(strlen(file_text), 0) AS size_bytes FROM landing_files) JOIN last_events USING (file_name)
    WHERE status = 'pending' AND ends_with(file_name, '.csv')
    WINDOW backlog AS (ORDER BY modified_at, file_name)"""

INGEST_METRICS = f"""
    WITH {QUEUE_CTES},
    timed AS (SELECT *, time_bucket(INTERVAL 1000 SECONDS, max(event_at) OVER history, TIMESTAMP '1970-01-01') AS since
              FROM queue_log WINDOW history AS (PARTITION BY file_name ORDER BY event_id)),
    spans AS (SELECT *, lead(since) OVER (PARTITION BY file_name ORDER BY event_id) AS replaced FROM timed)
    SELECT period_start, count(*) FILTER (status = 'processed') AS processed,
           count(*) FILTER (status = 'failed' AND coalesce(replaced > period_start, true)) AS failed,
           count(*) FILTER (status IN ('pending', 'processing') AND coalesce(replaced > period_start, true))
             AS queue_size
    FROM (SELECT DISTINCT since AS period_start FROM timed) JOIN spans ON since <= period_start GROUP BY 1"""

_WAIT_SECONDS_EXPR = seconds("lag(event_at) OVER history", "event_at")
_PROCESSING_SECONDS_EXPR = seconds("event_at", "lead(event_at) OVER history")
PROCESSING_ATTEMPTS = f"""
    WITH {QUEUE_CTES},
    neighbours AS (
        SELECT *, lag(status) OVER history AS earlier, lead(status) OVER history AS later,
               lead(reason) OVER history AS later_reason, {_WAIT_SECONDS_EXPR} AS waited, {_PROCESSING_SECONDS_EXPR} AS worked
        FROM queue_log WINDOW history AS (PARTITION BY file_name ORDER BY event_id))
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY event_id)::INT AS attempt_no,
           event_at AS started_at,
           CASE WHEN later IN ('processed', 'failed') THEN later WHEN later IS NULL THEN 'open'
                ELSE 'interrupted' END AS ending,
           CASE WHEN later = 'failed' THEN later_reason END AS reason,
           CASE WHEN earlier = 'pending' AND waited >= 0 THEN waited END AS wait_seconds,
           CASE WHEN later IN ('processed', 'failed') AND worked >= 0 THEN worked END AS work_seconds
    FROM neighbours WHERE status = 'processing'"""

STALE_UPLOADS = f"""
    SELECT file_name, first_seen, floor({seconds("first_seen", LISTED_AT)})::BIGINT AS age_seconds
    FROM landing_files JOIN (SELECT file_name, min(seen_at) AS first_seen FROM watch_events GROUP BY 1)
         USING (file_name)
    WHERE (ends_with(file_name, '.tmp') OR ends_with(file_name, '.filepart'))
      AND first_seen < {LISTED_AT} - INTERVAL 1 HOUR"""

INTAKE_ALERTS = f"""
    SELECT 'unresolved_failure' AS alert, file_name, failed_at AS since, reason AS detail FROM ({UNRESOLVED_FAILURES})
    UNION ALL SELECT 'stale_upload', file_name, first_seen, NULL FROM ({STALE_UPLOADS})
    UNION ALL SELECT finding || '_file', file_name, modified_at, last_status FROM ({RECONCILE_QUEUE})
              WHERE finding <> 'known'"""

MISSING_DELIVERIES = f"""
    WITH days AS (SELECT DISTINCT {table_name("file_name")} AS table_name,
                         ({parse_strict_timestamp(name_date("file_name"), "%Y%m%d")})::DATE AS day
                  FROM watch_events WHERE ends_with(file_name, '.csv'))
    SELECT table_name, earlier + 1 AS gap_start, day - 1 AS gap_end, (day - earlier - 1)::INT AS missing_days
    FROM (SELECT *, lag(day) OVER (PARTITION BY table_name ORDER BY day) AS earlier FROM days)
    WHERE day - earlier > 1 AND table_name IN (SELECT table_name FROM table_policies)"""

DELIVERY_LATENCY = f"""
    WITH {STORAGE_OBJECTS_CTES}
    SELECT table_name, stem, marked_at, max(seen_at) FILTER (seen_at <= marked_at) AS arrived_at,
           {seconds("arrived_at", "marked_at")} AS latency_seconds,
           count(DISTINCT event_id) FILTER (seen_at > marked_at) AS later_arrivals
    FROM markers LEFT JOIN (FROM watch_events WHERE event_kind IN ('close_write', 'moved_to'))
         ON file_name = stem || '.csv'
    GROUP BY 1, 2, 3"""
