"""DuckDB reference queries for the tokenization, publishing and ingestion pipelines."""

from cardveil.plans.shared_sql import (
    DATA_PATH_EXPR,
    EXTRACT_CELLS_CTES,
    EXTRACT_ID_COLUMNS,
    EFFECTIVE_MAP_CTE,
    LANDING_CELLS_CTES,
    MARKER_PATH_EXPR,
    QUEUE_CTES,
    ROUTING_CTES,
    key,
    name_date,
    protected_texts_sql,
    segments_sql,
    stem,
    table_name,
    token,
)

_REJECTED_DELIVERIES_CTES = f"""{EXTRACT_CELLS_CTES},
    refused AS (
        SELECT table_name, file_name, max(refusal) AS refusal
        FROM (SELECT table_name, file_name, 'overlength' AS refusal FROM extract_cells
              WHERE role = 'key' AND length(cell) > 16
              UNION ALL SELECT table_name, file_name, 'leak' FROM extract_leaks)
        GROUP BY 1, 2)"""


def _protected_extract_sql(table: str) -> str:
    id_column = EXTRACT_ID_COLUMNS[table]
    data_columns = f"COLUMNS(source.* EXCLUDE ({id_column}, file_name))"
    return f"""
    WITH {EFFECTIVE_MAP_CTE}, {_REJECTED_DELIVERIES_CTES},
    own_cells AS (SELECT DISTINCT * FROM extract_cells WHERE table_name = '{table}'),
    changes AS (
        SELECT file_name, row_id AS {id_column}, map(list(column_name), list(text)) AS changed
        FROM (SELECT file_name, row_id, column_name, {token(key("cell"))} AS text FROM own_cells WHERE role = 'key'
              UNION ALL BY NAME
              {protected_texts_sql("(SELECT * FROM own_cells WHERE role = 'text')", "file_name, row_id, column_name")})
        GROUP BY 1, 2)
    SELECT {id_column}, file_name, coalesce(changed[alias({data_columns})], {data_columns})
    FROM {table} source LEFT JOIN changes USING (file_name, {id_column})
    WHERE file_name NOT IN (SELECT file_name FROM refused WHERE table_name = '{table}')"""


PROTECT_AUTHS = _protected_extract_sql("card_auths")
PROTECT_NOTES = _protected_extract_sql("card_notes")
PROTECT_MASTER = _protected_extract_sql("card_master")

PROTECT_DOCUMENTS = f"""
    WITH {EFFECTIVE_MAP_CTE},
    rewritten AS ({protected_texts_sql("(SELECT doc_id, text AS cell FROM documents)", "doc_id")})
    SELECT documents.* REPLACE (rewritten.text AS text) FROM documents LEFT JOIN rewritten USING (doc_id)"""

_DELIVERY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, file_name, count(*) AS records FROM {table} GROUP BY 2"
    for table in EXTRACT_ID_COLUMNS
)
PUBLISH_EXTRACTS = f"""
    WITH {_REJECTED_DELIVERIES_CTES},
    placed AS (SELECT *, {DATA_PATH_EXPR} AS folder, {MARKER_PATH_EXPR} AS marker
               FROM (SELECT *, {stem("file_name")} AS stem, {name_date("file_name")} AS name_date FROM ({_DELIVERY_COUNTS_SQL}))
               LEFT JOIN table_policies USING (table_name))
    SELECT table_name, file_name, outcome,
           CASE WHEN outcome = 'published' THEN folder END AS data_path,
           CASE WHEN outcome = 'published' THEN marker END AS marker_path,
           CASE WHEN outcome = 'published' THEN records END AS row_count
    FROM (SELECT *, CASE WHEN name_date IS NULL THEN 'undated' WHEN coalesce(container, '') = '' THEN 'no_container'
                         WHEN EXISTS (FROM storage_objects
                                      WHERE starts_with(object_path, folder) OR object_path = marker) THEN 'duplicate'
                         ELSE coalesce(refusal, 'published') END AS outcome
          FROM placed LEFT JOIN refused USING (table_name, file_name))"""

_SCREENED_FILES_CTES = f"""{EFFECTIVE_MAP_CTE}, {LANDING_CELLS_CTES},
    text_cells AS (SELECT * FROM cells WHERE role = 'text'),
    screened AS (
        SELECT file_name,
               CASE WHEN NOT list_has_all(coalesce(header, []), list_concat(key_columns, text_columns, []))
                      THEN 'missing_column'
                    WHEN file_name IN (SELECT file_name FROM cells WHERE role = 'key' AND length(cell) > 16)
                      THEN 'overlength'
                    WHEN file_name IN (SELECT file_name FROM cell_leaks) THEN 'leak' END AS refusal
        FROM (SELECT file_name, {table_name("file_name")} AS table_name FROM landing_files)
        LEFT JOIN headers USING (file_name, table_name) LEFT JOIN table_policies USING (table_name))"""

_PROTECTED_CELLS_CTES = f"""{_SCREENED_FILES_CTES},
    protected_cells AS (
        SELECT file_name, record_no, column_no, column_name,
               CASE role WHEN 'key' THEN {token(key("cell"))} WHEN 'text' THEN text ELSE cell END AS cell
        FROM cells LEFT JOIN ({protected_texts_sql("text_cells", "file_name, record_no, column_no")})
             USING (file_name, record_no, column_no)
        WHERE file_name IN (SELECT file_name FROM screened WHERE refusal IS NULL))"""

PROTECT_LANDING_FILES = f"WITH {_PROTECTED_CELLS_CTES} SELECT * FROM protected_cells"

_PAYMENT_PIVOT_EXPRS = ", ".join(
    f"first(cell ORDER BY column_no) FILTER (column_name = '{name}') AS {name}"
    for name in (
        "rec_no",
        "card_no",
        "memo",
        "amount",
        "posted_stamp",
        "remark",
        "channel",
    )
)
COMBINE_DELIVERIES = f"""
    WITH {_PROTECTED_CELLS_CTES}
    SELECT file_name, record_no, {name_date("file_name")} AS name_date, {_PAYMENT_PIVOT_EXPRS}
    FROM protected_cells WHERE {table_name("file_name")} = 'payments' GROUP BY 1, 2"""

_OUTCOMES_CTES = f"""{_SCREENED_FILES_CTES}, {ROUTING_CTES},
    import_header AS (SELECT file_name, fields AS header FROM all_records
                      WHERE file_name = 'token_map.csv' AND record_no = 0),
    imported AS (SELECT file_name, nullif(fields[list_position(header, 'card_key')], '') AS card_key,
                        nullif(fields[list_position(header, 'token')], '') AS token
                 FROM all_records JOIN import_header USING (file_name) WHERE record_no > 0),
    judged AS (
        SELECT file_name, modified_at, data_path,
               CASE WHEN coalesce(len(string_split(file_text, chr(10))), 0) < 3 THEN 'empty'
                    WHEN route = 'merge' THEN
                      CASE WHEN EXISTS (FROM import_header WHERE list_has_all(header, ['card_key', 'token']))
                                AND NOT EXISTS (FROM imported WHERE token IS NULL) THEN 'merged' ELSE 'bad_import' END
                    WHEN route <> 'protect' THEN route
                    WHEN file_name IN (SELECT file_name FROM duplicates) THEN 'duplicate'
                    ELSE coalesce(refusal, 'published') END AS outcome
        FROM routed JOIN landing_files USING (file_name) JOIN screened USING (file_name)),
    outcomes AS (
        SELECT file_name, outcome, CASE WHEN outcome = 'published' THEN data_path END AS data_path,
               CASE WHEN outcome = 'published' THEN coalesce(found, 0) END AS row_count
        FROM judged LEFT JOIN (SELECT file_name, count(*) AS found FROM records GROUP BY 1) USING (file_name))"""

INGEST_FILES = f"""
    WITH {_OUTCOMES_CTES},
    brought AS (SELECT file_name, card_key FROM imported
                UNION SELECT file_name, {key("cell")} FROM cells WHERE role = 'key'
                UNION SELECT file_name, card_key FROM ({segments_sql("text_cells")})),
    added AS (SELECT card_key, first(file_name ORDER BY modified_at, file_name) AS file_name
              FROM brought JOIN judged USING (file_name)
              WHERE outcome IN ('merged', 'published', 'leak') AND card_key IS NOT NULL
                AND card_key NOT IN (SELECT stored_key FROM in_force)
              GROUP BY 1)
    SELECT outcomes.*, count(card_key) AS keys_added FROM outcomes LEFT JOIN added USING (file_name) GROUP BY ALL"""

_STATUS_EXPR = (
    "CASE WHEN outcome IN ('published', 'merged') THEN 'processed' ELSE 'failed' END"
)

STREAM_INGEST_FILES = f"""
    WITH {_OUTCOMES_CTES}
    SELECT file_name, {_STATUS_EXPR} AS status, outcome, data_path, row_count, outcome = 'published' AS marked
    FROM outcomes"""

RESUME_INGEST = f"""
    WITH {_OUTCOMES_CTES}, {QUEUE_CTES},
    recovered AS (
        SELECT file_name, CASE WHEN outcome IS NULL THEN 'dropped' WHEN status = 'failed' THEN 'held'
                               WHEN status = 'processing' THEN 'reset' WHEN status = 'pending' THEN 'kept'
                               ELSE 'enqueued' END AS recovery
        FROM (FROM last_events WHERE status IN ('pending', 'processing', 'failed'))
        FULL JOIN outcomes USING (file_name))
    SELECT r.file_name, recovery, outcome, row_count, CASE WHEN recovery <> 'dropped' THEN {_STATUS_EXPR} END AS final_status
    FROM recovered r LEFT JOIN outcomes o ON o.file_name = r.file_name AND recovery NOT IN ('dropped', 'held')"""
