"""DuckDB reference queries for the landing directory and publication reports."""

from cardveil.plans.shared_sql import (
    LANDING_CELLS_CTES,
    STORAGE_OBJECTS_CTES,
    ROUTING_CTES,
    name_date,
    role,
)

LANDING_MANIFEST = """
    SELECT file_name, modified_at, strlen(file_text) AS size_bytes,
           len(string_split(file_text, chr(10))) - 1 AS line_feeds,
           CASE WHEN ends_with(file_name, '.csv') THEN 'data'
                WHEN ends_with(file_name, '.tmp') OR ends_with(file_name, '.filepart') THEN 'partial'
                ELSE 'ignored' END AS kind,
           coalesce(kind = 'data' AND line_feeds >= 2, false) AS ready
    FROM landing_files"""

ROUTE_FILES = f"WITH {ROUTING_CTES} SELECT * FROM routed"

DUPLICATE_DELIVERIES = f"WITH {ROUTING_CTES} SELECT * FROM duplicates"

UNPUBLISHED_FILES = f"""
    WITH {ROUTING_CTES}
    SELECT file_name, table_name, data_path, marker_path FROM routed
    WHERE route = 'protect' AND file_name NOT IN (SELECT file_name FROM duplicates)"""

READ_EXTRACTS = f"WITH {LANDING_CELLS_CTES} SELECT file_name, record_no, column_no, column_name, cell FROM cells"

RAGGED_RECORDS = f"""
    WITH {LANDING_CELLS_CTES}
    SELECT file_name, record_no, len(header)::INT AS header_fields, len(fields)::INT AS record_fields,
           len(list_filter(fields, lambda field, place: place > len(header) AND field <> ''))::INT AS lost_values
    FROM records WHERE len(header) <> len(fields)"""

LEAK_GATE = f"""
    WITH {LANDING_CELLS_CTES}
    SELECT file_name, scanned_columns, coalesce(found, 0) AS leaks, coalesce(names, []) AS leaking_columns,
           leaks > 0 AS blocked
    FROM (SELECT file_name, count(*) FILTER (role = 'scanned')::INT AS scanned_columns FROM header_columns GROUP BY 1)
    LEFT JOIN (SELECT file_name, count(*) AS found, list_sort(list(DISTINCT column_name)) AS names
               FROM cell_leaks GROUP BY 1) USING (file_name)
    WHERE file_name IN (SELECT file_name FROM records)"""

HEADER_DRIFT = f"""
    WITH {LANDING_CELLS_CTES},
    neighbours AS (
        SELECT *, lag(file_name) OVER deliveries AS previous_file, lag(header) OVER deliveries AS earlier
        FROM headers WHERE {name_date("file_name")} IS NOT NULL
        WINDOW deliveries AS (PARTITION BY table_name ORDER BY {name_date("file_name")}, file_name))
    SELECT file_name, table_name, previous_file,
           list_sort(list_distinct(list_filter(header, lambda n: NOT list_contains(earlier, n)))) AS added_columns,
           list_sort(list_distinct(list_filter(earlier, lambda n: NOT list_contains(header, n)))) AS removed_columns,
           list_filter(header, lambda n, i: list_position(header, n) = i AND list_contains(earlier, n))
             <> list_filter(earlier, lambda n, i: list_position(earlier, n) = i AND list_contains(header, n))
             AS reordered
    FROM neighbours WHERE header <> earlier"""

POLICY_COVERAGE = f"""
    WITH {LANDING_CELLS_CTES},
    named AS (SELECT table_name, column_name FROM header_columns
              UNION SELECT table_name, unnest(list_concat(key_columns, text_columns, skip_columns)) FROM table_policies)
    SELECT n.table_name, n.column_name, {role("n.column_name")} AS column_role, p.table_name IS NOT NULL AS has_policy,
           (SELECT count(*) FROM headers h WHERE h.table_name = n.table_name) AS table_files,
           (SELECT count(DISTINCT file_name) FROM header_columns h
            WHERE h.table_name = n.table_name AND h.column_name = n.column_name) AS files_with_column
    FROM named n LEFT JOIN table_policies p ON p.table_name = n.table_name
    WHERE n.column_name IS NOT NULL"""

_IS_DATA_FILE = "object_name <> '_SUCCESS' AND NOT ends_with(object_name, '.crc')"
VERIFY_PUBLICATION = f"""
    WITH {STORAGE_OBJECTS_CTES},
    staged AS (SELECT object_path, md5, parts[2] AS stem, parts[3] AS object_name FROM objects
               WHERE len(parts) = 3 AND parts[1] = 'staging' AND {_IS_DATA_FILE}),
    checked AS (SELECT * FROM published WHERE {_IS_DATA_FILE} AND stem IN (SELECT stem FROM staged))
    SELECT stem, object_name, c.object_path AS published_path,
           CASE WHEN c.object_path IS NULL THEN 'missing' WHEN s.object_path IS NULL THEN 'extra'
                WHEN s.md5 IS NULL OR c.md5 IS NULL THEN 'unverified'
                WHEN lower(s.md5) = lower(c.md5) THEN 'match' ELSE 'differs' END AS verdict
    FROM staged s FULL JOIN checked c USING (stem, object_name)"""

AUDIT_MARKERS = f"""
    WITH {STORAGE_OBJECTS_CTES},
    datasets AS (
        SELECT table_name, stem, count(*) AS files, sum(size_bytes) AS bytes, max(written_at) AS last_written,
               bool_or([parts[3], parts[4]] IS DISTINCT FROM [({name_date("stem")})[1:4], ({name_date("stem")})[5:6]])
                 AS misplaced
        FROM published GROUP BY 1, 2)
    SELECT table_name, stem, coalesce(files, 0) AS data_objects, coalesce(bytes, 0)::BIGINT AS data_bytes, marked_at,
           CASE WHEN files IS NULL THEN 'no_data' WHEN marked_at IS NULL THEN 'no_marker'
                WHEN misplaced THEN 'misplaced' WHEN last_written > marked_at THEN 'early_marker'
                ELSE 'complete' END AS verdict
    FROM datasets FULL JOIN markers USING (table_name, stem)"""
