"""Shared DuckDB SQL fragments for the expected-result queries.

Functions return expressions or queries; the CTE constants go in a ``WITH`` clause.
"""

EXTRACT_ID_COLUMNS = {
    "card_auths": "auth_id",
    "card_notes": "note_id",
    "card_master": "record_id",
}
NOTE_COLUMNS_SQL = ", ".join(f"note_{number}" for number in range(1, 8))
LISTED_AT = "TIMESTAMP '2025-02-01 00:00:00'"

# DuckDB regexes do not support lookaround, so each digit run is first wrapped in two Unicode noncharacters.
_OPEN, _CLOSE = chr(0xFDD0), chr(0xFDD1)
_MARKED_CANDIDATE = rf"{_OPEN}0{{0,2}}(?:[0-9]{{14,16}}|(?:[0-9]{{4}}{_CLOSE}[-\s\x0B]{_OPEN}){{3}}[0-9]{{2,4}}){_CLOSE}"


def _apply_candidate_regex(regex_function: str, text: str) -> str:
    marked = rf"regexp_replace({text}, '[0-9]+', '{_OPEN}\0{_CLOSE}', 'g')"
    unmarked = f"replace(replace(piece, '{_OPEN}', ''), '{_CLOSE}', '')"
    return f"list_transform({regex_function}({marked}, '{_MARKED_CANDIDATE}'), lambda piece: {unmarked})"


def candidates(text: str) -> str:
    """Return SQL that extracts the list of candidate card numbers from a text."""
    return _apply_candidate_regex("regexp_extract_all", text)


def digits(value: str) -> str:
    """Return SQL that strips everything except ASCII digits from a value."""
    return f"regexp_replace({value}, '[^0-9]', '', 'g')"


def key(value: str) -> str:
    """Return SQL that normalizes a card column value to a 16-digit key, or null if it exceeds 16 characters."""
    return f"CASE WHEN length({value}) <= 16 THEN lpad({digits(value)}, 16, '0') END"


def is_luhn_valid(number: str) -> str:
    """Return SQL that tests whether a digit string passes the Luhn check."""
    doubled = "[0, 2, 4, 6, 8, 1, 3, 5, 7, 9][ascii(digit) - 47]"
    weight_fn = f"lambda digit, place: CASE WHEN place % 2 = 0 THEN {doubled} ELSE ascii(digit) - 48 END"
    return f"(list_sum(list_transform(string_split(reverse({number}), ''), {weight_fn})) % 10 = 0)"


def token(card_key: str) -> str:
    """Return SQL for a key's stored token, falling back to a minted one. Requires ``EFFECTIVE_MAP_CTE``."""
    minted = f"lpad(((({card_key})::HUGEINT * 773 + 1234567890123457) % 10000000000000000)::VARCHAR, 16, '0')"
    return f"coalesce((SELECT stored_token FROM in_force WHERE stored_key = {card_key}), {minted})"


def stem(file_name: str) -> str:
    """Return SQL that strips the ``.csv`` extension from a file name."""
    return rf"regexp_replace({file_name}, '\.csv$', '')"


def table_name(file_name: str) -> str:
    """Return SQL that derives the table name from a file name."""
    return f"regexp_replace(regexp_replace({stem(file_name)}, '_[0-9]+_[0-9]{{8}}$', ''), '_[0-9]{{8}}$', '')"


def name_date(file_name: str) -> str:
    """Return SQL that extracts the date (the first eight consecutive digits) from a file name."""
    return f"nullif(regexp_extract({file_name}, '[0-9]{{8}}'), '')"


def parse_strict_timestamp(text: str, fmt: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Return SQL that parses a timestamp, yielding null unless it round-trips to the same string."""
    parsed = f"try_strptime({text}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {text} AND year({parsed}) > 0 THEN {parsed} END"


def seconds(start: str, end: str) -> str:
    """Return SQL for the elapsed time between two timestamps, in fractional seconds."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


AMOUNT_EXPR = (
    "CASE WHEN regexp_full_match(amount, '-?[0-9]{1,12}') THEN amount::BIGINT END"
)


def segments_sql(relation: str) -> str:
    """Return a query that splits text column ``cell`` into segments with card keys; the last has a null candidate."""
    gaps = _apply_candidate_regex("regexp_split_to_array", "cell")
    return f"""
        SELECT *, CASE WHEN {is_luhn_valid("number")} THEN lpad(right(number, 16), 16, '0') END AS card_key
        FROM (SELECT *, {digits("candidate")} AS number
              FROM (SELECT * EXCLUDE (cell, gaps, found), unnest(gaps) AS gap, unnest(found) AS candidate,
                           generate_subscripts(gaps, 1)::INT AS ordinal
                    FROM (SELECT *, {gaps} AS gaps, {candidates("cell")} AS found FROM {relation})))"""


def leaks(relation: str) -> str:
    """Return a query that finds leaked card numbers in a relation's text column ``cell``."""
    long_cells = f"(SELECT * FROM {relation} WHERE length(cell) >= 14)"
    return f"SELECT * FROM ({segments_sql(long_cells)}) WHERE card_key IS NOT NULL AND length(number) <= 16"


def protected_texts_sql(relation: str, group_by: str) -> str:
    """Return a query that tokenizes text column ``cell``, giving each group's ``text`` and ``cards`` count."""
    return f"""
        SELECT {group_by}, string_agg(gap || coalesce({token("card_key")}, candidate, ''), '' ORDER BY ordinal) AS text,
               count(card_key)::INT AS cards
        FROM ({segments_sql(relation)}) GROUP BY {group_by}"""


def role(column_name: str) -> str:
    """Return SQL that resolves a column's role from the policy in the same row."""
    return f"""CASE WHEN list_contains(key_columns, {column_name}) THEN 'key'
                    WHEN list_contains(text_columns, {column_name}) THEN 'text'
                    WHEN list_contains(skip_columns, {column_name}) THEN 'skipped' ELSE 'scanned' END"""


def _union_all(queries: list[str]) -> str:
    return "\n        UNION ALL ".join(queries)


EFFECTIVE_MAP_CTE = """
    in_force AS (SELECT card_key AS stored_key, min(token) AS stored_token
                 FROM token_map WHERE card_key IS NOT NULL GROUP BY 1)"""

CARD_COLUMNS = [
    ("card_auths", "card_no"),
    ("card_auths", "account_no"),
    ("card_notes", "card_no"),
    ("card_master", "card_no"),
    ("card_master", "parent_card_no"),
]
_RAW_CARD_VALUES_SQL = _union_all(
    [
        f"SELECT '{table}' AS table_name, file_name, '{column}' AS column_name, {column} AS value FROM {table}"
        for table, column in CARD_COLUMNS
    ]
)
CARD_VALUES_CTE = f"""
    card_values AS (SELECT *, {key("value")} AS card_key FROM ({_RAW_CARD_VALUES_SQL}))"""

NOTE_SEGMENTS_CTES = f"""
    note_cells AS (UNPIVOT (SELECT note_id, {NOTE_COLUMNS_SQL} FROM card_notes) ON {NOTE_COLUMNS_SQL} INTO NAME column_name VALUE cell),
    note_segments AS ({segments_sql("note_cells")})"""

USED_KEYS_CTES = f"""{CARD_VALUES_CTE}, {NOTE_SEGMENTS_CTES},
    used_keys AS (SELECT card_key FROM (SELECT card_key FROM card_values UNION SELECT card_key FROM note_segments)
                  WHERE card_key IS NOT NULL)"""

_NOTE_PIVOT_EXPRS = ", ".join(
    f"max(text) FILTER (column_name = 'note_{n}') AS note_{n}" for n in range(1, 8)
)
PROTECTED_NOTES_CTES = f"""{NOTE_SEGMENTS_CTES},
    protected_notes AS (SELECT note_id, {_NOTE_PIVOT_EXPRS}
                        FROM ({protected_texts_sql("note_cells", "note_id, column_name")}) GROUP BY 1)"""

_UNPIVOTED_CELLS_SQL = _union_all(
    [
        f"""SELECT '{table}' AS table_name, file_name, {id_column} AS row_id, column_name, cell
            FROM (UNPIVOT {table} ON COLUMNS(* EXCLUDE ({id_column}, file_name)) INTO NAME column_name VALUE cell)"""
        for table, id_column in EXTRACT_ID_COLUMNS.items()
    ]
)
_EXTRACT_COLUMNS_SQL = _union_all(
    [
        f"""SELECT '{table}' AS table_name, column_name FROM (DESCRIBE {table})
            WHERE column_type = 'VARCHAR' AND column_name <> 'file_name'"""
        for table in EXTRACT_ID_COLUMNS
    ]
)
EXTRACT_CELLS_CTES = f"""
    extract_columns AS (SELECT table_name, column_name, {role("column_name")} AS role
                        FROM ({_EXTRACT_COLUMNS_SQL}) LEFT JOIN table_policies USING (table_name)),
    extract_cells AS (SELECT * FROM ({_UNPIVOTED_CELLS_SQL}) JOIN extract_columns USING (table_name, column_name)),
    extract_leaks AS ({leaks("(SELECT * FROM extract_cells WHERE role = 'scanned')")})"""

LANDING_CELLS_CTES = rf"""
    landed_lines AS (
        SELECT file_name, table_name, sep, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
        FROM (SELECT file_name, {table_name("file_name")} AS table_name,
                     list_filter(regexp_split_to_array(file_text, '\r?\n'),
                                 lambda line: NOT regexp_full_match(line, ' *')) AS lines
              FROM landing_files WHERE ends_with(file_name, '.csv'))
        LEFT JOIN (SELECT table_name, nullif(field_sep, '') AS sep FROM table_policies) USING (table_name)),
    all_records AS (
        SELECT file_name, table_name, record_no,
               list_transform(regexp_extract_all(line || s, '("(?:[^"]|"")*"|[^' || s || ']*)[' || s || ']', 1),
                              lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
        FROM (SELECT *, coalesce(CASE WHEN file_name <> 'token_map.csv' THEN sep END, ',') AS s FROM landed_lines)),
    headers AS (SELECT file_name, table_name, fields AS header FROM all_records
                WHERE record_no = 0 AND file_name <> 'token_map.csv'),
    records AS (SELECT * FROM all_records JOIN headers USING (file_name, table_name) WHERE record_no > 0),
    header_columns AS (
        SELECT file_name, table_name, column_no, column_name, {role("column_name")} AS role
        FROM (SELECT *, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM headers)
        LEFT JOIN table_policies USING (table_name)),
    cells AS (SELECT file_name, record_no, column_no, column_name, role, nullif(fields[column_no], '') AS cell
              FROM records JOIN header_columns USING (file_name)),
    cell_leaks AS ({leaks("(SELECT * FROM cells WHERE role = 'scanned')")})"""

DATA_PATH_EXPR = "container || '/' || table_name || '/' || name_date[1:4] || '/' || name_date[5:6] || '/' || stem || '/'"
MARKER_PATH_EXPR = "'trigger/' || table_name || '/' || stem || '.trigger'"

ROUTING_CTES = f"""
    routed AS (
        SELECT file_name, table_name, name_date,
               CASE WHEN file_name = 'token_map.csv' THEN 'merge' WHEN name_date IS NULL THEN 'undated'
                    WHEN coalesce(container, '') = '' THEN 'no_container' ELSE 'protect' END AS route,
               CASE WHEN route = 'protect' THEN coalesce(nullif(field_sep, ''), ',') END AS field_sep,
               CASE WHEN route = 'protect' THEN {DATA_PATH_EXPR} END AS data_path,
               CASE WHEN route = 'protect' THEN {MARKER_PATH_EXPR} END AS marker_path
        FROM (SELECT file_name, {stem("file_name")} AS stem, {table_name("file_name")} AS table_name,
                     {name_date("file_name")} AS name_date
              FROM landing_files WHERE ends_with(file_name, '.csv'))
        LEFT JOIN table_policies USING (table_name)),
    duplicates AS (
        SELECT file_name, count(*) FILTER (starts_with(object_path, data_path)) AS data_objects,
               bool_or(object_path = marker_path) AS has_marker, max(written_at) AS last_written
        FROM routed JOIN storage_objects ON starts_with(object_path, data_path) OR object_path = marker_path
        GROUP BY 1)"""

STORAGE_OBJECTS_CTES = """
    objects AS (SELECT *, string_split(object_path, '/') AS parts FROM storage_objects),
    published AS (SELECT *, parts[2] AS table_name, parts[5] AS stem, parts[6] AS object_name FROM objects
                  WHERE len(parts) = 6 AND parts[1] NOT IN ('staging', 'trigger')),
    markers AS (SELECT parts[2] AS table_name, left(parts[3], -8) AS stem, written_at AS marked_at FROM objects
                WHERE len(parts) = 3 AND parts[1] = 'trigger' AND ends_with(parts[3], '.trigger'))"""

QUEUE_CTES = """
    queue_log AS (SELECT DISTINCT * FROM queue_events),
    last_events AS (SELECT * FROM queue_log QUALIFY event_id = max(event_id) OVER (PARTITION BY file_name))"""

PROTECTED_AUTHS_CTES = f"""
    auths AS (SELECT auth_id, file_name, merchant_code, {parse_strict_timestamp("auth_time")} AS auth_time, {AMOUNT_EXPR} AS amount,
                     {token(key("card_no"))} AS card_token, {token(key("account_no"))} AS account_token
              FROM card_auths),
    last_auths AS (SELECT DISTINCT * FROM auths QUALIFY file_name = max(file_name) OVER (PARTITION BY auth_id))"""
