"""DuckDB SQL fragments shared by the queries' reference statements."""

ARTIST_COLUMNS = """artist_name, popularity, followers, artist_link, genres, top_track, top_track_album,
    top_track_popularity, top_track_release_date, top_track_duration_ms, top_track_explicit,
    top_track_album_link, top_track_link"""
BUSINESS_COLUMNS = f"{ARTIST_COLUMNS}, language_category"
STORED_COLUMNS = f"{BUSINESS_COLUMNS}, ingest_datetime"
INGEST_TIME_EXPR = "TIMESTAMPTZ '2024-07-01 00:00:00+00' AS ingest_datetime"
KEY_CATEGORY_EXPR = "split_part(object_key, '_', 1)"
DECODED_KEY_EXPR = """if(regexp_full_match(object_key, '([^%]|%[0-9A-Fa-f]{2})*'),
    url_decode(replace(object_key, '+', ' ')), object_key)"""
EVENT_TIMESTAMP_EXPR = r"""if(
    regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{3}Z'),
    try_cast(event_time AS TIMESTAMPTZ), NULL)"""


def cells(line_expr: str) -> str:
    """Build SQL that splits a CSV line into a list of values, with null for empty fields."""
    return rf"""list_transform(
        regexp_extract_all(',' || {line_expr}, ',("(?:\\"|[^"])*|[^,]*)"?', 1),
        lambda field: nullif(if(field LIKE '"%', replace(field[2:], '\"', '"'), field), ''))"""


def build_files_and_lines_ctes(uploads_table: str) -> str:
    """Build the CTEs ``files`` (each file's header) and ``lines`` (each data line's cells)."""
    return rf"""
texts AS (
    SELECT * EXCLUDE (content), {KEY_CATEGORY_EXPR} AS language_category,
        list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '[\r\n]'),
            lambda line: regexp_matches(line, '[^\x00-\x20]')) AS all_lines
    FROM {uploads_table}
),
files AS (
    SELECT * EXCLUDE (all_lines), all_lines[1] AS header_line, {cells("all_lines[1]")} AS names,
        len(all_lines[2:]) AS data_lines
    FROM texts
),
lines AS (
    SELECT *, {cells("line")} AS cells
    FROM (SELECT * EXCLUDE (all_lines), unnest(all_lines[2:]) AS line FROM texts)
)"""


def _int_cell_expr(position: int) -> str:
    cell = f"cells[{position}]"
    return f"if(regexp_full_match({cell}, '[+-]?[0-9]+'), try_cast({cell} AS INTEGER), NULL)"


TYPED_CELLS = f"""{_int_cell_expr(1)} AS _c0, cells[2] AS artist_name, {_int_cell_expr(3)} AS popularity,
    {_int_cell_expr(4)} AS followers, cells[5] AS artist_link, cells[6] AS genres, cells[7] AS top_track,
    cells[8] AS top_track_album, {_int_cell_expr(9)} AS top_track_popularity,
    cells[10] AS top_track_release_date, {_int_cell_expr(11)} AS top_track_duration_ms,
    CASE lower(cells[12]) WHEN 'true' THEN true WHEN 'false' THEN false END AS top_track_explicit,
    cells[13] AS top_track_album_link, cells[14] AS top_track_link"""

# `landed`: the typed rows of all uploads. `latest`: the latest upload of each object.
LANDED_CTES = f"""{build_files_and_lines_ctes("landed_files")},
landed AS (SELECT *, {TYPED_CELLS} FROM lines),
latest AS (
    SELECT file_id FROM landed_files
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, object_key ORDER BY landed_at DESC, file_id DESC) = 1
)"""


def _json_object_expr(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN if(json_type({text}) = 'OBJECT', {text}, NULL) END"


# `documents`: one row per delivery, with its event records. `records`: one row per event record.
RECORDS_CTES = f"""
documents AS (
    SELECT *, coalesce(json_extract(document, '$.Records[*]'), []) AS elements
    FROM (SELECT delivery_id, received_at, {_json_object_expr("body")} AS document FROM notifications)
),
records AS (
    SELECT delivery_id, received_at, CAST(place - 1 AS INTEGER) AS record_index,
        record ->> '$.eventTime' AS event_time,
        record ->> '$.eventName' AS event_name,
        record ->> '$.s3.bucket.name' AS bucket_name,
        record ->> '$.s3.bucket.ownerIdentity.principalId' AS bucket_owner,
        record ->> '$.s3.bucket.arn' AS bucket_arn,
        record ->> '$.s3.object.key' AS object_key,
        try_cast(record ->> '$.s3.object.size' AS BIGINT) AS size_bytes,
        record ->> '$.s3.object.eTag' AS etag,
        record ->> '$.s3.object.sequencer' AS sequencer,
        record
    FROM (
        SELECT delivery_id, received_at, unnest(elements) AS record,
            generate_subscripts(elements, 1) AS place
        FROM documents)
),
announced AS (
    SELECT * FROM records
    WHERE starts_with(event_name, 'ObjectCreated:')
        AND bucket_name IS NOT NULL AND object_key IS NOT NULL
)"""

RUNS_CTE = f"""
runs AS (
    SELECT DISTINCT run_id, started_at,
        json_extract_string({_json_object_expr("new_bucket_name")}, '$.name') AS bucket_name,
        json_extract_string({_json_object_expr("new_object_key")}, '$.key') AS object_key
    FROM job_runs
)"""


def build_resolved_cte(requests_table: str, timestamp_col: str) -> str:
    """Build the ``resolved`` CTE: each request with its ``file_id`` as of ``timestamp_col``."""
    return f"""
resolved AS (
    SELECT request.*, upload.file_id
    FROM {requests_table} AS request
    ASOF LEFT JOIN (
        SELECT bucket_name, object_key, landed_at, max(file_id) AS file_id
        FROM landed_files GROUP BY ALL
    ) AS upload
    ON request.bucket_name = upload.bucket_name AND request.object_key = upload.object_key
        AND request.{timestamp_col} >= upload.landed_at
)"""
