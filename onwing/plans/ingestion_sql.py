"""DuckDB SQL equivalents of the :mod:`onwing.plans.ingestion` queries."""

from onwing.plans.shared_sql import repeat_template

_FIELD = '("([^"]|"")*"|[^",]*)'

_LINES = f"""
bodies AS (
    SELECT * REPLACE (regexp_replace(coalesce(body, ''), '^' || chr(65279), '') AS body) FROM csv_uploads
),
numbered AS (
    SELECT * EXCLUDE (body, parts), unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\\r?\\n') AS parts FROM bodies)
    WHERE NOT regexp_full_match(body, '[\\r\\n]*')
),
split AS (
    SELECT *, regexp_full_match(line, '{_FIELD}(,{_FIELD})*') AS well_quoted,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ',', '{_FIELD},', 1)] AS fields
    FROM numbered
),
headers AS (
    SELECT upload_id, fields AS header,
           concat_ws(',', CASE WHEN NOT list_contains(fields, 'engine_id') THEN 'engine_id' END,
                          CASE WHEN NOT list_contains(fields, 'rul') THEN 'rul' END) AS missing_columns
    FROM split WHERE line_no = 1
),
lines AS (
    SELECT *, well_quoted AND len(fields) = len(header) AS well_formed
    FROM split JOIN headers USING (upload_id) WHERE line_no > 1 AND line != ''
)"""

_TEXT = "fields[list_position(header, '{c}')]"
_INTEGER = f"CASE WHEN regexp_full_match({_TEXT}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({_TEXT}) AS BIGINT) END"
_DOUBLE = (
    f"CASE WHEN regexp_full_match({_TEXT}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
    f"AND isfinite(try_cast(trim({_TEXT}) AS DOUBLE)) THEN try_cast(trim({_TEXT}) AS DOUBLE) END"
)
_STRING = f"nullif({_TEXT}, '')"

PARSED_LINES = f"""(
    WITH {_LINES}
    SELECT upload_id, line_no, {_INTEGER.format(c="engine_id")} AS engine_id,
           {_STRING.format(c="fd_set")} AS fd_set, {repeat_template(_INTEGER + " AS {c}", ["flight_cycle_number", "rul"])},
           {_STRING.format(c="health_state")} AS health_state, {repeat_template(_DOUBLE + " AS {c}")},
           file_name, received_at, line,
           CASE WHEN NOT well_quoted THEN 'broken quoting'
                WHEN NOT well_formed THEN 'field count differs from the header'
                WHEN engine_id IS NULL THEN 'engine_id is not an integer' END AS reason
    FROM lines WHERE missing_columns = ''
)"""

INGEST_TELEMETRY = f"SELECT * EXCLUDE (file_name, received_at, line, reason) FROM {PARSED_LINES} WHERE reason IS NULL"

QUARANTINED_LINES = f"SELECT upload_id, file_name, line_no, reason, line FROM {PARSED_LINES} WHERE reason IS NOT NULL"

VALIDATE_UPLOADS = f"""
WITH {_LINES},
sizes AS (SELECT upload_id, count(*) AS n, count(*) FILTER (NOT well_formed) AS bad FROM lines GROUP BY ALL),
cells AS (
    SELECT upload_id, header, unnest(header) AS name, unnest(fields) AS field, generate_subscripts(header, 1) AS place
    FROM lines WHERE well_formed
),
blank AS (
    SELECT upload_id, name, place FROM cells WHERE list_position(header, name) = place
    GROUP BY upload_id, name, place HAVING bool_and(field = '')
),
blanks AS (SELECT upload_id, string_agg(name, ',' ORDER BY place) AS names FROM blank GROUP BY ALL)
SELECT upload_id,
       CASE WHEN header IS NULL THEN 'empty' WHEN missing_columns = '' THEN 'accepted' ELSE 'refused' END AS verdict,
       coalesce(missing_columns, '') AS missing_columns, coalesce(len(header), 0)::INT AS n_columns,
       coalesce(n, 0) AS n_lines, coalesce(bad, 0) AS n_malformed, coalesce(names, '') AS empty_columns
FROM csv_uploads LEFT JOIN headers USING (upload_id) LEFT JOIN sizes USING (upload_id)
     LEFT JOIN blanks USING (upload_id)
"""
