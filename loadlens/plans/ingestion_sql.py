"""DuckDB reference queries for `loadlens.plans.ingestion`."""

from loadlens.columns import HEADER_TO_COLUMN, MEASURES, POWER
from loadlens.plans.inputs_sql import PARSED_DATE, PARSED_TIME, calendar, number

CHECKED_FILES = r"""
WITH split AS (
    SELECT *, [
        line FOR line IN string_split(
            replace(regexp_replace(coalesce(content, ''), '^\x{FEFF}', ''), e'\r\n', e'\n'), e'\n')
        IF trim(line, ' ') <> ''] AS lines
    FROM reading_files),
checked AS (
    SELECT *, coalesce(string_split(lines[1], ';'), []) AS header, lines[2:] AS body,
           [name FOR name IN ['Date', 'Time', 'Global_active_power', 'Global_reactive_power',
                              'Voltage', 'Global_intensity']
            IF NOT list_contains(header, name)] AS missing,
           CASE WHEN len(body) = 0 THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns'
                ELSE 'ok' END AS status
    FROM split)
"""

VALIDATE_READING_FILES = f"""{CHECKED_FILES}
SELECT file_id, status, len(header)::INT AS header_columns, len(body) AS data_lines,
       len([line FOR line IN body IF len(string_split(line, ';')) <> len(header)]) AS ragged_lines,
       coalesce(array_to_string(missing, ','), '') AS missing_columns
FROM checked
"""

_FIELDS = ", ".join(
    f"nullif(string_split(line, ';')[list_position(header, '{field}')], '') AS {name}"
    for field, name in HEADER_TO_COLUMN.items()
)

INGEST_READING_FILES = f"""{CHECKED_FILES}
SELECT file_id, meter_id, {_FIELDS}
FROM (SELECT file_id, meter_id, header, unnest(body) AS line FROM checked WHERE status = 'ok')
"""

FILE_LINES = f"""{CHECKED_FILES},
fields AS (
    SELECT file_id, line_number, meter_id, received_at, {_FIELDS}
    FROM (SELECT file_id, meter_id, received_at, header, unnest(body) AS line,
                 generate_subscripts(body, 1)::INT AS line_number
          FROM checked WHERE status = 'ok'))
"""

PROCESS_READING_FILES = f"""{FILE_LINES},
firsts AS (
    SELECT *, {number(POWER)} AS power, ({PARSED_DATE}) + ({PARSED_TIME}) AS date_time
    FROM fields WHERE trim({POWER}, ' ') NOT IN ('', '?')
    QUALIFY row_number() OVER (PARTITION BY meter_id, reading_date, reading_time
                               ORDER BY received_at, file_id, line_number) = 1)
SELECT * EXCLUDE (day_name, month_name, period) FROM (
    SELECT file_id, line_number, meter_id,
           {", ".join(f"{number(name)} AS {name}" for name in MEASURES)},
           date_time, {calendar("date_time")}
    FROM firsts WHERE power IS NOT NULL AND date_time IS NOT NULL)
"""
