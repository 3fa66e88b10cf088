"""DuckDB reference queries for the final results of `loadlens.streaming.intake`."""

from loadlens.plans.ingestion_sql import CHECKED_FILES

STREAM_FILE_INTAKE = f"""{CHECKED_FILES}
SELECT meter_id, count(*) FILTER (status = 'ok') AS accepted_files,
       count(*) FILTER (status <> 'ok') AS refused_files,
       sum(if(status = 'ok', len(body), 0))::BIGINT AS stored_lines,
       max(received_at) AS last_received_at
FROM checked GROUP BY ALL
"""
