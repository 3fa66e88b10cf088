"""DuckDB reference queries for `loadlens.plans.maintenance`, each as a full recomputation."""

from loadlens.plans.ingestion_sql import FILE_LINES
from loadlens.plans.inputs_sql import PARSED_DATE, PARSED_TIME, SHARED_CTES, number

UPSERT_DELIVERIES = f"""{SHARED_CTES}
SELECT meter_id, date_time, line_id, power AS global_active_power, received_at FROM valid
QUALIFY row_number() OVER (
    PARTITION BY meter_id, date_time ORDER BY received_at DESC, line_id DESC) = 1
"""

APPLY_CORRECTIONS = f"""{SHARED_CTES},
applied AS (
    SELECT *, lower(trim(change_kind, ' ')) AS kind FROM reading_corrections
    WHERE read_at IS NOT NULL
      AND (kind = 'delete' OR kind = 'replace' AND isfinite(global_active_power))
    QUALIFY row_number() OVER (
        PARTITION BY meter_id, read_at ORDER BY issued_at DESC, correction_id DESC) = 1)
SELECT meter_id, read_at, coalesce(applied.global_active_power, power) AS global_active_power,
       CASE WHEN kind IS NULL THEN 'meter' WHEN power IS NULL THEN 'inserted' ELSE 'replaced' END
           AS origin,
       correction_id
FROM by_time FULL JOIN applied USING (meter_id, read_at) WHERE kind IS DISTINCT FROM 'delete'
"""

REFRESH_MONTHLY_TOTALS = f"""{SHARED_CTES}
SELECT year, month, is_peak_hour, count(*) AS readings, sum(power) AS total_power,
       avg(power) AS avg_power, max(power) AS max_power, max(year(received_at))::INT AS last_batch
FROM by_id GROUP BY ALL
"""

HOURLY_RESAMPLE = f"""{SHARED_CTES}
SELECT meter_id, date_trunc('hour', read_at) AS hour_start, count(*) AS readings,
       avg(power) AS avg_power, min(power) AS min_power, max(power) AS max_power,
       arg_min(power, read_at) AS first_power, arg_max(power, read_at) AS last_power,
       avg(voltage) FILTER (isfinite(voltage)) AS avg_voltage
FROM by_time GROUP BY ALL
"""

CONSOLIDATE_CHANNELS = f"""{SHARED_CTES},
uploaded AS (
    SELECT *, {number("global_active_power")} AS power, ({PARSED_DATE}) + ({PARSED_TIME}) AS date_time
    FROM ({FILE_LINES} SELECT * FROM fields)),
offers AS (
    SELECT 1 AS rank, meter_id, read_at AS date_time, reading_id AS id, 0 AS place, power FROM usable
    UNION ALL SELECT 2, meter_id, date_time, line_id, 0, power FROM valid
    UNION ALL SELECT 3, meter_id, date_time, file_id, line_number, power
              FROM uploaded WHERE power IS NOT NULL AND date_time IS NOT NULL),
winners AS (
    SELECT * FROM offers
    QUALIFY row_number() OVER (PARTITION BY rank, meter_id, date_time ORDER BY id, place) = 1)
SELECT meter_id, date_time, ['feed', 'logger', 'upload'][min(rank)] AS channel,
       arg_min(id, rank) AS source_id, arg_min(power, rank) AS global_active_power,
       count(*)::INT AS channels, max(power) - min(power) AS spread_kw
FROM winners GROUP BY meter_id, date_time
"""
