"""DuckDB reference queries for the final results of `loadlens.streaming.monitoring`."""

from loadlens.plans.inputs_sql import SHARED_CTES, panel_rows_sql

STREAM_HOURLY_LOAD = f"""{SHARED_CTES}
SELECT district, date_trunc('hour', read_at) AS hour_start, count(*) AS readings,
       avg(power) AS avg_power, max(power) AS max_power
FROM by_id JOIN register USING (meter_id) GROUP BY ALL
"""

STREAM_DASHBOARD_PROFILES = f"""{SHARED_CTES}
SELECT panel, label, count(*) AS readings, avg(power) AS avg_power, min(power) AS min_power,
       max(power) AS max_power, stddev_samp(power) AS stddev_power
FROM ({panel_rows_sql("usable")}) GROUP BY ALL
"""

STREAM_LATEST_READING = f"""{SHARED_CTES}
SELECT meter_id, reading_id, read_at, global_active_power,
       if(isfinite(voltage), voltage, NULL) AS voltage, received_at
FROM usable QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY read_at DESC, reading_id) = 1
"""

STREAM_RECORDING_SESSIONS = f"""{SHARED_CTES},
marked AS (
    SELECT *, coalesce(read_at - lag(read_at) OVER (PARTITION BY meter_id ORDER BY read_at)
                       > INTERVAL 2 HOUR, true)::INT AS opens
    FROM by_id)
SELECT meter_id, min(read_at) AS start_at, max(read_at) AS end_at, count(*) AS readings,
       avg(power) AS avg_power, max(power) AS max_power
FROM (SELECT *, sum(opens) OVER (PARTITION BY meter_id ORDER BY read_at) AS number FROM marked)
GROUP BY meter_id, number
"""

STREAM_OVERLOAD_ALERTS = f"""{SHARED_CTES}
SELECT meter_id, time_bucket(INTERVAL 15 MINUTE, read_at) - to_minutes(back) AS window_start,
       count(*) AS overloads, max(power) AS max_power, contract_kw
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back
      FROM by_id JOIN register USING (meter_id) WHERE power > contract_kw)
GROUP BY ALL HAVING count(*) >= 2
"""
