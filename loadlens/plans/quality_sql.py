"""DuckDB SQL equivalents of the jobs in `loadlens.plans.quality`."""

from loadlens.columns import FEATURES, MEASURES, SUB_METERS
from loadlens.plans.inputs_sql import PARSED_DATE, PARSED_TIME, SHARED_CTES, number

_PROCESSED = {name: name for name in FEATURES} | {
    name: number(name) for name in MEASURES
}

DATA_SMOKE_CHECK = SHARED_CTES + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows,
               count(*) - count({expr}) AS null_rows FROM cleaned"""
    for name, expr in _PROCESSED.items()
)

_PARSED = {"reading_date": PARSED_DATE, "reading_time": PARSED_TIME} | {
    name: number(name) for name in (*MEASURES, *SUB_METERS)
}

RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows,
               count(*) FILTER ({name} IS NULL) AS null_rows,
               count(*) FILTER (trim({name}, ' ') = '') AS blank_rows,
               count(*) FILTER (trim({name}, ' ') = '?') AS marker_rows,
               count(*) FILTER (trim({name}, ' ') NOT IN ('', '?') AND ({expr}) IS NULL)
                   AS invalid_rows,
               count({expr}) AS valid_rows
        FROM raw_readings""" for name, expr in _PARSED.items()
)

CLEANING_AUDIT = f"""{SHARED_CTES}
SELECT date_trunc('month', received_at)::DATE AS received_month, count(*) AS raw_rows,
       count(*) FILTER (reason = 'missing_power') AS missing_power,
       count(*) FILTER (reason = 'duplicate') AS duplicates,
       count(*) FILTER (reason = 'bad_power') AS bad_power,
       count(*) FILTER (reason = 'bad_time') AS bad_time,
       count(*) FILTER (reason IS NULL) AS clean_rows
FROM judged GROUP BY ALL
"""

QUARANTINE_RAW_READINGS = f"""{SHARED_CTES}
SELECT line_id, meter_id, reading_date, reading_time, global_active_power, reason,
       if(reason = 'duplicate', kept, NULL) AS duplicate_of
FROM judged WHERE reason IS NOT NULL
"""

REPAIR_RAW_READINGS = rf"""{SHARED_CTES},
respelt AS (
    SELECT line_id, meter_id, power IS NULL AS power_repaired, date_time IS NULL AS time_repaired,
           regexp_replace(regexp_replace(trim(global_active_power, ' '), ' ?kW$', ''),
                          '^([+-]?[0-9]+),([0-9]+)$', '\1.\2') AS power_text,
           regexp_replace(trim(reading_date, ' '), '^([0-9]+)-([0-9]+)-([0-9]+)$', '\3/\2/\1')
               AS reading_date,
           regexp_replace(trim(reading_time, ' '), '^([0-9]:)', '0\1') AS reading_time
    FROM lines WHERE power IS NULL OR date_time IS NULL),
repaired AS (
    SELECT meter_id, ({PARSED_DATE}) + ({PARSED_TIME}) AS date_time, line_id,
           {number("power_text")} AS global_active_power, power_repaired, time_repaired
    FROM respelt)
SELECT * FROM repaired ANTI JOIN valid USING (meter_id, date_time)
WHERE date_time IS NOT NULL AND global_active_power IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY meter_id, date_time ORDER BY line_id) = 1
"""

DUPLICATE_CONFLICTS = f"""{SHARED_CTES}
SELECT meter_id, date_time, count(*) AS copies, count(DISTINCT reading_date) AS date_spellings,
       min(line_id) AS first_line_id, min(power) AS min_power, max(power) AS max_power,
       min(power) <> max(power) AS conflicting
FROM valid GROUP BY ALL HAVING count(*) > 1
"""

METER_DATA_QUALITY = f"""{SHARED_CTES},
sent AS (SELECT meter_id, count(*) AS raw_rows FROM raw_readings GROUP BY ALL),
sound AS (
    SELECT meter_id, count(*) AS valid_rows, count(DISTINCT date_time) AS distinct_times,
           min(date_time) AS first_at, max(date_time) AS last_at
    FROM valid GROUP BY ALL)
SELECT meter_id, meter_id IN (SELECT meter_id FROM meters) AS registered,
       coalesce(raw_rows, 0) AS raw_rows, coalesce(valid_rows, 0) AS valid_rows,
       coalesce(distinct_times, 0) AS distinct_times,
       coalesce(sound.valid_rows, 0) / sent.raw_rows AS valid_share, first_at, last_at
FROM (SELECT meter_id FROM meters UNION SELECT meter_id FROM sent)
LEFT JOIN sent USING (meter_id) LEFT JOIN sound USING (meter_id)
"""

LATE_ARRIVAL_REPORT = """
SELECT date_trunc('month', received_at)::DATE AS received_month,
       CASE WHEN read_at IS NULL THEN 'no_time' WHEN delay < 0 THEN 'early'
            WHEN delay < 60 THEN 'minute' WHEN delay < 3600 THEN 'hour'
            WHEN delay < 86400 THEN 'day' ELSE 'later' END AS band,
       count(DISTINCT reading_id) AS readings,
       count(*) - count(DISTINCT reading_id) AS redeliveries,
       count(DISTINCT meter_id) AS meters, max(delay) AS max_delay_seconds
FROM (SELECT *, epoch(received_at - read_at) AS delay FROM meter_feed) GROUP BY ALL
"""

READING_GAPS = f"""{SHARED_CTES},
pairs AS (
    SELECT meter_id, read_at AS gap_start,
           lead(read_at) OVER (PARTITION BY meter_id ORDER BY read_at) AS gap_end,
           epoch(gap_end - gap_start) AS gap_seconds
    FROM by_time)
SELECT pairs.*, ceil(gap_seconds / interval_seconds)::BIGINT - 1 AS missed_readings
FROM pairs JOIN register USING (meter_id) WHERE gap_seconds > interval_seconds
"""

FILL_MISSING_POWER = f"""{SHARED_CTES},
holes AS (SELECT meter_id, read_at FROM timed EXCEPT SELECT meter_id, read_at FROM usable)
SELECT h.meter_id, h.read_at, b.read_at AS before_at, a.read_at AS after_at,
       if(a.read_at - b.read_at <= INTERVAL 6 HOUR,
          b.power + (a.power - b.power)
              * epoch(h.read_at - b.read_at) / epoch(a.read_at - b.read_at),
          NULL) AS filled_power
FROM holes h
ASOF LEFT JOIN by_time b ON h.meter_id = b.meter_id AND h.read_at > b.read_at
ASOF LEFT JOIN by_time a ON h.meter_id = a.meter_id AND h.read_at < a.read_at
"""

UNUSUAL_READINGS = f"""{SHARED_CTES}
SELECT meter_id, read_at, global_active_power, avg(power) OVER alike AS usual_power,
       (power - usual_power) / stddev_samp(power) OVER alike AS z_score
FROM by_time WINDOW alike AS (PARTITION BY meter_id, is_peak_hour)
QUALIFY count(*) OVER alike >= 20 AND min(power) OVER alike < max(power) OVER alike
    AND abs(z_score) > 3
"""

STUCK_METER_RUNS = f"""{SHARED_CTES},
marked AS (
    SELECT *, coalesce(power <> lag(power) OVER own
                       OR read_at - lag(read_at) OVER own > INTERVAL 2 HOUR, true)::INT AS opens
    FROM by_time WINDOW own AS (PARTITION BY meter_id ORDER BY read_at))
SELECT meter_id, min(read_at) AS start_at, max(read_at) AS end_at, count(*) AS readings,
       min(power) AS stuck_power
FROM (SELECT *, sum(opens) OVER (PARTITION BY meter_id ORDER BY read_at) AS run FROM marked)
GROUP BY meter_id, run HAVING count(*) >= 6
"""
