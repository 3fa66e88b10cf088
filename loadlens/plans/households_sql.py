"""DuckDB reference queries for the exact (non-approximate) jobs in `loadlens.plans.households`."""

from loadlens.columns import SUB_METERS
from loadlens.plans.inputs_sql import SHARED_CTES, number

METER_SUMMARY = f"""{SHARED_CTES}
SELECT meter_id, count(*) AS readings, min(read_at) AS first_at, max(read_at) AS last_at,
       avg(power) AS avg_power, min(power) AS min_power, max(power) AS max_power,
       stddev_samp(power) AS stddev_power, first(read_at ORDER BY power DESC, read_at) AS max_at,
       avg(power) FILTER (is_peak_hour = 1) AS peak_avg_power,
       avg(power) FILTER (is_peak_hour = 0) AS off_peak_avg_power
FROM by_time GROUP BY ALL
"""

DAILY_ENERGY = f"""{SHARED_CTES},
lasting AS (
    SELECT *, least(epoch(lead(read_at) OVER (PARTITION BY meter_id ORDER BY read_at) - read_at),
                    interval_seconds) AS duration
    FROM by_time JOIN register USING (meter_id))
SELECT meter_id, read_at::DATE AS reading_day, count(*) AS readings,
       sum(duration) AS covered_seconds, sum(power * duration / 3600) AS energy_kwh,
       sum(is_peak_hour * power * duration / 3600) AS peak_kwh
FROM lasting GROUP BY ALL
"""

ROLLING_POWER = f"""{SHARED_CTES}
SELECT meter_id, read_at, global_active_power, count(*) OVER last_day AS window_readings,
       avg(power) OVER last_day AS window_avg_power
FROM by_time
WINDOW last_day AS (
    PARTITION BY meter_id ORDER BY epoch_us(read_at)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
"""

HIGH_LOAD_EPISODES = f"""{SHARED_CTES},
marked AS (
    SELECT *, coalesce(lag(power) OVER own <= contract_kw
                       OR read_at - lag(read_at) OVER own > INTERVAL 1 HOUR, true)::INT AS opens
    FROM by_time JOIN register USING (meter_id)
    WINDOW own AS (PARTITION BY meter_id ORDER BY read_at))
SELECT meter_id, min(read_at) AS start_at, max(read_at) AS end_at, count(*) AS readings,
       avg(power) AS avg_power, max(power) AS max_power
FROM (SELECT *, sum(opens) OVER (PARTITION BY meter_id ORDER BY read_at) AS episode
      FROM marked WHERE power > contract_kw)
GROUP BY meter_id, episode
"""

SUPPLY_QUALITY = f"""{SHARED_CTES},
measured AS (
    SELECT *, if(isfinite(voltage), voltage, NULL) AS volts,
           power > 0 AND isfinite(global_reactive_power) AS drawing
    FROM by_time)
SELECT meter_id, year, month, count(volts) AS voltage_readings, min(volts) AS min_voltage,
       avg(volts) AS avg_voltage, max(volts) AS max_voltage,
       count(*) FILTER (volts < 207) AS low_readings,
       count(*) FILTER (volts > 253) AS high_readings,
       max(global_intensity) FILTER (isfinite(global_intensity)) AS max_intensity,
       cos(atan2(sum(global_reactive_power) FILTER (drawing), sum(power) FILTER (drawing)))
           AS power_factor
FROM measured GROUP BY ALL
"""

SUB_METER_BREAKDOWN = f"""{SHARED_CTES},
circuits AS (
    SELECT hour, unnest([1, 2, 3]) AS circuit,
           unnest([{", ".join(map(number, SUB_METERS))}]) AS watt_hours
    FROM cleaned)
SELECT hour, circuit, count(watt_hours) AS readings,
       coalesce(sum(watt_hours), 0) / 1000 AS energy_kwh,
       energy_kwh / nullif(sum(energy_kwh) OVER (PARTITION BY hour), 0) AS share
FROM circuits GROUP BY hour, circuit
"""

DWELLING_PROFILES = f"""{SHARED_CTES}
SELECT dwelling, is_weekend, hour, count(*) AS meters, avg(own_power) AS avg_power
FROM (SELECT meter_id, dwelling, day_name IN ('Sat', 'Sun') AS is_weekend, hour,
             avg(power) AS own_power
      FROM by_time JOIN register USING (meter_id) GROUP BY ALL)
GROUP BY ALL
"""

TOP_PEAK_METERS = f"""{SHARED_CTES}
SELECT district,
       row_number() OVER (PARTITION BY district ORDER BY round(avg(power), 6) DESC, meter_id)::INT
           AS "position",
       meter_id, count(*) AS readings, avg(power) AS avg_power
FROM by_time JOIN register USING (meter_id) WHERE is_peak_hour = 1
GROUP BY district, meter_id QUALIFY "position" <= 10
"""

DISTRICT_PEAK_DEMAND = f"""{SHARED_CTES},
placed AS (
    SELECT *, year(hour_start)::INT AS year, month(hour_start)::INT AS month
    FROM loads JOIN register USING (meter_id)),
peaks AS (
    SELECT district, year, month, hour_start AS peak_at, sum(load_kw) AS demand_kw,
           count(*) AS meters
    FROM placed GROUP BY district, year, month, hour_start
    QUALIFY row_number() OVER (
        PARTITION BY district, year, month ORDER BY round(demand_kw, 6) DESC, hour_start) = 1),
own_peaks AS (SELECT district, year, month, meter_id, max(load_kw) AS kw FROM placed GROUP BY ALL)
SELECT * FROM peaks
JOIN (SELECT district, year, month, sum(kw) AS sum_of_peaks_kw FROM own_peaks GROUP BY ALL)
USING (district, year, month)
"""
