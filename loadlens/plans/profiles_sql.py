"""DuckDB SQL equivalents of the exact aggregations in `loadlens.plans.profiles`."""

from loadlens.plans.inputs_sql import SHARED_CTES

_PROFILE = (
    "count(*) AS readings, avg(power) AS avg_power FROM usable GROUP BY ALL ORDER BY 1"
)

HOURLY_PROFILE = f"{SHARED_CTES} SELECT hour, {_PROFILE}"

WEEKDAY_PROFILE = f"{SHARED_CTES} SELECT day_of_week, day_name, {_PROFILE}"

MONTHLY_PROFILE = f"{SHARED_CTES} SELECT month, month_name, {_PROFILE}"

PEAK_PROFILE = f"""{SHARED_CTES}
SELECT is_peak_hour, period, count(*) AS records, count(*) FILTER (isfinite(power)) AS readings,
       avg(power) FILTER (isfinite(power)) AS avg_power
FROM timed GROUP BY ALL ORDER BY 1
"""

SEASON_SHARE = f"""{SHARED_CTES}
SELECT *, 100 * avg_power / nullif(sum(avg_power) OVER (), 0) AS share_percent
FROM (SELECT season, {_PROFILE})
"""

HOUR_WEEKDAY_HEATMAP = f"""{SHARED_CTES}
SELECT hour, avg(power) FILTER (day_name = 'Sun') AS sun,
       avg(power) FILTER (day_name = 'Mon') AS mon, avg(power) FILTER (day_name = 'Tue') AS tue,
       avg(power) FILTER (day_name = 'Wed') AS wed, avg(power) FILTER (day_name = 'Thu') AS thu,
       avg(power) FILTER (day_name = 'Fri') AS fri, avg(power) FILTER (day_name = 'Sat') AS sat
FROM usable GROUP BY ALL ORDER BY 1
"""

HEADLINE_STATS = f"""{SHARED_CTES}
SELECT count(*) AS total_records, coalesce(sum(power), 0) AS total_power,
       total_power / 1000 AS total_power_thousands, avg(power) AS avg_power,
       min(power) AS min_power, max(power) AS max_power, stddev_samp(power) AS stddev_power
FROM usable
"""

CALENDAR_ROLLUP = f"""{SHARED_CTES}
SELECT coalesce(year::VARCHAR, 'All') AS year_label, coalesce(season, 'All') AS season,
       coalesce(period, 'All') AS period, count(*) AS readings, sum(power) AS total_power,
       avg(power) AS avg_power, max(power) AS max_power
FROM by_id GROUP BY CUBE (by_id.year, by_id.season, by_id.period) HAVING count(*) > 0
"""

YEAR_OVER_YEAR_TREND = f"""{SHARED_CTES},
months AS (
    SELECT year, month, make_date(year, month, 1) AS first_day, count(*) AS readings,
           count(DISTINCT meter_id) AS meters, avg(power) AS avg_power
    FROM by_id GROUP BY ALL)
SELECT own.* EXCLUDE (first_day), m.avg_power AS prior_month_avg, y.avg_power AS prior_year_avg,
       own.avg_power / nullif(y.avg_power, 0) AS year_ratio
FROM months own
LEFT JOIN months m ON m.first_day = own.first_day - INTERVAL 1 MONTH
LEFT JOIN months y ON y.first_day = own.first_day - INTERVAL 1 YEAR
"""

POWER_HISTOGRAM = f"""{SHARED_CTES},
placed AS (
    SELECT min(power) OVER () AS low, (max(power) OVER () - low) / 50 AS width,
           if(width = 0, 0, least(49, floor((power - low) / width)))::INT AS bin
    FROM usable)
SELECT bin, low + bin * width AS bin_start, low + (bin + 1) * width AS bin_end, count(*) AS readings
FROM placed GROUP BY ALL
"""

LOAD_DURATION_CURVE = f"""{SHARED_CTES},
seasons AS (SELECT season, list(power ORDER BY power DESC) AS powers FROM by_time GROUP BY ALL)
SELECT season, unnest(range(1, 101))::INT AS percent_of_readings, len(powers) AS readings,
       unnest([powers[(share * len(powers) + 99) // 100] FOR share IN range(1, 101)]) AS power_kw
FROM seasons
"""
