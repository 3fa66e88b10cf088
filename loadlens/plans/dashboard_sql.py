"""DuckDB reference query for `loadlens.plans.dashboard`."""

from loadlens.plans.inputs_sql import SHARED_CTES, panel_rows_sql

DASHBOARD_REFRESH = f"""{SHARED_CTES}
SELECT panel, label, count(*) AS readings, sum(power) AS total_power, avg(power) AS avg_power,
       min(power) AS min_power, max(power) AS max_power, stddev_samp(power) AS stddev_power
FROM ({panel_rows_sql("cleaned")}) GROUP BY ALL
"""
