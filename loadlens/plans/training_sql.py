"""DuckDB SQL equivalents of the `loadlens.plans.training` queries that do not require a solver."""

from itertools import combinations

from loadlens.columns import FEATURES, MEASURES
from loadlens.plans.inputs_sql import SHARED_CTES

CALENDAR_FEATURES = f"""{SHARED_CTES}
SELECT reading_id, hour, day_of_week, month, year, day_of_month, is_peak_hour, season,
       day_name, month_name, period
FROM timed
"""

_SCALED = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_samp({name}) OVER (), 0), 0)"
    f" AS z_{name}"
    for name in FEATURES
)

STANDARDIZE_FEATURES = (
    f"{SHARED_CTES} SELECT reading_id, global_active_power, {_SCALED} FROM usable"
)

_PAIRS = " UNION ALL ".join(
    f"""SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS readings,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM complete""" for a, b in combinations(sorted((*FEATURES, *MEASURES)), 2)
)

FEATURE_CORRELATIONS = f"""{SHARED_CTES},
complete AS (
    SELECT * FROM usable
    WHERE isfinite(global_reactive_power) AND isfinite(voltage) AND isfinite(global_intensity))
{_PAIRS}
"""
