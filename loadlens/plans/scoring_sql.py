"""DuckDB SQL equivalents of the jobs in `loadlens.plans.scoring`."""

from loadlens.plans.inputs_sql import PREDICTION, SHARED_CTES, calendar

_BIAS = "avg(power - prediction) AS bias"
_MAE = "avg(abs(power - prediction)) AS mae"
_RMSE = "sqrt(avg((power - prediction) ^ 2)) AS rmse"
_R2 = "if(min(power) < max(power), 1 - avg((power - prediction) ^ 2) / var_pop(power), NULL) AS r2"

SCORE_WITH_SAVED_MODEL = f"""{SHARED_CTES}
SELECT reading_id, model_id, global_active_power, prediction FROM scored
"""

EVALUATE_SAVED_MODELS = f"""{SHARED_CTES}
SELECT model_id, count(*) AS readings, {_RMSE}, {_MAE}, {_R2},
       least(min(power), min(prediction)) AS axis_min,
       greatest(max(power), max(prediction)) AS axis_max
FROM (SELECT model_id, power, {PREDICTION} AS prediction
      FROM usable, saved_models WHERE isfinite(intercept))
GROUP BY ALL
"""

PREDICTION_SAMPLE = f"""{SHARED_CTES}
SELECT reading_id, read_at, power AS actual, coalesce({PREDICTION}, power) AS predicted,
       min(power) OVER () AS line_min, max(power) OVER () AS line_max
FROM (SELECT * FROM by_id ORDER BY read_at, reading_id LIMIT 1000) LEFT JOIN newest ON true
"""

PREDICTION_DENSITY = f"""{SHARED_CTES}
SELECT try_cast(floor(8 * power) AS BIGINT) AS actual_cell,
       try_cast(floor(8 * prediction) AS BIGINT) AS predicted_cell, count(*) AS readings
FROM scored WHERE actual_cell IS NOT NULL AND predicted_cell IS NOT NULL GROUP BY ALL
"""

RESIDUAL_PROFILE = f"""{SHARED_CTES}
SELECT month, hour, count(*) AS readings, avg(power) AS avg_power, {_BIAS}, {_MAE}, {_RMSE}
FROM scored GROUP BY ALL
"""

MODEL_DRIFT_BY_MONTH = f"""{SHARED_CTES},
in_force AS (
    SELECT * FROM saved_models QUALIFY model_id = max(model_id) OVER (PARTITION BY saved_at))
SELECT year, month, model_id, count(*) AS readings, {_BIAS}, {_RMSE}, {_MAE}
FROM (SELECT *, {PREDICTION} AS prediction FROM usable ASOF JOIN in_force ON read_at >= saved_at)
GROUP BY ALL
"""

WEEK_AHEAD_FORECAST = f"""{SHARED_CTES},
levels AS (
    SELECT meter_id, date_trunc('hour', max(read_at)) AS last_hour, {_BIAS}
    FROM scored GROUP BY ALL),
targets AS (
    SELECT *, last_hour + to_hours(horizon) AS target_at
    FROM (SELECT *, unnest(range(1, 169))::INT AS horizon FROM levels))
SELECT meter_id, horizon, target_at, {PREDICTION} + bias AS forecast_kw
FROM (SELECT *, {calendar("target_at")} FROM targets), newest
"""

FORECAST_ACCURACY = f"""{SHARED_CTES},
last_words AS (
    SELECT forecaster, meter_id, target_at AS read_at, forecast_kw AS prediction
    FROM issued_forecasts WHERE isfinite(forecast_kw) AND issued_at < target_at
    QUALIFY row_number() OVER (
        PARTITION BY forecaster, meter_id, target_at ORDER BY issued_at DESC, forecast_id DESC) = 1)
SELECT forecaster, count(*) AS forecasts, count(power) AS "matched", {_BIAS}, {_RMSE}, {_MAE}, {_R2}
FROM last_words LEFT JOIN by_time USING (meter_id, read_at) GROUP BY ALL
"""
