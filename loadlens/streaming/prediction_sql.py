"""DuckDB reference queries for the final results of `loadlens.streaming.prediction` that need no solver."""

from loadlens.plans.inputs_sql import SHARED_CTES

STREAM_SCORE_READINGS = f"""{SHARED_CTES}
SELECT DISTINCT reading_id, meter_id, read_at, prediction, power - prediction AS residual
FROM scored
"""

STREAM_FORECAST_ERRORS = f"""{SHARED_CTES}
SELECT forecast_id, reading_id, forecaster, f.meter_id, target_at, power - forecast_kw AS error_kw
FROM issued_forecasts f JOIN by_id r ON f.meter_id = r.meter_id AND target_at = read_at
WHERE isfinite(forecast_kw) AND issued_at < target_at
"""
