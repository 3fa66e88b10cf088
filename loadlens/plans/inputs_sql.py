"""DuckDB SQL for inputs shared across jobs.

`SHARED_CTES` is a WITH clause; each query appends its own CTEs or its final SELECT.
"""


def number(column: str) -> str:
    """Return SQL that parses a decimal string column as a finite double, or null if invalid."""
    trimmed = f"trim({column}, ' ')"
    return f"""CASE
        WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         AND isfinite(try_cast({trimmed} AS DOUBLE)) THEN try_cast({trimmed} AS DOUBLE) END"""


def calendar(timestamp: str) -> str:
    """Return SQL that derives calendar features and labels from a timestamp."""
    is_peak = (
        f"(hour({timestamp}) BETWEEN 7 AND 10 OR hour({timestamp}) BETWEEN 18 AND 22)"
    )
    return f"""
        hour({timestamp})::INT AS hour, (dayofweek({timestamp}) + 1)::INT AS day_of_week,
        month({timestamp})::INT AS month, year({timestamp})::INT AS year, day({timestamp})::INT AS day_of_month,
        {is_peak}::INT AS is_peak_hour,
        ['Winter', 'Spring', 'Summer', 'Fall'][month({timestamp}) % 12 // 3 + 1] AS season,
        strftime({timestamp}, '%a') AS day_name, strftime({timestamp}, '%b') AS month_name,
        if({is_peak}, 'Peak', 'Off-Peak') AS period"""


def panel_rows_sql(table: str) -> str:
    """Return SQL that explodes each reading into one (panel, label, power) row per dashboard panel."""
    return f"""
        SELECT unnest(['hour', 'weekday', 'month', 'period', 'season', 'total']) AS panel,
               unnest([hour::VARCHAR, day_name, month_name, period, season, 'All']) AS label, power
        FROM {table}"""


PARSED_DATE = """CASE
    WHEN regexp_full_match(reading_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
     AND reading_date NOT LIKE '%/0000' THEN try_strptime(reading_date, '%d/%m/%Y')::DATE END"""

PARSED_TIME = """CASE
    WHEN regexp_full_match(reading_time, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]') AND reading_time < '24'
    THEN try_cast(reading_time AS TIME) END"""

# Apply the linear model (intercept, terms) to the calendar features in the same row.
PREDICTION = """intercept + coalesce(list_sum([
    t.weight * ([hour, day_of_week, month, year, is_peak_hour][list_position(
        ['hour', 'day_of_week', 'month', 'year', 'is_peak_hour'], t.feature)] - t.mean) / t.std
    FOR t IN terms
    IF isfinite(t.weight) AND isfinite(t.mean) AND isfinite(t.std) AND t.std <> 0]), 0)"""

SHARED_CTES = f"""
WITH lines AS (
    SELECT *, {number("global_active_power")} AS power, ({PARSED_DATE}) + ({PARSED_TIME}) AS date_time,
           coalesce(trim(global_active_power, ' ') NOT IN ('', '?'), false) AS has_power
    FROM raw_readings),
valid AS (SELECT * FROM lines WHERE power IS NOT NULL AND date_time IS NOT NULL),
judged AS (
    SELECT *,
           min(line_id) FILTER (has_power)
               OVER (PARTITION BY meter_id, reading_date, reading_time) AS kept,
           CASE WHEN NOT has_power THEN 'missing_power' WHEN line_id <> kept THEN 'duplicate'
                WHEN power IS NULL THEN 'bad_power' WHEN date_time IS NULL THEN 'bad_time'
           END AS reason
    FROM lines),
cleaned AS (SELECT *, {calendar("date_time")} FROM judged WHERE reason IS NULL),
timed AS (
    SELECT *, global_active_power AS power, {calendar("read_at")}
    FROM meter_feed WHERE read_at IS NOT NULL),
usable AS (SELECT * FROM timed WHERE isfinite(power)),
by_id AS (SELECT DISTINCT * FROM usable),
by_time AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY meter_id, read_at ORDER BY reading_id) = 1),
loads AS (
    SELECT meter_id, date_trunc('hour', read_at) AS hour_start, avg(power) AS load_kw
    FROM by_time GROUP BY ALL),
register AS (
    SELECT meter_id,
           coalesce(nullif(lower(trim(district, ' ')), ''), 'unknown') AS district,
           coalesce(nullif(lower(trim(dwelling, ' ')), ''), 'unknown') AS dwelling,
           if(interval_seconds > 0, interval_seconds, 60) AS interval_seconds,
           if(isfinite(contract_kw), contract_kw, NULL) AS contract_kw
    FROM (SELECT DISTINCT meter_id FROM meter_feed) LEFT JOIN meters USING (meter_id)),
newest AS (SELECT * FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1),
scored AS (SELECT usable.*, model_id, {PREDICTION} AS prediction FROM usable, newest)
"""
