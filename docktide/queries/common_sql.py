"""Shared SQL fragments, mostly lists of common table expressions (CTEs)."""

from docktide.schemas import HISTORY_COLUMNS, LAGS, WEATHER_MEASURES

WEATHER_MEASURES_SQL = ", ".join(WEATHER_MEASURES)
HISTORY_COLUMNS_SQL = ", ".join(HISTORY_COLUMNS)
WEATHER_FLAGS_SQL = "coalesce(precip_mm > 0, false)::INT AS is_raining, coalesce(snow_cm > 0, false)::INT AS is_snowing"
CYCLICAL_ENCODINGS_SQL = """
    sin(2 * pi() * hour(datetime_hour) / 24) AS hour_sin, cos(2 * pi() * hour(datetime_hour) / 24) AS hour_cos,
    sin(2 * pi() * (isodow(datetime_hour) - 1) / 7) AS day_sin,
    cos(2 * pi() * (isodow(datetime_hour) - 1) / 7) AS day_cos"""
CALENDAR_FEATURES_SQL = f"""
    datetime_hour::DATE AS date, hour(datetime_hour)::INT AS hour, (isodow(datetime_hour) - 1)::INT AS day_of_week,
    (isodow(datetime_hour) > 5)::INT AS is_weekend, {CYCLICAL_ENCODINGS_SQL}"""
MAE = "avg(abs(y_true - y_pred))"
RMSE = "sqrt(avg((y_true - y_pred) ^ 2))"
R2 = f"""
    CASE WHEN min(y_true) = max(y_true) THEN ({MAE} = 0)::DOUBLE
         ELSE 1 - avg((y_true - y_pred) ^ 2) / var_pop(y_true) END"""


def parse_timestamp_sql(column: str) -> str:
    """Return SQL that parses a string column as a timestamp, yielding null for invalid values."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    is_valid = f"regexp_full_match({column}, '{pattern}') AND {column} NOT LIKE '0000%'"
    return f"CASE WHEN {is_valid} THEN try_cast({column} AS TIMESTAMP) END"


def cleaning(trips_table: str = "trips") -> str:
    """Return the CTEs that clean raw trips and screen stations.

    Defines ``labelled``, ``clean``, ``both_known``, ``screened``, ``removed``, ``kept`` and ``funnel``.
    """
    return f"""
timed AS (
    SELECT * REPLACE ({parse_timestamp_sql("started_at")} AS started_at, {parse_timestamp_sql("ended_at")} AS ended_at) FROM {trips_table}),
labelled AS (
    SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS duration_mins,
        CASE WHEN duration_mins IS NULL THEN 'drop_invalid_timestamp'
             WHEN duration_mins < 1 THEN 'drop_duration_lt_1m'
             WHEN duration_mins > 1440 THEN 'drop_duration_gt_1440m'
             WHEN end_station_name IS NULL OR end_lat + end_lng IS NULL THEN 'drop_missing_end_station_or_coords'
             ELSE 'kept' END AS outcome
    FROM timed),
clean AS (SELECT * FROM labelled WHERE outcome = 'kept'),
both_known AS (SELECT * FROM clean WHERE start_station_name IS NOT NULL AND start_lat + start_lng IS NOT NULL),
screened AS (
    SELECT station, coalesce(starts.n, 0) AS departures, coalesce(ends.n, 0) AS arrivals,
        regexp_matches(translate(station, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       'test|workshop|maintenance|dot|charging|check|hub|warehouse') AS is_keyword,
        departures BETWEEN 1 AND 4 AS is_low_activity
    FROM (SELECT start_station_name AS station, count(*) AS n FROM clean GROUP BY 1) starts
    FULL JOIN (SELECT end_station_name AS station, count(*) AS n FROM clean GROUP BY 1) ends USING (station)
    WHERE station IS NOT NULL),
removed AS (SELECT * FROM screened WHERE is_keyword OR is_low_activity),
kept AS (
    SELECT * FROM clean
    WHERE NOT EXISTS (SELECT 1 FROM removed WHERE station IN (start_station_name, end_station_name))),
funnel AS (
    SELECT metric, (SELECT count(*) FROM labelled WHERE metric IN (outcome, 'raw_rows')) AS value
    FROM (VALUES ('raw_rows'), ('drop_invalid_timestamp'), ('drop_duration_lt_1m'), ('drop_duration_gt_1440m'),
                 ('drop_missing_end_station_or_coords')) metrics(metric))"""


def flow_ctes(trips_table: str, arrival_time_column: str = "ended_at") -> str:
    """Return the ``visits``, ``flows`` and ``positions`` CTEs for trips with parsed timestamps."""
    return f"""
visits AS (
    SELECT start_station_name AS station, started_at AS time, date_trunc('hour', started_at) AS datetime_hour,
        -1 AS change, start_lat AS lat, start_lng AS lng, started_at, source_file
    FROM {trips_table} WHERE start_station_name IS NOT NULL
    UNION ALL
    SELECT end_station_name, ended_at, date_trunc('hour', {arrival_time_column}), 1, end_lat, end_lng, started_at, source_file
    FROM {trips_table}),
flows AS (
    SELECT station, datetime_hour, count(*) FILTER (change < 0) AS outflow, count(*) FILTER (change > 0) AS inflow,
        sum(change)::BIGINT AS net_demand
    FROM visits GROUP BY ALL),
positions AS (
    SELECT station, count(*) AS observations, avg(lat) AS lat, avg(lng) AS lng
    FROM visits WHERE lat + lng IS NOT NULL GROUP BY ALL)"""


HOUR_RANGE_CTE = """
hours AS (
    SELECT unnest(generate_series(min(datetime_hour), max(datetime_hour), INTERVAL 1 HOUR)) AS datetime_hour
    FROM flows)"""

ACTIVE_MONTH_HOURS_CTE = """
hours AS (
    SELECT unnest(range(month, month + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS datetime_hour
    FROM (SELECT DISTINCT date_trunc('month', datetime_hour)::TIMESTAMP AS month FROM flows))"""


def history_features_sql(before_start: str = "NULL") -> str:
    """Return SQL for the lag and rolling mean features over a window named ``series``."""
    lags = {
        name: f"lag(net_demand, {offset}, {before_start}) OVER series"
        for name, offset in LAGS.items()
    }
    columns = lags | {
        "rolling_mean_3h": f"({lags['lag_1h']} + {lags['lag_2h']} + {lags['lag_3h']}) / 3"
    }
    return ", ".join(f"{expr} AS {name}" for name, expr in columns.items())


def dense_series_cte(before_start: str = "NULL") -> str:
    """Return the ``dense`` CTE: ``positions`` crossed with ``hours``, plus demand, history and calendar features."""
    return f"""
dense AS (
    SELECT *, {history_features_sql(before_start)}, {CALENDAR_FEATURES_SQL}
    FROM (SELECT station, datetime_hour, coalesce(net_demand, 0)::DOUBLE AS net_demand, lat, lng
          FROM (SELECT *, unnest((SELECT list(datetime_hour) FROM hours)) AS datetime_hour FROM positions)
          LEFT JOIN flows USING (station, datetime_hour))
    WINDOW series AS (PARTITION BY station ORDER BY datetime_hour))"""


SPLIT_PANEL_CTES = """
latest AS (SELECT max(datetime_hour) AS hour, max(date) AS date FROM station_hours),
panel AS (
    SELECT *, (dense_rank() OVER (ORDER BY station) - 1)::INT AS station_id,
        if(datetime_hour > (SELECT hour - INTERVAL 7 DAY FROM latest), 'test', 'train') AS split_by_hour,
        if(date > (SELECT date - 7 FROM latest), 'test', 'train') AS split_by_date
    FROM station_hours)"""
