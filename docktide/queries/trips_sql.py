"""DuckDB reference SQL for the ``trips`` queries."""

from docktide.queries.common_sql import (
    CALENDAR_FEATURES_SQL,
    WEATHER_FLAGS_SQL,
    HISTORY_COLUMNS_SQL,
    WEATHER_MEASURES_SQL,
    HOUR_RANGE_CTE,
    cleaning,
    dense_series_cte,
    flow_ctes,
)

CLEAN_TRIPS = f"""
WITH {cleaning()}
SELECT ride_id, rideable_type, started_at, ended_at, start_station_name, end_station_name,
    start_lat, start_lng, end_lat, end_lng, member_casual, source_file, duration_mins
FROM clean"""

CLEANING_SUMMARY = f"WITH {cleaning()} SELECT * FROM funnel"

STATIONS_TO_REMOVE = f"WITH {cleaning()} SELECT station, departures, is_keyword, is_low_activity FROM removed"

TRIPS_WITHOUT_REMOVED_STATIONS = f"""
WITH {cleaning()}
SELECT ride_id, started_at, ended_at, start_station_name, end_station_name, member_casual FROM kept"""

HOURLY_NET_FLOW = f"WITH {cleaning()}, {flow_ctes('clean')} SELECT * FROM flows"

STATION_COORDINATES = f"WITH {cleaning()}, {flow_ctes('clean')} SELECT * FROM positions"

START_HOUR_FLOWS = f"""
WITH {cleaning()}, {flow_ctes("both_known", "started_at")}
SELECT flows.*, lat, lng FROM flows LEFT JOIN positions USING (station)"""

STATION_HOUR_GRID = f"""
WITH {cleaning()}, {flow_ctes("clean")}, {HOUR_RANGE_CTE}
SELECT station, datetime_hour, coalesce(outflow, 0) AS outflow, coalesce(inflow, 0) AS inflow,
    coalesce(net_demand, 0) AS net_demand, lat, lng
FROM (SELECT station, unnest((SELECT list(datetime_hour) FROM hours)) AS datetime_hour FROM screened)
LEFT JOIN flows USING (station, datetime_hour)
LEFT JOIN positions USING (station)"""

STATION_LAG_FEATURES = f"""
WITH {cleaning()}, {flow_ctes("kept")}, {HOUR_RANGE_CTE}, {dense_series_cte()}
SELECT station, datetime_hour, net_demand, lat, lng, {HISTORY_COLUMNS_SQL} FROM dense WHERE lag_24h IS NOT NULL"""

TRIP_CALENDAR_FEATURES = f"""
WITH {cleaning()},
starts AS (SELECT ride_id, date_trunc('hour', started_at) AS datetime_hour FROM timed WHERE started_at IS NOT NULL)
SELECT ride_id, datetime_hour, date, strftime(date, '%Y%m') AS month_key, month(date)::INT AS month, hour, day_of_week,
    dayname(date) AS day_name, is_weekend, if(is_weekend = 1, 'weekend', 'weekday') AS day_type,
    hour_sin, hour_cos, day_sin, day_cos
FROM (SELECT *, {CALENDAR_FEATURES_SQL} FROM starts)"""

FLOWS_WITH_WEATHER = f"""
WITH {cleaning()}, {flow_ctes("clean")},
earlier AS (
    SELECT datetime_hour + INTERVAL 1 HOUR AS datetime_hour, temp_2m AS prev_temp_2m, precip_mm AS prev_precip_mm
    FROM weather_hours)
SELECT station, datetime_hour, net_demand, {WEATHER_MEASURES_SQL}, {WEATHER_FLAGS_SQL}, prev_temp_2m, prev_precip_mm
FROM flows LEFT JOIN weather_hours USING (datetime_hour) LEFT JOIN earlier USING (datetime_hour)"""
