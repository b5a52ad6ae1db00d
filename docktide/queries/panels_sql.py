"""DuckDB SQL equivalents of the ``panels`` queries."""

from docktide.queries.common_sql import (
    ACTIVE_MONTH_HOURS_CTE,
    CALENDAR_FEATURES_SQL,
    WEATHER_FLAGS_SQL,
    WEATHER_MEASURES_SQL,
    HOUR_RANGE_CTE,
    cleaning,
    dense_series_cte,
    flow_ctes,
    history_features_sql,
)
from docktide.queries.files_sql import (
    FILE_TRIPS_CTES,
    FILE_WEATHER_CTES,
    YEAR_FILTER_SQL,
)
from docktide.schemas import DEMAND_PANEL_SCHEMA, PROFILE_PANEL_SCHEMA

_PANEL_COLUMNS = ", ".join(DEMAND_PANEL_SCHEMA.names)


def _weather_panel_sql(trips_table: str, weather_table: str) -> str:
    return f"""
{cleaning(trips_table)}, {flow_ctes("kept")}, {ACTIVE_MONTH_HOURS_CTE}, {dense_series_cte(before_start="0")}
SELECT {_PANEL_COLUMNS}, {WEATHER_MEASURES_SQL}, {WEATHER_FLAGS_SQL} FROM dense LEFT JOIN {weather_table} USING (datetime_hour)"""


WEATHER_PANEL_BUILD = f"WITH {_weather_panel_sql('trips', 'weather_hours')}"

WEATHER_PANEL_FROM_FILES = f"""
WITH {FILE_TRIPS_CTES}, {FILE_WEATHER_CTES}, wanted_trips AS (SELECT * FROM file_trips WHERE {YEAR_FILTER_SQL}),
{_weather_panel_sql("wanted_trips", "file_weather")}"""

DEMAND_PANEL_BUILD = f"""
WITH {cleaning()}, {flow_ctes("both_known", "started_at")}, {HOUR_RANGE_CTE}, {dense_series_cte()}
SELECT {_PANEL_COLUMNS} FROM dense WHERE lag_24h IS NOT NULL"""

PROFILE_PANEL_BUILD = f"""
WITH {cleaning()}, {flow_ctes("clean")},
hours AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 1 HOUR)) AS datetime_hour
    FROM (SELECT DISTINCT started_at::DATE::TIMESTAMP AS day FROM clean
          WHERE NOT EXISTS (
              SELECT 1 FROM removed WHERE departures > 0 AND station IN (start_station_name, end_station_name)))),
located AS (SELECT station, avg(lat) AS lat, avg(lng) AS lng FROM visits GROUP BY ALL),
totals AS (SELECT station, hour(started_at) AS start_hour, sum(change) AS total FROM visits GROUP BY ALL),
tiled AS (
    SELECT grid.*, coalesce(total, 0)::DOUBLE AS net_demand
    FROM (SELECT *, unnest((SELECT list(datetime_hour) FROM hours)) AS datetime_hour
          FROM located WHERE lat + lng IS NOT NULL) grid
    LEFT JOIN totals ON totals.station = grid.station AND start_hour = hour(datetime_hour))
SELECT {", ".join(PROFILE_PANEL_SCHEMA.names)}
FROM (SELECT *, {history_features_sql()}, {CALENDAR_FEATURES_SQL} FROM tiled WINDOW series AS (PARTITION BY station ORDER BY datetime_hour))
WHERE lag_24h IS NOT NULL"""

PANEL_HISTORY_REBUILD = f"""
SELECT * FROM (
    SELECT station, datetime_hour, net_demand, {history_features_sql()}
    FROM station_hours WINDOW series AS (PARTITION BY station ORDER BY datetime_hour))
WHERE lag_24h IS NOT NULL"""
