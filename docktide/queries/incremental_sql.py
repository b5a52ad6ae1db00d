"""DuckDB SQL equivalents of the ``incremental`` queries, computed as a single batch over all trips."""

from docktide.queries.common_sql import (
    CALENDAR_FEATURES_SQL,
    WEATHER_FLAGS_SQL,
    HISTORY_COLUMNS_SQL,
    WEATHER_MEASURES_SQL,
    HOUR_RANGE_CTE,
    cleaning,
    flow_ctes,
    history_features_sql,
)
from docktide.schemas import DEMAND_PANEL_SCHEMA, LAGS

STREAM_SETTLED_NET_FLOW = f"""
WITH {cleaning()}, {flow_ctes("clean")}
SELECT *,
    if(datetime_hour + INTERVAL 1 HOUR <= (SELECT max(time) - INTERVAL 25 HOUR FROM visits), 'settled', 'pending')
        AS status
FROM flows"""

STREAM_STATION_SCREENING = f"""
WITH {cleaning()}
SELECT station, departures, arrivals,
    CASE WHEN is_keyword THEN 'keyword' WHEN is_low_activity THEN 'low_activity' ELSE 'kept' END AS status
FROM screened"""

STREAM_TRIP_INTAKE = f"WITH {cleaning()} SELECT source_file, outcome, count(*) AS n_rows FROM labelled GROUP BY ALL"

LATE_TRIP_FLOW_MERGE = f"""
WITH {cleaning()}, {flow_ctes("clean")}
SELECT * FROM flows
JOIN (SELECT station, datetime_hour, min(source_file[:6]) AS first_delivery, max(source_file[:6]) AS last_delivery
      FROM visits GROUP BY ALL) USING (station, datetime_hour)"""

PANEL_APPEND_MONTH = f"""
WITH {cleaning()}, {flow_ctes("clean")},
stations AS (
    SELECT station, arg_max(lat, datetime_hour) AS lat, arg_max(lng, datetime_hour) AS lng,
        (SELECT date_trunc('month', max(datetime_hour)) + INTERVAL 1 MONTH FROM station_hours) AS new_month
    FROM station_hours GROUP BY station),
extended AS (
    SELECT grid.*,
        coalesce(if(grid.datetime_hour < new_month, earlier.net_demand, flows.net_demand), 0)::DOUBLE AS net_demand
    FROM (SELECT *,
              unnest(range(new_month - INTERVAL 1 DAY, new_month + INTERVAL 1 MONTH, INTERVAL 1 HOUR)) AS datetime_hour
          FROM stations) grid
    LEFT JOIN station_hours earlier USING (station, datetime_hour)
    LEFT JOIN flows USING (station, datetime_hour))
SELECT {", ".join(DEMAND_PANEL_SCHEMA.names)}, {WEATHER_MEASURES_SQL}, {WEATHER_FLAGS_SQL}
FROM (SELECT *, {history_features_sql()}, {CALENDAR_FEATURES_SQL} FROM extended WINDOW series AS (PARTITION BY station ORDER BY datetime_hour))
LEFT JOIN weather_hours USING (datetime_hour)
WHERE datetime_hour >= new_month"""

PANEL_LATE_TRIP_REPAIR = f"""
WITH {cleaning()}, {flow_ctes("clean")}, {HOUR_RANGE_CTE},
both_versions AS (
    SELECT station, datetime_hour, coalesce(sum(change), 0)::DOUBLE AS net_demand,
        coalesce(sum(change) FILTER (source_file[:6] <= strftime(started_at, '%Y%m')), 0)::DOUBLE AS old_net_demand
    FROM (SELECT station, unnest((SELECT list(datetime_hour) FROM hours)) AS datetime_hour FROM screened)
    LEFT JOIN visits USING (station, datetime_hour)
    GROUP BY ALL)
SELECT station, datetime_hour, old_net_demand, net_demand, {HISTORY_COLUMNS_SQL}
FROM (SELECT *, {history_features_sql(before_start="0")},
          {" OR ".join(f"lag(net_demand <> old_net_demand, {offset}) OVER series" for offset in (0, *LAGS.values()))}
              AS differs
      FROM both_versions WINDOW series AS (PARTITION BY station ORDER BY datetime_hour))
WHERE differs"""
