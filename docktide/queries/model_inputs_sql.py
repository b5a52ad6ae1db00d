"""DuckDB SQL equivalents of the ``model_inputs`` queries."""

from docktide.queries.common_sql import (
    HISTORY_COLUMNS_SQL,
    WEATHER_MEASURES_SQL,
    SPLIT_PANEL_CTES,
)
from docktide.schemas import CYCLICAL_COLUMNS, HISTORY_COLUMNS

HOLDOUT_SPLIT_SUMMARY = f"""
WITH {SPLIT_PANEL_CTES}
SELECT basis, split, last - INTERVAL 7 DAY AS cutoff, count(*) AS n_rows, count(DISTINCT station) AS stations,
    min(date) AS first_date, max(date) AS last_date, avg((net_demand = 0)::INT) AS zero_share
FROM (SELECT 'datetime_hour' AS basis, split_by_hour AS split, (SELECT hour FROM latest) AS last, * FROM panel
      UNION ALL
      SELECT 'date', split_by_date, (SELECT date::TIMESTAMP FROM latest), * FROM panel)
GROUP BY ALL"""

WEATHER_FEATURE_MATRIX = f"""
WITH {SPLIT_PANEL_CTES}
SELECT station, datetime_hour, station_id,
    if(split_by_date = 'train' AND date > (SELECT date - 21 FROM latest), 'validation', split_by_date) AS split,
    [station_id, hour, is_weekend, lat, lng, day_of_week, hour_sin, hour_cos, day_sin, day_cos, {HISTORY_COLUMNS_SQL},
     {WEATHER_MEASURES_SQL}, is_raining, is_snowing]::DOUBLE[] AS features,
    net_demand AS label
FROM panel"""


def _z_score_sql(name: str) -> str:
    min_value, max_value, mean, stddev = (
        f"{aggregate}({name}) FILTER (split_by_hour = 'train') OVER ()"
        for aggregate in ("min", "max", "favg", "stddev_pop")
    )
    return f"if({min_value} = {max_value}, {name} - {min_value}, ({name} - {mean}) / {stddev}) AS z_{name}"


STANDARDIZED_FEATURES = f"""
WITH {SPLIT_PANEL_CTES}
SELECT station, datetime_hour, split_by_hour AS split,
    {", ".join(map(_z_score_sql, ("station_id", "hour", "lat", "lng", *CYCLICAL_COLUMNS, *HISTORY_COLUMNS, "net_demand")))}
FROM panel"""

ELIGIBLE_SERIES = f"""
WITH {SPLIT_PANEL_CTES}
SELECT *, train_rows >= 200 AND test_rows > 0 AS ok_200, train_rows >= 504 AND test_rows > 0 AS ok_504,
    train_rows >= 720 AND test_rows > 0 AS ok_720,
    (row_number() OVER (ORDER BY train_rows + test_rows DESC, station))::INT AS length_rank
FROM (SELECT station, count(*) FILTER (split_by_date = 'train') AS train_rows,
          count(*) FILTER (split_by_date = 'test') AS test_rows
      FROM panel GROUP BY ALL)"""

MOST_ACTIVE_SERIES = """
SELECT station, datetime_hour, net_demand, activity, rank, rank <= 8 AS for_tuning
FROM (SELECT *, (dense_rank() OVER (ORDER BY activity DESC, station))::INT AS rank
      FROM (SELECT *, sum(abs(net_demand)) OVER (PARTITION BY station) AS activity FROM station_hours))
WHERE activity > 0 AND rank <= 20"""

CAPPED_SPLIT_ROWS = f"""
WITH {SPLIT_PANEL_CTES}
SELECT split_by_date AS split,
    row_number() OVER (PARTITION BY split_by_date ORDER BY strftime(datetime_hour, '%Y%m'), station, datetime_hour)
        AS position,
    station, datetime_hour, net_demand
FROM panel
QUALIFY position <= if(split_by_date = 'train', 10000, 2000)"""
