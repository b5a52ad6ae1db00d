"""DuckDB reference SQL for the exact ``profiles`` queries. Sketches and densities are tested against error bounds."""

from docktide.queries.profiles import CORRELATED_COLUMNS, SUMMARIZED_COLUMNS
from docktide.schemas import TRIPS_SCHEMA, WEATHER_MEASURES

_NULL_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
        count(*) - count({field.name}) AS null_count, 100 * avg(({field.name} IS NULL)::INT) AS null_pct
    FROM trips""" for field in TRIPS_SCHEMA)

TRIP_NULL_PROFILE = f"""
SELECT *, (row_number() OVER (ORDER BY null_count DESC, column_name))::INT AS rank FROM ({_NULL_COUNTS_SQL})"""

PANEL_OVERVIEW = f"""
SELECT count(*) AS n_rows, count(DISTINCT station) AS stations, min(datetime_hour) AS first_hour,
    max(datetime_hour) AS last_hour, min(station_rows) AS min_station_rows, max(station_rows) AS max_station_rows,
    count(*) FILTER ({" + ".join(WEATHER_MEASURES)} IS NULL) AS rows_missing_weather
FROM (SELECT *, count(*) OVER (PARTITION BY station) AS station_rows FROM station_hours)"""

PANEL_NUMERIC_SUMMARY = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS minimum,
    quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum,
    avg((v = 0)::INT) AS zero_share
FROM (SELECT {name} AS v FROM station_hours)""" for name in SUMMARIZED_COLUMNS)

FEATURE_CORRELATION = " UNION ALL ".join(f"""
SELECT '{name}' AS column_a, column_b, count(a + b) AS n_pairs,
    CASE WHEN min(a + 0 * b) < max(a + 0 * b) AND min(b + 0 * a) < max(b + 0 * a) THEN corr(a, b) END AS correlation
FROM (SELECT {name}::DOUBLE AS a, unnest({list(CORRELATED_COLUMNS)}) AS column_b,
          unnest([{", ".join(CORRELATED_COLUMNS)}]) AS b
      FROM station_hours)
GROUP BY column_b""" for name in CORRELATED_COLUMNS)
