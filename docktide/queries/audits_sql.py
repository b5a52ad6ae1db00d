"""DuckDB SQL equivalents of the ``audits`` queries."""

from docktide.queries.panels_sql import PROFILE_PANEL_BUILD
from docktide.schemas import (
    DEMAND_PANEL_SCHEMA,
    CYCLICAL_COLUMNS,
    HISTORY_COLUMNS,
    LAGS,
)

PANEL_COLUMN_CHECK = " UNION ALL ".join(f"""
SELECT dataset, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS null_count,
    count({name}) = 0 AS missing
FROM panel_drafts GROUP BY dataset""" for name in DEMAND_PANEL_SCHEMA.names)

PANEL_DUPLICATE_KEYS = """
SELECT dataset, count(*) AS n_rows, count(*) FILTER (nth = 2) AS repeated_keys,
    count(*) FILTER (nth > 1) AS surplus_rows
FROM (SELECT dataset, row_number() OVER (PARTITION BY dataset, station, datetime_hour) AS nth FROM panel_drafts)
GROUP BY dataset"""

PANEL_CONTINUITY_GAPS = """
SELECT *, date_sub('hour', previous_hour, datetime_hour) AS step_hours
FROM (SELECT row_no, dataset, station,
          lag(datetime_hour) OVER (PARTITION BY dataset, station ORDER BY datetime_hour, row_no) AS previous_hour,
          datetime_hour
      FROM panel_drafts)
WHERE datetime_hour <> previous_hour + INTERVAL 1 HOUR"""

PANEL_LAG_AUDIT = f"""
WITH recomputed AS (
    SELECT dataset, [{", ".join(HISTORY_COLUMNS)}] AS stored_values,
        [{", ".join(f"lag(net_demand, {offset}) OVER series" for offset in LAGS.values())},
         CASE WHEN count(net_demand) OVER recent = 3 THEN avg(net_demand) OVER recent END] AS expected_values
    FROM panel_drafts
    WINDOW series AS (PARTITION BY dataset, station ORDER BY datetime_hour, row_no),
        recent AS (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)),
counted AS (
    SELECT dataset, feature, count(expected) AS rows_checked,
        count(expected) FILTER (
            actual IS NULL OR abs(actual - expected) > if(feature LIKE 'lag%', 0, 1e-6 + 1e-5 * abs(expected))
        ) AS mismatches
    FROM (SELECT dataset, unnest({list(HISTORY_COLUMNS)}) AS feature, unnest(stored_values) AS actual,
              unnest(expected_values) AS expected
          FROM recomputed)
    GROUP BY ALL)
SELECT *, if(rows_checked = 0, 0, mismatches / rows_checked) AS mismatch_ratio FROM counted"""

PANEL_LEAKAGE_GATE = """
WITH repeats AS (
    SELECT dataset, count(*) FILTER (net_demand = lag_24h) / count(*) AS equal_share,
        avg(abs(net_demand - lag_24h)) AS lag24_mae
    FROM panel_drafts GROUP BY ALL),
varieties AS (
    SELECT dataset, station, hour, count(DISTINCT net_demand) AS variety
    FROM panel_drafts WHERE hour IS NOT NULL GROUP BY ALL)
SELECT *, equal_share >= 0.999999 OR coalesce(lag24_mae <= 1e-12, false) OR all_constant AS leaks
FROM (SELECT dataset, equal_share, lag24_mae, count(variety) AS n_groups, avg((variety = 1)::INT) AS constant_share,
          min(variety) AS variety_min, median(variety::DOUBLE) AS variety_median, max(variety) AS variety_max,
          coalesce(bool_and(variety = 1), true) AS all_constant
      FROM repeats LEFT JOIN varieties USING (dataset) GROUP BY ALL)"""


def _max_error_sql(column: str, expected: str) -> str:
    max_error = f"max(abs({column} - {expected}))"
    return f"if({max_error} < 1e-12, 0, {max_error}) AS {column}_err"


PANEL_CALENDAR_AUDIT = f"""
SELECT dataset,
    {_max_error_sql("hour_sin", "sin(2 * pi() * hour / 24)")},
    {_max_error_sql("hour_cos", "cos(2 * pi() * hour / 24)")},
    {_max_error_sql("day_sin", "sin(2 * pi() * day_of_week / 7)")},
    {_max_error_sql("day_cos", "cos(2 * pi() * day_of_week / 7)")},
    count(*) FILTER (is_weekend IS DISTINCT FROM coalesce(day_of_week >= 5, false)::INT) AS weekend_mismatches,
    min(hour) AS hour_min, max(hour) AS hour_max, min(day_of_week) AS day_min, max(day_of_week) AS day_max
FROM panel_drafts GROUP BY dataset"""


def _exact(feature: str) -> str:
    return f"dataset NOT IN (SELECT dataset FROM lag_audit WHERE feature = '{feature}' AND mismatches > 0)"


_CHECKS = {
    "schema_complete": f"dataset NOT IN (SELECT dataset FROM ({PANEL_COLUMN_CHECK}) WHERE missing)",
    "no_key_duplicates": "repeated_keys = 0",
    "hourly_continuity": f"dataset NOT IN (SELECT dataset FROM ({PANEL_CONTINUITY_GAPS}))",
    **{f"{name}_exact": _exact(name) for name in LAGS},
    "rolling_mean_exact": _exact("rolling_mean_3h"),
    "not_perfect_lag24_leakage": "equal_share < 0.999999 AND lag24_mae > 1e-12",
    "not_all_station_hour_constant": "NOT all_constant",
    "cyclic_features_valid": " AND ".join(
        f"{name}_err < 1e-6" for name in CYCLICAL_COLUMNS
    ),
    "is_weekend_consistent": "weekend_mismatches = 0",
    "hour_range_valid": "hour_min = 0 AND hour_max = 23",
    "day_range_valid": "day_min = 0 AND day_max = 6",
}

PANEL_VALIDATION_REPORT = f"""
WITH lag_audit AS ({PANEL_LAG_AUDIT})
SELECT dataset, unnest({[*_CHECKS, "all_checks_passed"]}) AS check_name,
    unnest(list_append(results, list_bool_and(results))) AS passed
FROM (SELECT dataset, [{", ".join(f"coalesce({check}, false)" for check in _CHECKS.values())}] AS results
      FROM ({PANEL_DUPLICATE_KEYS})
      JOIN ({PANEL_LEAKAGE_GATE}) USING (dataset)
      JOIN ({PANEL_CALENDAR_AUDIT}) USING (dataset))"""

STORED_PANEL_VALIDATION = f"""
WITH panel_drafts AS (SELECT 'station_hours.parquet' AS dataset, 0 AS row_no, * FROM station_hours)
SELECT * FROM ({PANEL_VALIDATION_REPORT})"""

PROFILE_PANEL_LEAKAGE = f"""
WITH panel_drafts AS (SELECT 'profile' AS dataset, * FROM ({PROFILE_PANEL_BUILD}))
SELECT * FROM ({PANEL_LEAKAGE_GATE})"""
