"""DuckDB SQL equivalents of the ``files`` queries, except reading ZIP archives, which SQL cannot open."""

from docktide.queries.common_sql import cleaning, flow_ctes
from docktide.schemas import PANEL_SCHEMAS, TRIP_COORDINATES
from docktide.sources.trip_files import TRIP_COLUMNS
from docktide.sources.weather_exports import EXPORT_COLUMN_MAPPING

YEAR_FILTER_SQL = (
    r"regexp_full_match(split_part(path, '/', -1), '(2023|2024|2025)[0-9]{2}.*\.csv')"
)


def _explode_csv_fields_sql(lines_table: str) -> str:
    """Return SQL that explodes CSV lines into one row per field and unquotes the values."""
    return f"""
    SELECT path, line_no, position, if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) AS value
    FROM (SELECT path, line_no, unnest(fields) AS field, generate_subscripts(fields, 1) AS position
          FROM (SELECT *, regexp_extract_all(',' || if(line_no = 1, ltrim(line, chr(65279)), line),
                                             ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
                FROM {lines_table} WHERE line <> ''))"""


def _extract_field_sql(header: str, as_number: bool) -> str:
    string_expr = f"max(value) FILTER (header = '{header}' AND value NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN'))"
    numeric_expr = f"try_cast({string_expr} AS DOUBLE)"
    return (
        f"CASE WHEN isfinite({numeric_expr}) THEN {numeric_expr} END"
        if as_number
        else string_expr
    )


FILE_TRIPS_CTES = f"""
trip_cells AS ({_explode_csv_fields_sql("trip_lines")}),
file_trips AS (
    SELECT path, split_part(path, '/', -1) AS source_file,
        {", ".join(f"{_extract_field_sql(name, name in TRIP_COORDINATES)} AS {name}" for name in TRIP_COLUMNS)}
    FROM trip_cells
    JOIN (SELECT path, position, value AS header FROM trip_cells WHERE line_no = 1) USING (path, position)
    WHERE line_no > 1 AND path LIKE '%.csv'
    GROUP BY path, line_no)"""

FILE_WEATHER_CTES = rf"""
weather_cells AS ({_explode_csv_fields_sql("weather_lines")}),
file_weather AS (
    SELECT * REPLACE (try_strptime(datetime_hour, '%Y-%m-%dT%H:%M') AS datetime_hour)
    FROM (SELECT {", ".join(f"{_extract_field_sql(header, header != 'time')} AS {name}" for header, name in EXPORT_COLUMN_MAPPING.items())}
          FROM weather_cells
          JOIN (SELECT path, position, split_part(value, ' (', 1) AS header FROM weather_cells WHERE line_no = 4)
              USING (path, position)
          WHERE line_no > 4
          GROUP BY path, line_no)
    WHERE regexp_full_match(datetime_hour, '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
        AND try_strptime(datetime_hour, '%Y-%m-%dT%H:%M') IS NOT NULL)"""

READ_TRIP_FILES = f"WITH {FILE_TRIPS_CTES} SELECT * FROM file_trips"

READ_WEATHER_EXPORTS = f"WITH {FILE_WEATHER_CTES} SELECT * FROM file_weather"

TRIP_FILES_BY_YEAR = f"""
SELECT path, file_name, selected, CASE WHEN selected THEN file_name[:6] END AS month_key,
    CASE WHEN selected THEN filled END AS data_rows
FROM (SELECT path, split_part(path, '/', -1) AS file_name, {YEAR_FILTER_SQL} AS selected,
          count(*) FILTER (line_no > 1 AND line <> '') AS filled
      FROM trip_lines GROUP BY path)"""

MONTHLY_FLOW_EXPORT = f"""
WITH {cleaning()}, {flow_ctes("kept")}
SELECT strftime(datetime_hour, '%Y%m') AS month_key, count(*) AS n_rows,
    sum(outflow)::BIGINT AS outflow, sum(inflow)::BIGINT AS inflow
FROM flows GROUP BY ALL"""

PANEL_CSV_EXPORT = " UNION ALL ".join(f"""
SELECT {n_columns} AS layout, strftime(date, '%Y%m') AS month_key, count(*) AS n_rows, count(DISTINCT station) AS stations,
    min(datetime_hour) AS first_hour, max(datetime_hour) AS last_hour, sum(abs(net_demand)) AS abs_demand,
    sum({" + ".join(f"({name} IS NULL)::INT" for name in schema.names)})::BIGINT AS null_cells
FROM station_hours GROUP BY month_key""" for n_columns, schema in PANEL_SCHEMAS.items())
