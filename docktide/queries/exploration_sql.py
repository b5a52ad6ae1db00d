"""DuckDB SQL equivalents of the ``exploration`` queries, except clustering, which has no unique solution."""

from docktide.queries.common_sql import cleaning, flow_ctes

DEMAND_BY_RIDER_TYPE = f"""
WITH {cleaning()}
SELECT hour(started_at)::INT AS hour, member_casual, count(*) AS trip_count
FROM clean WHERE member_casual IS NOT NULL GROUP BY ALL"""

DEMAND_BY_DAY_TYPE = f"""
WITH {cleaning()}
SELECT hour(started_at)::INT AS hour, count(*) FILTER (isodow(started_at) <= 5) AS weekday_trips,
    count(*) FILTER (isodow(started_at) > 5) AS weekend_trips
FROM clean GROUP BY ALL"""

DEMAND_BY_WEEKDAY = f"""
WITH {cleaning()}
SELECT (isodow(started_at) - 1)::INT AS day_of_week, dayname(started_at) AS day_name, member_casual,
    count(*) AS trip_count
FROM clean WHERE member_casual IS NOT NULL GROUP BY ALL"""

MONTHLY_TRIP_VOLUME = f"""
WITH {cleaning()}
SELECT strftime(started_at, '%Y-%m') AS month, count(*) AS trip_count,
    count(DISTINCT start_station_name) AS start_stations, min(started_at) AS first_start, max(started_at) AS last_start
FROM both_known GROUP BY ALL"""

NETWORK_HOURLY_VOLUME = f"""
WITH {cleaning()}
SELECT date_trunc('hour', started_at) AS datetime_hour, count(*) AS trip_count FROM kept GROUP BY ALL"""

TOP_STATIONS = f"""
WITH {cleaning()}, {flow_ctes("clean")}
SELECT side, (row_number() OVER (PARTITION BY side ORDER BY trip_count DESC, station))::INT AS rank, station, trip_count
FROM (SELECT if(change < 0, 'start', 'end') AS side, station, count(*) AS trip_count FROM visits GROUP BY ALL)
QUALIFY rank <= 10"""

HOUR_OF_DAY_PROFILE = f"""
WITH {cleaning()}, {flow_ctes("clean", "started_at")}
SELECT station, hour(datetime_hour)::INT AS hour, sum(outflow)::BIGINT AS outflow, sum(inflow)::BIGINT AS inflow,
    sum(net_demand)::BIGINT AS net_demand
FROM flows GROUP BY ALL"""

IMBALANCE_SNAPSHOT = f"""
WITH {cleaning()}, {flow_ctes("clean")}
SELECT hour, station, lat, lng, net_demand, abs(net_demand) AS magnitude,
    CASE sign(net_demand) WHEN 1 THEN 'sink' WHEN -1 THEN 'source' ELSE 'balanced' END AS kind,
    max(abs(net_demand)) OVER (PARTITION BY hour) AS max_magnitude
FROM (SELECT hour(started_at)::INT AS hour, station, sum(change)::BIGINT AS net_demand FROM visits GROUP BY ALL)
JOIN (SELECT station, avg(lat) AS lat, avg(lng) AS lng FROM visits GROUP BY ALL) USING (station)
WHERE hour IN (8, 17)"""

RAIN_EFFECT_ON_DEMAND = f"""
WITH {cleaning()},
hours AS (
    SELECT datetime_hour, precip_mm > 0 AS wet, count(ride_id) AS volume
    FROM weather_hours LEFT JOIN clean ON date_trunc('hour', started_at) = datetime_hour
    WHERE precip_mm IS NOT NULL GROUP BY ALL)
SELECT *, wet_mean / nullif(dry_mean, 0) AS wet_ratio
FROM (SELECT if(isodow(datetime_hour) > 5, 'weekend', 'weekday') AS day_type, hour(datetime_hour)::INT AS hour,
          count(*) FILTER (wet) AS wet_hours, count(*) FILTER (NOT wet) AS dry_hours,
          avg(volume) FILTER (wet) AS wet_mean, avg(volume) FILTER (NOT wet) AS dry_mean
      FROM hours GROUP BY ALL)"""

TRIP_SUMMARY_PUBLISH = f"""
WITH {cleaning()}, {flow_ctes("kept")}
SELECT 'cleaning_summary' AS summary, metric AS item, value FROM funnel
UNION ALL
SELECT 'hourly_member_casual', member_casual || strftime(started_at, ':%H'), count(*)
FROM kept WHERE member_casual IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'hourly_weekday_weekend', if(isodow(started_at) > 5, 'weekend', 'weekday') || strftime(started_at, ':%H'),
    count(*)
FROM kept GROUP BY 2
UNION ALL
SELECT if(change < 0, 'top_start_stations', 'top_end_stations'), station, count(*) FROM visits GROUP BY 1, 2
UNION ALL
SELECT 'monthly_processing_summary', strftime(datetime_hour, '%Y%m'), count(*) FROM flows GROUP BY 2"""

STATION_INVENTORY_SWING = """
WITH days AS (
    SELECT station, arg_max(balance, datetime_hour) AS change,
        greatest(-min(balance), 0) AS fall, greatest(max(balance), 0) AS rise
    FROM (SELECT *, sum(net_demand) OVER (PARTITION BY station, date ORDER BY datetime_hour) AS balance
          FROM station_hours)
    GROUP BY station, date)
SELECT station, count(*) AS days, avg(change) AS mean_change,
    avg(fall) AS mean_drop, max(fall) AS max_drop, avg(rise) AS mean_rise, max(rise) AS max_rise,
    row_number() OVER (ORDER BY round(avg(fall), 9) DESC, station)::INT AS drop_rank,
    row_number() OVER (ORDER BY round(avg(rise), 9) DESC, station)::INT AS rise_rank
FROM days GROUP BY station"""
