"""Reference DuckDB queries for the cold-chain outputs, over views named after the raw tables.

Used only by the tests to validate the Spark jobs.
"""

from larder.masters.sql import CURRENT_ORDERS_SQL
from larder.warehouse.sql import LAST_DISPATCHES_SQL, ORDERED_GOODS_SQL

READINGS_SQL = """
SELECT *, dt AS partition_date, sent_ts - to_hours(if(firmware_version = '2.1.4', 7, 0)) AS reading_ts,
       if(temp_unit IN ('F', 'f') OR temp_unit IS NULL AND telemetry_vendor = 'COLDEYE',
          (temp_value - 32) * 5 / 9, temp_value) AS temperature_c
FROM (SELECT DISTINCT * EXCLUDE (reading_ts), reading_ts::TIMESTAMP AS sent_ts FROM reefer_telemetry)
"""

CLEAN_TELEMETRY_SQL = f"SELECT * EXCLUDE (sent_ts) FROM ({READINGS_SQL})"

TRIP_READINGS_SQL = f"""
SELECT *, printf('%s|%s|%s', vehicle_registration, route_code, strftime(reading_ts, '%Y-%m-%d')) AS trip_id,
       make_date(year(reading_ts), month(reading_ts), 1) AS month
FROM ({READINGS_SQL}) WHERE temp_value IS NOT NULL
"""

COLD_CHAIN_TRIPS_SQL = f"""
SELECT trip_id, warehouse_code, month, min(reading_ts) AS trip_start, max(reading_ts) AS trip_end,
       count(*) AS valid_readings, max(temperature_c) AS max_temperature_c, max_temperature_c > 8 AS breached
FROM ({TRIP_READINGS_SQL}) GROUP BY 1, 2, 3
"""

COLD_CHAIN_MONTHLY_SQL = f"""
SELECT month, warehouse_code, max(warehouse_name) AS warehouse_name, count(*) AS observed_trips,
       sum(breached::INT)::BIGINT AS breached_trips, 100 * breached_trips / observed_trips AS excursion_rate_pct
FROM ({COLD_CHAIN_TRIPS_SQL}) NATURAL LEFT JOIN warehouse_master GROUP BY 1, 2
"""

_POINTS = f"""
SELECT *, if(reading_ts - lag(reading_ts) OVER device <= INTERVAL 30 MINUTE, lag(temperature_c) OVER device, NULL)
              AS previous_c,
          if(lead(reading_ts) OVER device - reading_ts <= INTERVAL 30 MINUTE, lead(temperature_c) OVER device, NULL)
              AS next_c
FROM (SELECT device_id, reading_ts, max(temperature_c) AS temperature_c FROM ({TRIP_READINGS_SQL}) GROUP BY 1, 2)
WINDOW device AS (PARTITION BY device_id ORDER BY reading_ts)
"""

SUSTAINED_EXCURSIONS_SQL = f"""
SELECT device_id, min(reading_ts) AS episode_start, max(reading_ts) AS episode_end,
       epoch(episode_end - episode_start)::BIGINT AS duration_seconds, count(*) AS point_count,
       max(temperature_c) AS peak_temperature_c
FROM (SELECT *, sum(if(previous_c > 8, 0, 1)) OVER (PARTITION BY device_id ORDER BY reading_ts) AS episode
      FROM ({_POINTS}) WHERE temperature_c > 8)
GROUP BY device_id, episode HAVING point_count >= 3 AND duration_seconds >= 900
"""

EXCURSION_RULE_COMPARISON_SQL = f"""
SELECT month, warehouse_code, count(*) AS observed_trips, count(*) FILTER (breached) AS breached_trips,
       count(*) FILTER (sustained) AS sustained_trips, 100 * breached_trips / observed_trips AS excursion_rate_pct,
       100 * sustained_trips / observed_trips AS sustained_rate_pct
FROM (
    SELECT month, warehouse_code, max(temperature_c) > 8 AS breached,
           max(temperature_c > 8 AND episode_start IS NOT NULL) AS sustained
    FROM ({TRIP_READINGS_SQL}) reading LEFT JOIN ({SUSTAINED_EXCURSIONS_SQL}) episode
      ON reading.device_id = episode.device_id AND reading_ts BETWEEN episode_start AND episode_end
    GROUP BY trip_id, warehouse_code, month)
GROUP BY 1, 2
"""

SENSOR_SPIKES_SQL = f"""
SELECT *, temperature_c > 8 AND previous_c <= 8 AND next_c <= 8 AS false_breach FROM ({_POINTS})
WHERE round(temperature_c - previous_c, 6) > 5 AND round(temperature_c - next_c, 6) > 5
   OR round(previous_c - temperature_c, 6) > 5 AND round(next_c - temperature_c, 6) > 5
"""


def _sessions_sql(keys: str, predicate: str) -> str:
    return f"""
    SELECT *, sum(opens) OVER (PARTITION BY {keys} ORDER BY reading_ts) AS session_no
    FROM (SELECT *, if(reading_ts - lag(reading_ts) OVER (PARTITION BY {keys} ORDER BY reading_ts)
                       <= INTERVAL 120 MINUTE, 0, 1) AS opens
          FROM ({READINGS_SQL}) WHERE {predicate})
    """


VEHICLE_TRIP_SESSIONS_SQL = f"""
SELECT vehicle_registration, min(reading_ts) AS session_start, max(reading_ts) AS session_end, count(*) AS readings,
       count(DISTINCT route_code) AS route_count, max(temperature_c) AS max_temperature_c,
       (max_temperature_c > 8) IS TRUE AS breached
FROM ({_sessions_sql("vehicle_registration", "vehicle_registration IS NOT NULL")})
GROUP BY vehicle_registration, session_no
"""

TELEMETRY_COVERAGE_SQL = f"""
WITH moments AS (
    SELECT vehicle_registration, reading_ts, if(count(temp_value) > 0, reading_ts, NULL) AS measured_ts
    FROM ({READINGS_SQL}) WHERE vehicle_registration IS NOT NULL GROUP BY 1, 2),
steps AS (
    SELECT *, epoch(lead(reading_ts) OVER forwards - reading_ts) AS pause,
           epoch(reading_ts - lag(reading_ts) OVER forwards) AS pause_before,
           (epoch(lead(measured_ts IGNORE NULLS) OVER forwards - max(measured_ts) OVER forwards) <= 1800)
               IS NOT TRUE AND pause <= 7200 AS blind
    FROM moments WINDOW forwards AS (PARTITION BY vehicle_registration ORDER BY reading_ts))
SELECT vehicle_registration, date_trunc('month', reading_ts)::DATE AS month,
       sum(if(pause <= 7200, pause, 0))::BIGINT AS running_seconds,
       count(*) FILTER (blind AND (measured_ts IS NOT NULL OR (pause_before <= 7200) IS NOT TRUE)) AS blind_spots,
       sum(if(blind, pause, 0))::BIGINT AS blind_seconds,
       100 * (running_seconds - blind_seconds) / nullif(running_seconds, 0) AS coverage_pct
FROM steps GROUP BY 1, 2
"""

_DISPATCHED_ORDERS = f"""
SELECT order_number, route_code, timezone('UTC', timezone('Asia/Kolkata', dispatch_ts)) AS dispatch_utc
FROM ({CURRENT_ORDERS_SQL}) JOIN ({LAST_DISPATCHES_SQL}) USING (order_number) WHERE dispatch_ts IS NOT NULL
"""

ORDER_COLD_EXPOSURE_SQL = f"""
SELECT order_number, shipment.route_code, dispatch_utc, count(temperature_c) AS readings,
       max(temperature_c) AS max_temperature_c, max_temperature_c > 8 AS exposed
FROM ({_DISPATCHED_ORDERS}) shipment LEFT JOIN ({READINGS_SQL}) reading
  ON shipment.route_code = reading.route_code
 AND reading_ts >= dispatch_utc AND reading_ts < dispatch_utc + INTERVAL 6 HOUR
WHERE shipment.route_code IS NOT NULL GROUP BY 1, 2, 3
"""

DISPATCH_ASSIGNMENT_TRIPS_SQL = f"""
WITH runs AS (
    SELECT vehicle_registration, route_code, min(reading_ts) AS run_start, max(reading_ts) AS run_end,
           max(temperature_c) AS max_temperature_c
    FROM ({_sessions_sql("vehicle_registration, route_code", "vehicle_registration || route_code IS NOT NULL")})
    GROUP BY 1, 2, session_no),
choices AS (
    SELECT order_number, shipment.route_code, dispatch_utc,
           coalesce(min(run_start) FILTER (run_start >= dispatch_utc),
                    if(max([run_start, run_end])[2] >= dispatch_utc, max(run_start), NULL),
                    max([run_end, run_start])[2]) AS departure
    FROM ({_DISPATCHED_ORDERS}) shipment
    LEFT JOIN runs ON shipment.route_code = runs.route_code AND run_start <= dispatch_utc + INTERVAL 3 HOUR
    GROUP BY 1, 2, 3)
SELECT order_number, choices.route_code, dispatch_utc,
       CASE WHEN choices.route_code IS NULL THEN 'NO_ROUTE' WHEN run_start IS NULL THEN 'NO_RUN'
            WHEN run_start >= dispatch_utc THEN 'NEXT_DEPARTURE' ELSE 'UNDER_WAY' END AS assignment,
       printf('%s|%s|%s', vehicle_registration, runs.route_code, run_start::VARCHAR) AS trip_id,
       vehicle_registration, run_start, run_end,
       if(run_start < dispatch_utc, 0, epoch(run_start - dispatch_utc))::BIGINT AS dock_wait_seconds,
       max_temperature_c, if(run_start IS NULL, NULL, (max_temperature_c > 8) IS TRUE) AS breached
FROM choices LEFT JOIN runs
  ON choices.route_code = runs.route_code AND run_start = departure AND run_end >= dispatch_utc
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY run_end DESC, vehicle_registration DESC) = 1
"""

DEVICE_HEALTH_SQL = """
SELECT device_id, date_trunc('month', dt)::DATE AS month, sum(copies)::BIGINT AS raw_rows, count(*) AS readings,
       count(*) - count(temp_value) AS null_temperatures, count(*) - count(temp_unit) AS null_units,
       100 * null_temperatures / readings AS dropout_pct, count(DISTINCT dt) AS active_days,
       min(battery_pct) AS min_battery_pct
FROM (SELECT *, count(*) AS copies FROM reefer_telemetry GROUP BY ALL) GROUP BY 1, 2
"""

FIRMWARE_CLOCK_AUDIT_SQL = f"""
SELECT telemetry_vendor, firmware_version, count(*) AS readings, count(DISTINCT device_id) AS devices,
       count(*) FILTER (sent_ts::DATE != dt) AS off_day_raw,
       count(*) FILTER (reading_ts::DATE != dt) AS off_day_corrected,
       min(epoch(sent_ts) - epoch(dt))::BIGINT AS min_offset_seconds,
       max(epoch(sent_ts) - epoch(dt))::BIGINT AS max_offset_seconds
FROM ({READINGS_SQL}) GROUP BY 1, 2
"""

GATEWAY_OUTAGES_SQL = """
WITH days AS (SELECT gateway_id, dt, count(*) AS sent FROM reefer_telemetry GROUP BY 1, 2)
SELECT gateway_id, this.dt + 1 AS silent_from, min(other.dt) FILTER (other.dt > this.dt) - 1 AS silent_to,
       (silent_to - silent_from + 1)::INT AS silent_days,
       sum(other.sent) FILTER (this.dt - other.dt BETWEEN 0 AND 6) / 7 AS prior_daily_rows
FROM days this JOIN days other USING (gateway_id) GROUP BY gateway_id, this.dt HAVING silent_days > 0
"""

CHILLED_GOODS_AT_RISK_SQL = f"""
SELECT date_trunc('month', dispatch_utc + INTERVAL 330 MINUTE)::DATE AS month, warehouse_code, category,
       sum(cases)::BIGINT AS chilled_cases, sum(if(exposed, cases, 0))::BIGINT AS exposed_cases,
       sum(if(exposed IS NULL, cases, 0))::BIGINT AS unobserved_cases,
       count(DISTINCT order_number) FILTER (exposed) AS exposed_orders,
       ifnull(sum(cases * case_pack * list_price) FILTER (exposed), 0) AS exposed_value_inr,
       sum(if(exposed AND case_pack * list_price IS NULL, cases, 0))::BIGINT AS unvalued_cases
FROM (
    SELECT order_number, warehouse_code, dispatch_utc, exposed, cases, product.*
    FROM ({ORDER_COLD_EXPOSURE_SQL}) JOIN ({CURRENT_ORDERS_SQL}) USING (order_number)
    JOIN ({ORDERED_GOODS_SQL}) USING (order_number) JOIN product_master product USING (sku_code)
    WHERE product.__op_ts::TIMESTAMPTZ <= timezone('UTC', dispatch_utc)
    QUALIFY row_number() OVER (
        PARTITION BY order_line_id ORDER BY product.__op_ts::TIMESTAMPTZ DESC, product.__seq DESC) = 1)
WHERE is_chilled = 1 AND __op != 'D' GROUP BY 1, 2, 3
"""

_ASSIGNMENT_IN_FORCE = """
LEFT JOIN LATERAL (
    SELECT carrier_id, sla_hours AS agreed_hours FROM route_carrier_assignment
    WHERE route_code = route AND driven_on BETWEEN valid_from AND ifnull(valid_to, driven_on)
    ORDER BY valid_from DESC, assignment_id DESC LIMIT 1) ON true
LEFT JOIN carrier_master USING (carrier_id)
"""

CARRIER_EXCURSION_RATE_SQL = f"""
SELECT date_trunc('month', driven_on)::DATE AS month, carrier_id, carrier_name, count(breached) AS observed_trips,
       count(*) FILTER (breached) AS breached_trips, 100 * avg(breached::INT) AS excursion_rate_pct,
       count(transit) AS deliveries, count(transit + ifnull(agreed_hours, sla_hours)) AS rated_deliveries,
       count(*) FILTER (transit <= 3600 * ifnull(agreed_hours, sla_hours)) AS on_time_deliveries,
       100 * on_time_deliveries / nullif(rated_deliveries, 0) AS sla_compliance_pct
FROM (
    SELECT split(trip_id, '|')[2] AS route, trip_start::DATE AS driven_on, breached, NULL AS transit
    FROM ({COLD_CHAIN_TRIPS_SQL})
    UNION ALL SELECT route_code, dispatch_ts::DATE, NULL,
                     epoch(__op_ts::TIMESTAMPTZ) - epoch(timezone('Asia/Kolkata', dispatch_ts)) AS seconds
    FROM ({CURRENT_ORDERS_SQL}) JOIN ({LAST_DISPATCHES_SQL}) USING (order_number)
    WHERE order_status = 'DELIVERED' AND seconds >= 0)
{_ASSIGNMENT_IN_FORCE} GROUP BY 1, 2, 3
"""

CARRIER_FREIGHT_COST_SQL = f"""
WITH moments AS (
    SELECT DISTINCT ON (vehicle_registration, reading_ts) *, radians(gps_lat) AS lat, radians(gps_lon) AS lon
    FROM ({_sessions_sql("vehicle_registration", "vehicle_registration IS NOT NULL")})
    WHERE abs(gps_lat) <= 90 AND abs(gps_lon) <= 180 ORDER BY gps_lat, gps_lon, route_code),
steps AS (
    SELECT vehicle_registration, route_code AS route, reading_ts::DATE AS driven_on,
           2 * 6371 * asin(sqrt(sin((lead(lat) OVER run - lat) / 2) ^ 2
               + cos(lat) * cos(lead(lat) OVER run) * sin((lead(lon) OVER run - lon) / 2) ^ 2)) AS km
    FROM moments WINDOW run AS (PARTITION BY vehicle_registration, session_no ORDER BY reading_ts))
SELECT date_trunc('month', driven_on)::DATE AS month, carrier_id, carrier_name,
       count(DISTINCT vehicle_registration) AS vehicles, count(*) AS legs, sum(km) AS distance_km,
       sum(km * rate_per_km) AS freight_cost_inr
FROM steps {_ASSIGNMENT_IN_FORCE} WHERE km IS NOT NULL GROUP BY 1, 2, 3
"""
