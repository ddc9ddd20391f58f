"""DuckDB reference queries for the warehouse results, over views named after the raw tables.

The tests compare the Spark jobs with these statements; no job runs them.
"""

from larder.masters.sql import (
    CURRENT_ORDERS_SQL,
    CURRENT_OUTLETS_SQL,
    CURRENT_PRODUCTS_SQL,
    last_changes_sql,
)
from larder.sales.sql import SALES_LINES_SQL

VISITS_SQL = """
SELECT order_number, warehouse_code, count(*) AS scan_count,
       min(if(event_type = 'RECEIVE', event_ts, NULL))::TIMESTAMP AS receive_ts,
       max(if(event_type = 'DISPATCH', event_ts, NULL))::TIMESTAMP AS dispatch_ts,
       if(receive_ts <= dispatch_ts, floor(epoch(dispatch_ts) / 60) - floor(epoch(receive_ts) / 60), NULL)::BIGINT
           AS cycle_minutes
FROM wms_scan_events GROUP BY 1, 2
"""

LAST_DISPATCHES_SQL = f"SELECT order_number, max(dispatch_ts) AS dispatch_ts FROM ({VISITS_SQL}) GROUP BY 1"

ORDER_CYCLES_SQL = (
    f"SELECT * EXCLUDE (scan_count) FROM ({VISITS_SQL}) WHERE cycle_minutes IS NOT NULL"
)

WAREHOUSE_CYCLE_SUMMARY_SQL = f"""
SELECT warehouse_code, max(warehouse_name) AS warehouse_name, count(*) AS complete_orders,
       quantile_cont(cycle_minutes, 0.5) AS median_cycle_minutes, sum(cycle_minutes) / count(*) AS average_cycle_minutes
FROM ({ORDER_CYCLES_SQL}) NATURAL LEFT JOIN warehouse_master GROUP BY 1 ORDER BY 1 NULLS LAST
"""

WAREHOUSE_OPEN_ORDERS_SQL = f"""
SELECT warehouse_code, hour_ts, count(*) AS open_orders, epoch(hour_ts - min(receive_ts))::BIGINT AS oldest_open_seconds
FROM (SELECT *, unnest(range(date_trunc('hour', receive_ts), dispatch_ts, INTERVAL 1 HOUR)) AS hour_ts
      FROM ({ORDER_CYCLES_SQL}))
WHERE hour_ts >= receive_ts GROUP BY 1, 2
"""

ORDER_CYCLE_EXCLUSIONS_SQL = f"""
SELECT warehouse_code, outcome, count(*) AS order_count,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY warehouse_code) AS share_pct
FROM (
    SELECT warehouse_code, CASE
        WHEN receive_ts <= dispatch_ts THEN 'COMPLETE' WHEN receive_ts > dispatch_ts THEN 'INVERTED'
        WHEN max(receive_ts) OVER anywhere IS NOT NULL AND max(dispatch_ts) OVER anywhere IS NOT NULL THEN 'SPLIT'
        WHEN receive_ts IS NOT NULL THEN 'NO_DISPATCH' WHEN dispatch_ts IS NOT NULL THEN 'NO_RECEIVE'
        ELSE 'NEITHER' END AS outcome
    FROM ({VISITS_SQL}) WINDOW anywhere AS (PARTITION BY order_number))
GROUP BY 1, 2
"""

_STAGES = "['RECEIVE', 'PUTAWAY', 'PICK', 'PACK', 'STAGE', 'DISPATCH']"
_STAGE_TIMES = f"""
SELECT order_number, warehouse_code, event_type, list_position({_STAGES}, event_type) AS step,
       epoch(min(event_ts)::TIMESTAMP) AS reached
FROM wms_scan_events WHERE order_number IS NOT NULL AND list_contains({_STAGES}, event_type) GROUP BY 1, 2, 3
"""

STAGE_DWELL_TIMES_SQL = f"""
WITH times AS ({_STAGE_TIMES})
SELECT a.warehouse_code, a.event_type AS from_stage, b.event_type AS to_stage, count(*) AS order_count,
       avg(b.reached - a.reached) AS mean_seconds, quantile_cont(b.reached - a.reached, 0.5) AS median_seconds,
       quantile_cont(b.reached - a.reached, 0.9) AS p90_seconds
FROM times a JOIN times b
  ON a.order_number = b.order_number AND a.warehouse_code IS NOT DISTINCT FROM b.warehouse_code AND b.step = a.step + 1
WHERE b.reached >= a.reached GROUP BY 1, 2, 3
"""

MISSING_SCAN_RATES_SQL = f"""
SELECT warehouse_code, {_STAGES}[due] AS stage, count(*) AS due_orders,
       count(*) FILTER (NOT list_contains(seen, due)) AS missing_orders,
       100 * missing_orders / due_orders AS missing_pct
FROM (SELECT warehouse_code, list(step) AS seen, unnest(range(1, max(step))) AS due
      FROM ({_STAGE_TIMES}) GROUP BY order_number, warehouse_code)
GROUP BY 1, 2
"""

ORDER_SCAN_RECONCILIATION_SQL = f"""
SELECT order_number, CASE
           WHEN __seq IS NULL THEN 'NOT_BOOKED'
           WHEN (__op != 'D') IS NOT TRUE THEN if(scans > 0, 'DELETED_BUT_SCANNED', NULL)
           WHEN booked.order_status IN ('DISPATCHED', 'DELIVERED') THEN if(has_left, NULL, 'NO_DISPATCH_SCAN')
           WHEN has_left THEN 'STATUS_BEHIND' END AS problem,
       if(__op != 'D', booked.order_status, NULL) AS order_status, ifnull(scans, 0) AS scan_count, last_scan_ts
FROM ({last_changes_sql("sales_order_header")}) booked
FULL JOIN (SELECT order_number, count(*) AS scans, max(event_type = 'DISPATCH') AS has_left,
                  max(event_ts)::TIMESTAMP AS last_scan_ts
           FROM wms_scan_events WHERE order_number IS NOT NULL GROUP BY 1) USING (order_number)
WHERE problem IS NOT NULL
"""

ON_TIME_DISPATCH_SQL = f"""
SELECT date_trunc('month', due)::DATE AS month, warehouse_code, count(*) FILTER (in_time) AS on_time_orders,
       count(*) FILTER (NOT in_time) AS late_orders, count(*) - count(in_time) AS undispatched_orders,
       100 * avg(in_time::INT) AS on_time_pct
FROM (SELECT *, requested_delivery_date::DATE AS due, dispatch_ts::DATE <= due AS in_time
      FROM ({CURRENT_ORDERS_SQL}) LEFT JOIN ({LAST_DISPATCHES_SQL}) USING (order_number))
WHERE due IS NOT NULL AND order_status IS DISTINCT FROM 'CANCELLED' GROUP BY 1, 2
"""

_TOUCHES = """
SELECT DISTINCT a.batch_id AS here, b.batch_id AS there
FROM (SELECT DISTINCT batch_id, pallet_id FROM wms_scan_events) a
JOIN (SELECT DISTINCT batch_id, pallet_id FROM wms_scan_events) b USING (pallet_id) WHERE a.batch_id != b.batch_id
"""

BATCH_CONTACT_GROUPS_SQL = f"""
WITH RECURSIVE touches AS MATERIALIZED ({_TOUCHES}),
spread(batch_id, label) AS (
    SELECT batch_id, batch_id FROM wms_scan_events WHERE batch_id IS NOT NULL
      AND batch_id NOT IN (SELECT here FROM touches WHERE there < here)
    UNION SELECT there, label FROM spread JOIN touches ON here = batch_id WHERE label < there)
SELECT batch_id, min(label) AS group_id, count(*) OVER (PARTITION BY min(label)) AS group_size FROM spread GROUP BY 1
"""

RECALL_TRACE_SQL = f"""
WITH RECURSIVE touches AS MATERIALIZED ({_TOUCHES}),
reached(batch_id, hops) USING KEY (batch_id) AS (
    SELECT DISTINCT batch_id, 0 FROM wms_scan_events JOIN ({CURRENT_PRODUCTS_SQL}) USING (sku_code)
    WHERE status = 'RECALLED' AND batch_id IS NOT NULL
    UNION ALL SELECT DISTINCT there, hops + 1 FROM reached JOIN touches ON here = batch_id
    WHERE there NOT IN (SELECT batch_id FROM recurring.reached))
SELECT batch_id, hops, count(DISTINCT order_number) AS order_count
FROM reached JOIN wms_scan_events USING (batch_id) GROUP BY 1, 2
"""

ORDERED_GOODS_SQL = "SELECT DISTINCT * FROM sales_order_line WHERE cases > 0"

RECALL_OUTLET_PULL_LIST_SQL = f"""
WITH traced AS MATERIALIZED (FROM wms_scan_events JOIN ({RECALL_TRACE_SQL}) USING (batch_id)),
affected AS (
    SELECT *, if(sku_code IN (SELECT sku_code FROM ({CURRENT_PRODUCTS_SQL}) WHERE status = 'RECALLED'), 0, (
        SELECT min(hops) FROM traced WHERE traced.order_number = goods.order_number AND traced.sku_code = goods.sku_code
    )) AS hops
    FROM ({ORDERED_GOODS_SQL}) goods WHERE order_number IS NOT NULL AND sku_code IS NOT NULL),
placed AS (
    SELECT *, (dispatch_ts IS NOT NULL OR order_status IN ('DISPATCHED', 'DELIVERED')) IS TRUE AS shipped
    FROM affected LEFT JOIN ({CURRENT_ORDERS_SQL}) USING (order_number)
    LEFT JOIN ({LAST_DISPATCHES_SQL}) USING (order_number) WHERE hops IS NOT NULL)
SELECT outlet_code, sku_code, outlet_name, min(hops) AS hops, count(DISTINCT order_number) AS order_count,
       sum(if(shipped, cases, 0))::BIGINT AS shipped_cases, sum(if(shipped, 0, cases))::BIGINT AS unshipped_cases
FROM placed LEFT JOIN ({CURRENT_OUTLETS_SQL}) USING (outlet_code)
WHERE shipped OR order_status IS DISTINCT FROM 'CANCELLED' GROUP BY 1, 2, 3
"""

OUTLET_SELL_THROUGH_SQL = f"""
SELECT *, sum(shipped_eaches - sold_eaches) OVER (PARTITION BY outlet_code, sku_code ORDER BY month)
          AS stock_change_eaches
FROM (
    SELECT outlet_code, sku_code, date_trunc('month', moved_on)::DATE AS month,
           ifnull(sum(eaches) FILTER (inwards), 0) AS shipped_eaches,
           ifnull(sum(eaches) FILTER (NOT inwards), 0) AS sold_eaches, count(*) - count(eaches) AS unconverted_lines
    FROM (SELECT outlet_code, sku_code, business_date AS moved_on, eaches, false AS inwards FROM ({SALES_LINES_SQL})
          UNION ALL SELECT outlet_code, sku_code, dispatch_ts::DATE, cases * eaches_per_case, true
          FROM ({ORDERED_GOODS_SQL}) JOIN ({CURRENT_ORDERS_SQL}) USING (order_number)
          JOIN ({LAST_DISPATCHES_SQL}) USING (order_number) LEFT JOIN uom_conversion USING (sku_code)
          WHERE dispatch_ts IS NOT NULL)
    WHERE outlet_code IS NOT NULL AND sku_code IS NOT NULL GROUP BY 1, 2, 3)
"""
