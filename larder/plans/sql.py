"""Reference SQL (DuckDB) for the scheduled jobs' results, over views named after the raw tables.

The tests compare the Spark jobs against these queries; no job runs them.
"""

from larder.coldchain.sql import COLD_CHAIN_TRIPS_SQL
from larder.masters.sql import CURRENT_ORDERS_SQL
from larder.sales.sql import DELIVERIES_SQL, SALES_DAILY_SQL
from larder.warehouse.sql import ORDER_CYCLES_SQL

RUN_SUMMARY_SQL = f"""
SELECT count(place) AS raw_pos_rows, count(*) FILTER (place = 1) AS clean_pos_rows,
       count(*) FILTER (place = 1 AND is_sale) AS valid_sales_lines, count(breached) AS observed_cold_chain_trips,
       count(cycle_minutes) AS complete_wms_orders
FROM (SELECT place, is_sale FROM ({DELIVERIES_SQL})
      UNION ALL BY NAME SELECT breached FROM ({COLD_CHAIN_TRIPS_SQL})
      UNION ALL BY NAME SELECT cycle_minutes FROM ({ORDER_CYCLES_SQL}))
"""

SALES_DAILY_AFTER_EACH_RUN_SQL = " UNION ALL ".join(
    f"""
    SELECT {run_no} AS run_no, * EXCLUDE (fiscal_year, fiscal_quarter, fiscal_month_no, iso_week)
    FROM (WITH known AS (FROM pos_transactions WHERE ingest_date < '{cutoff}')
          FROM (WITH pos_transactions AS (FROM known) {SALES_DAILY_SQL}))
    """
    for run_no, cutoff in enumerate(("2026-03-01", "2026-04-28", "infinity"), start=1)
)

MERGED_ORDERS_SQL = f"""
SELECT order_number, __op_ts, __seq, outlet_code, warehouse_code, route_code, order_status, order_value_gross,
       source_system, 1 + (extract_date >= '2026-01-01')::INT + (extract_date >= '2026-04-01')::INT AS applied_in_run
FROM ({CURRENT_ORDERS_SQL})
"""
