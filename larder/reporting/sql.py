"""Reference SQL (DuckDB) for the reports, over views named after the raw tables.

Tests compare the Spark job output with these queries; no job runs them.
"""

from larder.coldchain.sql import COLD_CHAIN_MONTHLY_SQL, COLD_CHAIN_TRIPS_SQL
from larder.masters.sql import CURRENT_OUTLETS_SQL
from larder.sales.sql import (
    FINANCE_RECONCILIATION_SQL,
    SALES_DAILY_SQL,
    SALES_LINES_SQL,
)
from larder.warehouse.sql import ORDER_CYCLES_SQL, WAREHOUSE_CYCLE_SUMMARY_SQL

_LINES_IN_PERIOD = f"({SALES_LINES_SQL}) WHERE business_date >= '2025-09-15' AND business_date <= '2026-04-28'"

GROSS_SALES_BY_QUARTER_SQL = f"""
SELECT fiscal_year, fiscal_quarter, channel, sum(quantity * unit_price) AS gross_sales
FROM {_LINES_IN_PERIOD} GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""

UNITS_SOLD_SQL = f"""
SELECT business_date, channel, sum(eaches) AS units_sold_eaches FROM {_LINES_IN_PERIOD} GROUP BY 1, 2 ORDER BY 1, 2
"""

FINANCE_VARIANCE_SQL = f"""
FROM ({FINANCE_RECONCILIATION_SQL}) WHERE week_ending >= '2025-09-15' AND week_ending <= '2026-03-31' ORDER BY 1, 2
"""

COLD_CHAIN_EXCURSION_SQL = f"""
FROM ({COLD_CHAIN_MONTHLY_SQL}) WHERE month >= '2025-09-15' AND month <= '2026-03-15' ORDER BY 1, 2
"""

SALES_TREND_SQL = f"""
SELECT business_date, sum(quantity * unit_price) AS gross_sales FROM ({SALES_LINES_SQL}) GROUP BY 1 ORDER BY 1
"""

EXECUTIVE_SUMMARY_SQL = f"""
SELECT ifnull(sum(gross_sales) / 1e7, 0) AS gross_sales_crore, ifnull(sum(units_sold_eaches), 0) AS units_sold_eaches,
       ifnull(sum(basket_count), 0)::BIGINT AS basket_count,
       ifnull(avg(excursion_rate_pct), 0) AS mean_excursion_rate_pct,
       ifnull(median(median_cycle_minutes) / 60, 0) AS median_cycle_hours
FROM (({SALES_DAILY_SQL}) UNION ALL BY NAME ({COLD_CHAIN_MONTHLY_SQL})
      UNION ALL BY NAME ({WAREHOUSE_CYCLE_SUMMARY_SQL}))
"""

WAREHOUSE_SCORECARD_SQL = f"""
SELECT month, warehouse_code, max(warehouse_name) AS warehouse_name, ifnull(sum(gross_sales), 0) AS gross_sales,
       count(breached) AS observed_trips, 100 * avg(breached::INT) AS excursion_rate_pct,
       count(cycle_minutes) AS complete_orders, median(cycle_minutes) AS median_cycle_minutes
FROM (
    SELECT date_trunc('month', business_date)::DATE AS month, warehouse_code, gross_sales
    FROM ({SALES_LINES_SQL}) LEFT JOIN ({CURRENT_OUTLETS_SQL}) USING (outlet_code)
    UNION ALL BY NAME SELECT month, warehouse_code, breached FROM ({COLD_CHAIN_TRIPS_SQL})
    UNION ALL BY NAME
    SELECT date_trunc('month', dispatch_ts)::DATE AS month, warehouse_code, cycle_minutes FROM ({ORDER_CYCLES_SQL}))
NATURAL LEFT JOIN warehouse_master GROUP BY 1, 2
"""

PUBLISHED_MART_REPORT_SQL = f"""
WITH daily AS (FROM ({SALES_DAILY_SQL}) WHERE business_date BETWEEN '2025-10-10' AND '2026-04-30')
SELECT 'gross_sales' AS metric, fiscal_year, fiscal_quarter, NULL::DATE AS period_date, channel AS code,
       sum(gross_sales) AS metric_value
FROM daily GROUP BY 2, 3, 5
UNION ALL SELECT 'units_sold', NULL, NULL, business_date, channel, units_sold_eaches FROM daily
UNION ALL SELECT 'finance_variance', NULL, NULL, week_ending, channel, variance_inr
FROM ({FINANCE_RECONCILIATION_SQL}) WHERE week_ending BETWEEN '2025-10-10' AND '2026-04-30'
UNION ALL SELECT 'cold_chain_excursion_rate', NULL, NULL, month, warehouse_code, excursion_rate_pct
FROM ({COLD_CHAIN_MONTHLY_SQL}) WHERE month BETWEEN '2025-10-10' AND '2026-04-30'
UNION ALL SELECT 'warehouse_cycle_time', NULL, NULL, NULL, warehouse_code, median_cycle_minutes
FROM ({WAREHOUSE_CYCLE_SUMMARY_SQL})
"""
