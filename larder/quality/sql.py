"""Reference SQL (DuckDB) for the data quality jobs, over views named after the raw tables.

These queries are used only in tests, to verify the output of the Spark jobs.
"""

from larder.coldchain.sql import READINGS_SQL
from larder.masters.sql import last_changes_sql
from larder.sales.sql import DELIVERIES_SQL, SALES_LINES_SQL

_FEEDS = {
    "pos_transactions": "ingest_date",
    "reefer_telemetry": "dt",
    "wms_scan_events": "dt",
}

PARTITION_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{partition_col}=' || {partition_col} AS partition_name, count(*) AS arrived FROM {feed} GROUP BY 2"
    for feed, partition_col in _FEEDS.items()
)

_PARTITIONS = f"""
SELECT feed, partition_name, expected_rows, ifnull(arrived, 0) AS actual_rows
FROM (SELECT feed, partition_name, sum(row_count)::BIGINT AS expected_rows FROM expected_partitions GROUP BY 1, 2)
FULL JOIN ({PARTITION_ROW_COUNTS_SQL}) USING (feed, partition_name)
"""

PARTITION_FINDINGS_SQL = f"""
SELECT 'manifest_reconciliation' AS check_name, feed, partition_name,
       if(expected_rows = actual_rows, 'PASS', 'FAIL') AS status, expected_rows AS expected, actual_rows AS actual,
       printf('%d of %d expected rows arrived', actual_rows, expected_rows) AS details
FROM ({_PARTITIONS}) WHERE expected_rows IS NOT NULL
"""


def _finding_sql(check_name: str, feed: str, details: str, violations_sql: str) -> str:
    return f"""
    SELECT '{check_name}' AS check_name, '{feed}' AS feed, 'ALL' AS partition_name,
           if(count(*) = 0, 'PASS', 'WARNING') AS status, 0::BIGINT AS expected, count(*) AS actual,
           '{details}' AS details
    FROM ({violations_sql})
    """


DUPLICATE_KEYS_FINDING_SQL = _finding_sql(
    "duplicate_pos_business_keys",
    "pos_transactions",
    "Only the latest delivery of a till line counts",
    f"SELECT 1 FROM ({DELIVERIES_SQL}) WHERE place > 1 OR txn_id IS NULL OR txn_line_no IS NULL",
)
UNRESOLVED_UOM_FINDING_SQL = _finding_sql(
    "unresolved_uom_lines",
    "pos_transactions",
    "Cases of unknown size add nothing to units sold",
    f"SELECT 1 FROM ({SALES_LINES_SQL}) WHERE unresolved_uom = 1",
)
NULL_TEMPERATURE_FINDING_SQL = _finding_sql(
    "null_temperature_readings",
    "reefer_telemetry",
    "Dropouts neither make nor breach trips",
    f"SELECT 1 FROM ({READINGS_SQL}) WHERE temperature_c IS NULL",
)
INCOMPLETE_ORDERS_FINDING_SQL = _finding_sql(
    "incomplete_wms_orders",
    "wms_scan_events",
    "An order needs both scans to have a cycle time",
    """SELECT 1 FROM wms_scan_events GROUP BY order_number
    HAVING count(event_type) > 0 AND NOT list_has_all(list(event_type), ['RECEIVE', 'DISPATCH'])""",
)

DATA_QUALITY_REPORT_SQL = f"""
{PARTITION_FINDINGS_SQL} UNION ALL {DUPLICATE_KEYS_FINDING_SQL} UNION ALL {UNRESOLVED_UOM_FINDING_SQL}
UNION ALL {NULL_TEMPERATURE_FINDING_SQL} UNION ALL {INCOMPLETE_ORDERS_FINDING_SQL}
"""

PARTITION_COMPLETENESS_SQL = f"""
SELECT feed, count(*) AS listed_partitions, count(*) FILTER (status = 'PASS') AS passing_partitions,
       100 * passing_partitions / listed_partitions AS completeness_pct
FROM ({PARTITION_FINDINGS_SQL}) GROUP BY 1
"""

PARTITION_DISCREPANCIES_SQL = f"""
SELECT feed, partition_name,
       CASE WHEN expected_rows IS NULL THEN 'UNLISTED' WHEN actual_rows = 0 THEN 'MISSING'
            WHEN actual_rows < expected_rows THEN 'SHORT' ELSE 'SURPLUS' END AS problem, expected_rows, actual_rows
FROM ({_PARTITIONS}) WHERE expected_rows IS DISTINCT FROM actual_rows
"""

_CHANGE_LAGS = " UNION ALL ".join(
    f"SELECT '{change_log}', extract_date - timezone('UTC', __op_ts::TIMESTAMPTZ)::DATE FROM {change_log}"
    for change_log in ("outlet_master", "product_master", "sales_order_header")
)

LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT feed, lag_days::INT AS lag_days, count(*) AS row_count, 100 * max(share) AS cumulative_pct
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY feed ORDER BY lag_days) AS share
    FROM (SELECT 'pos_transactions' AS feed, ingest_date - business_date AS lag_days FROM ({DELIVERIES_SQL})
          UNION ALL SELECT 'wms_scan_events', dt - left(event_ts, 10)::DATE FROM wms_scan_events
          UNION ALL {_CHANGE_LAGS})
    WHERE lag_days IS NOT NULL)
GROUP BY 1, 2
"""

_NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, * FROM (
        UNPIVOT (SELECT {partition_col} AS partition_date, count(*) AS row_count, count(COLUMNS(* EXCLUDE ({partition_col})))
                 FROM {feed} GROUP BY 1)
        ON COLUMNS(* EXCLUDE (partition_date, row_count)) INTO NAME column_name VALUE filled)
    """ for feed, partition_col in _FEEDS.items())

FEED_NULL_PROFILE_SQL = f"""
SELECT feed, partition_date, column_name, row_count, row_count - filled AS null_count,
       CASE sign(filled) - sign(lag(filled) OVER (PARTITION BY feed, column_name ORDER BY partition_date))
            WHEN 1 THEN 'APPEARED' WHEN -1 THEN 'VANISHED' ELSE 'NONE' END AS drift
FROM ({_NULL_COUNTS})
"""

_WAREHOUSES = "SELECT *, 'I' AS __op FROM warehouse_master"

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS feed, '{key}' AS column_name, fact.{key} AS code,
           CASE WHEN fact.{key} IS NULL THEN 'NULL_KEY' WHEN known.{key} IS NULL THEN 'UNKNOWN' ELSE 'DELETED' END
               AS problem,
           count(*) AS row_count
    FROM {feed} fact LEFT JOIN ({master_sql}) known ON fact.{key} = known.{key}
    WHERE (__op != 'D') IS NOT TRUE GROUP BY 3, 4
    """
    for feed, key, master_sql in (
        ("pos_transactions", "outlet_code", last_changes_sql("outlet_master")),
        ("pos_transactions", "sku_code", last_changes_sql("product_master")),
        ("wms_scan_events", "sku_code", last_changes_sql("product_master")),
        ("wms_scan_events", "order_number", last_changes_sql("sales_order_header")),
        ("wms_scan_events", "warehouse_code", _WAREHOUSES),
        ("reefer_telemetry", "warehouse_code", _WAREHOUSES),
    )
)
