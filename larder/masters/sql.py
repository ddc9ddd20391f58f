"""Reference DuckDB queries for the change log jobs, over views named after the raw tables.

These queries are used only in tests, to verify the output of the Spark jobs.
"""

_LOGS = {
    "outlet_master": "outlet_code",
    "product_master": "sku_code",
    "sales_order_header": "order_number",
}


def last_changes_sql(log: str) -> str:
    """Build a query for the latest change per key, by timestamp and then sequence number."""
    return f"""
    SELECT DISTINCT * FROM {log} this
    WHERE NOT EXISTS (
        SELECT 1 FROM {log} other
        WHERE other.{_LOGS[log]} = this.{_LOGS[log]}
          AND (other.__op_ts::TIMESTAMPTZ, other.__seq) > (this.__op_ts::TIMESTAMPTZ, this.__seq))
    """


def effective_changes_sql(log: str) -> str:
    """Build a query for the latest change per key and timestamp, with its validity period and ``live`` flag."""
    return f"""
    SELECT *, lead(valid_from) OVER (PARTITION BY {_LOGS[log]} ORDER BY valid_from) AS valid_to
    FROM (
        SELECT DISTINCT *, __op_ts::TIMESTAMPTZ AS valid_from, (__op != 'D') IS TRUE AS live FROM {log}
        WHERE __seq IN (SELECT max(__seq) FROM {log} GROUP BY {_LOGS[log]}, __op_ts::TIMESTAMPTZ))
    """


CURRENT_OUTLETS_SQL = (
    f"SELECT * FROM ({last_changes_sql('outlet_master')}) WHERE __op != 'D'"
)
CURRENT_PRODUCTS_SQL = (
    f"SELECT * FROM ({last_changes_sql('product_master')}) WHERE __op != 'D'"
)
CURRENT_ORDERS_SQL = (
    f"SELECT * FROM ({last_changes_sql('sales_order_header')}) WHERE __op != 'D'"
)

CURRENT_ORDERS_BY_SEQUENCE_SQL = """
SELECT DISTINCT * FROM sales_order_header
WHERE __op != 'D' AND __seq IN (SELECT max(__seq) FROM sales_order_header GROUP BY order_number)
"""

OUTLET_HISTORY_SQL = f"""
SELECT outlet_code, valid_from, valid_to, valid_to IS NULL AS is_current, outlet_name, channel, outlet_format,
       city, route_code, warehouse_code, credit_limit, credit_terms_days, gst_number, status
FROM ({effective_changes_sql("outlet_master")}) WHERE live
"""

PRODUCT_HISTORY_SQL = f"""
SELECT sku_code, valid_from, valid_to, valid_to IS NULL AS is_current, product_name, category, brand, case_pack,
       mrp, list_price, gst_rate_pct, shelf_life_days, is_chilled, status
FROM ({effective_changes_sql("product_master")}) WHERE live
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY sku_code ORDER BY valid_from)
            - row_number() OVER (PARTITION BY sku_code, live, mrp, list_price ORDER BY valid_from) AS island
    FROM ({effective_changes_sql("product_master")}))
SELECT sku_code, min(valid_from) AS valid_from, last(valid_to ORDER BY valid_from) AS valid_to, mrp, list_price,
       count(*) AS change_count
FROM islands WHERE live GROUP BY sku_code, mrp, list_price, island
"""

ORDER_VALUE_BY_SOURCE_SQL = f"""
SELECT date_trunc('month', order_date::DATE)::DATE AS month, source_system, count(*) AS order_count,
       sum(order_value_gross) AS reported_gross, sum(corrected) AS corrected_gross,
       avg(corrected) AS average_corrected_gross
FROM (SELECT *, order_value_gross / if(source_system = 'PARTNER_API', 1.085, 1) AS corrected
      FROM ({CURRENT_ORDERS_SQL}))
GROUP BY 1, 2
"""

ORDER_STATUS_DURATIONS_SQL = """
WITH changes AS (
    SELECT DISTINCT order_number, epoch(__op_ts::TIMESTAMPTZ)::BIGINT AS began, __seq, order_status
    FROM sales_order_header WHERE __op != 'D' AND order_status IS NOT NULL),
stays AS (
    SELECT * FROM changes
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_number ORDER BY began, __seq)),
steps AS (
    SELECT order_status AS from_status, lead(order_status) OVER life AS to_status, lead(began) OVER life - began AS took
    FROM stays WINDOW life AS (PARTITION BY order_number ORDER BY began, __seq))
SELECT from_status, to_status, count(*) AS transitions, avg(took) AS mean_seconds, median(took) AS median_seconds,
       max(took) AS max_seconds
FROM steps WHERE to_status IS NOT NULL GROUP BY 1, 2
"""

LOST_ORDER_DELETES_SQL = f"""
SELECT DISTINCT order_number, removal.__seq AS delete_seq, removal.extract_date AS delete_extract_date,
       live.__seq AS live_seq, live.order_status, live.order_value_gross
FROM ({CURRENT_ORDERS_SQL}) live JOIN sales_order_header removal USING (order_number)
WHERE removal.__op = 'D' AND removal.__seq IN (SELECT max(__seq) FROM sales_order_header GROUP BY order_number)
"""

CHANGE_LOG_AUDIT_SQL = " UNION ALL ".join(f"""
    SELECT '{log}' AS entity, (SELECT count(*) FROM {log}) AS raw_rows,
           (SELECT count(DISTINCT __seq) FROM {log}) AS changes, count(*) AS key_count,
           count(*) FILTER (tied) AS tied_keys, count(*) FILTER (inserts = 0) AS keys_without_insert,
           count(*) FILTER ((__op != 'D') IS NOT TRUE) AS dead_keys,
           count(*) FILTER (by_arrival != __seq) AS wrong_by_arrival,
           count(*) FILTER (by_sequence != __seq) AS wrong_by_sequence
    FROM ({last_changes_sql(log)})
    JOIN (SELECT {key}, count(DISTINCT __seq) > count(DISTINCT __op_ts::TIMESTAMPTZ) AS tied,
                 count(*) FILTER (__op = 'I') AS inserts, last(__seq ORDER BY extract_date, __seq) AS by_arrival,
                 max(__seq) AS by_sequence
          FROM {log} GROUP BY 1) USING ({key})
    """ for log, key in _LOGS.items())
