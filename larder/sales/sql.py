"""Reference implementations of the sales outputs in plain DuckDB SQL, over views named after the raw tables.

The tests compare the Spark job results against these queries; no job runs them.
"""

from larder.masters.sql import CURRENT_PRODUCTS_SQL, effective_changes_sql

# All raw POS rows, ranked so that place = 1 marks the latest delivery of each transaction line.
DELIVERIES_SQL = """
SELECT * EXCLUDE (uom), uom AS raw_uom, ifnull(raw_uom, 'EA') AS uom,
       event_ts::TIMESTAMPTZ AS event_ts_utc, timezone('Asia/Kolkata', event_ts_utc) AS event_ts_local,
       event_ts_local::DATE AS business_date, ifnull(qty, quantity_units)::DOUBLE AS quantity,
       quantity * unit_price AS gross_sales, gross_sales - ifnull(discount_amount, 0) AS net_sales,
       event_ts IS NOT NULL AND quantity > 0 AND unit_price >= 0 AS is_sale,
       row_number() OVER (PARTITION BY txn_id, txn_line_no ORDER BY (ingest_date, source_file) DESC) AS place
FROM pos_transactions
"""

TRUSTED_LINES_SQL = f"SELECT * FROM ({DELIVERIES_SQL}) WHERE place = 1 AND is_sale"

_CONFORMED = """txn_id, txn_line_no, basket_id, outlet_code, channel, sku_code, event_ts_utc, event_ts_local, quantity,
uom, unit_price, discount_amount, tax_amount, source_file, ingest_date"""

STAGED_POS_SQL = f"SELECT {_CONFORMED} FROM ({DELIVERIES_SQL})"
CLEAN_POS_SQL = f"{STAGED_POS_SQL} WHERE place = 1"

SALES_LINES_SQL = f"""
SELECT {_CONFORMED}, business_date, fiscal_year, fiscal_quarter, fiscal_month_no, iso_week, gross_sales, net_sales,
       quantity * CASE uom WHEN 'EA' THEN 1 WHEN 'CS' THEN eaches_per_case END AS eaches,
       (uom = 'CS' AND eaches IS NULL)::INT AS unresolved_uom
FROM ({TRUSTED_LINES_SQL})
NATURAL LEFT JOIN uom_conversion LEFT JOIN fiscal_calendar ON calendar_date = business_date
"""

SALES_DAILY_SQL = f"""
SELECT business_date, fiscal_year, fiscal_quarter, fiscal_month_no, iso_week, channel,
       sum(gross) AS gross_sales, sum(net) AS net_sales, sum(units) AS units_sold_eaches,
       count(basket_id) AS basket_count, sum(unresolved)::BIGINT AS unresolved_uom_lines
FROM (SELECT business_date, channel, basket_id, sum(gross_sales) AS gross, sum(net_sales) AS net,
             sum(eaches) AS units, sum(unresolved_uom) AS unresolved
      FROM ({SALES_LINES_SQL}) GROUP BY 1, 2, 3)
LEFT JOIN fiscal_calendar ON calendar_date = business_date
GROUP BY 1, 2, 3, 4, 5, 6
"""

OUTLET_SALES_DAILY_SQL = f"""
SELECT business_date, channel, outlet_code, fiscal_year, fiscal_quarter, sum(gross_sales) AS gross_sales,
       sum(net_sales) AS net_sales, count(*) AS line_count, count(DISTINCT basket_id) AS basket_count
FROM ({SALES_LINES_SQL}) GROUP BY 1, 2, 3, 4, 5
"""

SALES_FISCAL_ROLLUP_SQL = f"""
SELECT grain, if(grain != 'TOTAL', fiscal_year, NULL) AS fiscal_year,
       if(grain IN ('MONTH', 'QUARTER'), fiscal_quarter, NULL) AS fiscal_quarter,
       if(grain = 'MONTH', fiscal_month_no, NULL) AS fiscal_month_no, channel,
       sum(gross_sales) AS gross_sales, sum(net_sales) AS net_sales, count(DISTINCT basket_id) AS basket_count
FROM (SELECT *, unnest(['MONTH', 'QUARTER', 'YEAR', 'TOTAL']) AS grain FROM ({SALES_LINES_SQL}))
GROUP BY 1, 2, 3, 4, 5
"""

SALES_LINEAGE_SQL = f"""
SELECT business_date, channel, ingest_date, source_file, count(*) AS line_count, sum(gross_sales) AS gross_sales
FROM ({TRUSTED_LINES_SQL}) GROUP BY 1, 2, 3, 4
"""

UNRESOLVED_UOM_BY_SKU_SQL = f"""
SELECT sku_code, count(*) AS unresolved_lines, sum(quantity) AS case_quantity, sum(gross_sales) AS gross_sales,
       max(case_pack) AS proposed_factor, sum(quantity * case_pack) AS recoverable_eaches
FROM ({SALES_LINES_SQL}) LEFT JOIN ({CURRENT_PRODUCTS_SQL}) USING (sku_code)
WHERE unresolved_uom = 1 GROUP BY 1
"""

FINANCE_RECONCILIATION_SQL = f"""
WITH daily AS MATERIALIZED ({SALES_DAILY_SQL})
SELECT week_ending, channel, gross AS trusted_gross_sales, gross_sales_inr AS finance_gross_sales,
       gross - gross_sales_inr AS variance_inr,
       if(gross_sales_inr = 0, NULL, 100 * variance_inr / gross_sales_inr) AS variance_pct,
       units AS trusted_units_sold, units_sold AS finance_units_sold,
       baskets AS trusted_basket_count, basket_count AS finance_basket_count
FROM legacy_finance_weekly_report report, LATERAL (
    SELECT sum(gross_sales) AS gross, sum(units_sold_eaches) AS units, sum(daily.basket_count)::BIGINT AS baskets
    FROM daily WHERE daily.channel = report.channel AND week_ending - business_date BETWEEN 0 AND 6)
"""

WEEKLY_SALES_SQL = f"""
SELECT week_ending, channel, trusted_gross_sales, trusted_units_sold, trusted_basket_count
FROM ({FINANCE_RECONCILIATION_SQL}) WHERE trusted_basket_count IS NOT NULL
"""

FINANCE_VARIANCE_BRIDGE_SQL = f"""
SELECT week_ending, report.channel, gross_sales_inr AS finance_gross_sales,
       sum(if(week_ending - ingest_date BETWEEN 0 AND 6, gross, 0)) AS raw_by_ingest_date,
       sum(if(won AND week_ending - ingest_date BETWEEN 0 AND 6, gross, 0)) AS deduplicated_by_ingest_date,
       sum(if(won AND week_ending - business_date BETWEEN 0 AND 6, gross, 0)) AS trusted_gross_sales
FROM legacy_finance_weekly_report report
LEFT JOIN (SELECT channel, ingest_date, business_date, place = 1 AS won, sum(gross_sales) AS gross
           FROM ({DELIVERIES_SQL}) WHERE is_sale GROUP BY 1, 2, 3, 4) USING (channel)
GROUP BY 1, 2, 3
"""

MISSING_CALENDAR_DATES_SQL = f"""
WITH years AS (
    SELECT year(min(business_date) - INTERVAL 3 MONTH) AS earliest,
           year(max(business_date) - INTERVAL 3 MONTH) AS latest
    FROM ({DELIVERIES_SQL})),
dates AS (
    SELECT unnest(range(make_date(earliest, 4, 1), make_date(latest + 1, 4, 1), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM years)
SELECT calendar_date, strftime(shifted, 'FY%y') AS fiscal_year, 'Q' || quarter(shifted) AS fiscal_quarter,
       month(shifted) AS fiscal_month_no, week(calendar_date) AS iso_week, dayname(calendar_date) AS day_of_week,
       (isodow(calendar_date) > 5)::BIGINT AS is_weekend
FROM (SELECT *, calendar_date + INTERVAL 9 MONTH AS shifted FROM dates) ANTI JOIN fiscal_calendar USING (calendar_date)
"""

POS_QUARANTINE_SQL = f"""
SELECT txn_id, txn_line_no, ingest_date, source_file, event_ts, quantity, unit_price,
       CASE WHEN place > 1 AND best_copy = 1 THEN 'DUPLICATE' WHEN place > 1 THEN 'SUPERSEDED'
            WHEN event_ts IS NULL THEN 'NO_TIME' WHEN quantity > 0 THEN 'BAD_PRICE' ELSE 'BAD_QUANTITY' END AS reason
FROM (SELECT *, min(place) OVER (PARTITION BY txn_id, txn_line_no, ingest_date, source_file) AS best_copy
      FROM ({DELIVERIES_SQL}))
WHERE (place = 1 AND is_sale) IS NOT TRUE
"""

SALES_RETURNS_SQL = f"""
SELECT month, channel, sum(greatest(amount, 0)) AS gross_sales, count(*) FILTER (quantity < 0) AS return_lines,
       sum(greatest(-amount, 0)) AS returned_value, 100 * returned_value / nullif(gross_sales, 0) AS return_rate_pct
FROM (SELECT date_trunc('month', business_date)::DATE AS month, channel, quantity, gross_sales AS amount
      FROM ({DELIVERIES_SQL}) WHERE place = 1 AND event_ts IS NOT NULL AND unit_price >= 0 AND quantity != 0)
GROUP BY 1, 2
"""

SALES_RESTATEMENT_SQL = f"""
WITH deliveries AS MATERIALIZED ({DELIVERIES_SQL}),
views AS (
    SELECT business_date, channel, gross_sales, place = 1 AS at_last, ingest_date <= business_date AND NOT EXISTS (
        SELECT 1 FROM deliveries other
        WHERE other.txn_id IS NOT DISTINCT FROM this.txn_id AND other.txn_line_no IS NOT DISTINCT FROM this.txn_line_no
          AND other.place < this.place AND other.ingest_date <= this.business_date) AS at_first
    FROM deliveries this WHERE is_sale)
SELECT business_date, channel, count(*) FILTER (at_first) AS first_lines,
       sum(if(at_first, gross_sales, 0)) AS first_gross,
       count(*) FILTER (at_last) AS final_lines, sum(if(at_last, gross_sales, 0)) AS final_gross
FROM views WHERE at_first OR at_last GROUP BY 1, 2
"""

SALES_BY_OUTLET_AS_OF_SQL = f"""
SELECT date_trunc('month', business_date)::DATE AS month, live IS TRUE AS matched, if(live, city, NULL) AS city,
       if(live, outlet_format, NULL) AS outlet_format, count(*) AS line_count, sum(gross_sales) AS gross_sales
FROM ({TRUSTED_LINES_SQL}) sale ASOF LEFT JOIN ({effective_changes_sql("outlet_master")}) outlet
  ON sale.outlet_code = outlet.outlet_code AND event_ts_utc >= valid_from
GROUP BY 1, 2, 3, 4
"""

PRICE_REALISATION_SQL = f"""
SELECT date_trunc('month', business_date)::DATE AS month, category, count(*) AS line_count,
       count(*) FILTER (unit_price > mrp) AS lines_above_mrp, sum(gross_sales) AS gross_sales,
       sum(quantity * mrp) AS value_at_mrp, 100 * sum(gross_sales) / value_at_mrp AS realisation_pct
FROM ({TRUSTED_LINES_SQL}) sale JOIN ({effective_changes_sql("product_master")}) product USING (sku_code)
WHERE event_ts_utc >= valid_from AND (event_ts_utc < valid_to) IS NOT FALSE AND raw_uom = 'EA' AND live AND mrp > 0
GROUP BY 1, 2
"""

BASKET_AFFINITY_SQL = f"""
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY sku_code) AS holders, count(DISTINCT basket_id) OVER () AS baskets
    FROM (SELECT DISTINCT basket_id, sku_code FROM ({TRUSTED_LINES_SQL}) WHERE basket_id || sku_code IS NOT NULL))
SELECT a.sku_code AS sku_a, b.sku_code AS sku_b, count(*) AS baskets_both, a.holders AS baskets_a,
       b.holders AS baskets_b, baskets_both * a.baskets / a.holders / b.holders AS lift
FROM contents a JOIN contents b ON a.basket_id = b.basket_id AND a.sku_code < b.sku_code
GROUP BY 1, 2, 4, 5, a.baskets HAVING baskets_both >= greatest(5, a.baskets / 2000)
"""

SALES_VOLUME_ANOMALIES_SQL = f"""
WITH sold AS (SELECT channel, business_date, count(*) AS lines FROM ({TRUSTED_LINES_SQL}) GROUP BY 1, 2),
dates AS (
    SELECT channel,
           unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE AS business_date
    FROM sold WHERE channel IS NOT NULL GROUP BY 1)
SELECT channel, business_date, ifnull(lines, 0) AS line_count, median(line_count) OVER alike AS typical_lines,
       (line_count - typical_lines) / greatest(mad(line_count::DOUBLE) OVER alike, 1) AS score
FROM dates NATURAL LEFT JOIN sold WINDOW alike AS (PARTITION BY channel, isodow(business_date)) QUALIFY abs(score) > 5
"""

# Exact distinct counts for validating the two approximate outputs.
EXACT_BASKET_COUNTS_SQL = f"""
SELECT grain, CASE grain WHEN 'MONTH' THEN date_trunc('month', business_date)
                         WHEN 'QUARTER' THEN date_trunc('quarter', business_date) END::DATE AS period_start,
       channel, count(*) AS line_count, count(DISTINCT basket_id) AS baskets
FROM (SELECT *, unnest(['MONTH', 'QUARTER', 'TOTAL']) AS grain FROM ({TRUSTED_LINES_SQL})) GROUP BY 1, 2, 3
"""

EXACT_LOYALTY_REACH_SQL = f"""
SELECT DISTINCT business_date, channel, count(loyalty_id) OVER period AS member_lines,
       count(DISTINCT loyalty_id) OVER period AS members
FROM ({TRUSTED_LINES_SQL})
WINDOW period AS (PARTITION BY channel ORDER BY business_date RANGE INTERVAL 27 DAY PRECEDING)
"""
