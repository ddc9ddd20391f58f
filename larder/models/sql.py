"""Reference SQL (DuckDB) over the raw tables for price elasticity, the only closed-form model.

Used only by tests to validate the Spark job's output.
"""

from larder.sales.sql import TRUSTED_LINES_SQL

PRICE_ELASTICITY_SQL = f"""
SELECT sku_code, line_count, if(abs(slope) < 1e-9, 0, slope) AS elasticity,
       if(abs(height) < 1e-9, 0, height) AS intercept
FROM (
    SELECT sku_code, count(*) AS line_count, covar_pop(ln(quantity), ln(unit_price)) / var_pop(ln(unit_price)) AS slope,
           avg(ln(quantity)) - slope * avg(ln(unit_price)) AS height
    FROM ({TRUSTED_LINES_SQL}) WHERE sku_code IS NOT NULL AND unit_price > 0 AND raw_uom = 'EA'
    GROUP BY 1 HAVING line_count >= 30 AND count(DISTINCT unit_price) > 1 AND count(DISTINCT quantity) > 1)
"""
