"""Point-in-time joins of sales to the outlet and product versions in effect at the time of sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from larder.functions.clock import to_local_date, trunc_to_month
from larder.functions.measures import percent
from larder.operators.asof import as_of_join
from larder.operators.changelog import effective_changes, is_live
from larder.sales.lines import EACH


def sales_by_outlet_as_of(lines: DataFrame, outlet_log: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the outlet's city and format as of the time of sale.

    Sales before an outlet's insert or after its delete are retained, with ``matched`` false. Lines with the
    same outlet and timestamp match the same outlet version, so they are aggregated before the join.
    """
    checkout_totals = lines.groupBy("outlet_code", "event_ts_utc").agg(
        count("*").alias("line_count"), F.sum("gross_sales").alias("gross_sales")
    )
    outlet_versions = effective_changes(outlet_log, ["outlet_code"]).select(
        "outlet_code",
        "valid_from",
        is_live().alias("matched"),
        *[when(is_live(), col(name)).alias(name) for name in ("city", "outlet_format")],
    )
    return (
        as_of_join(checkout_totals, outlet_versions, ["outlet_code"], "event_ts_utc")
        .fillna({"matched": False})
        .groupBy(
            trunc_to_month(to_local_date("event_ts_utc")).alias("month"),
            "matched",
            "city",
            "outlet_format",
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("gross_sales").alias("gross_sales"),
        )
    )


def price_realisation(lines: DataFrame, product_log: DataFrame) -> DataFrame:
    """Compare selling prices with the maximum retail price (MRP) at the time of sale, per month and category.

    Only lines whose source unit of measure is ``EACH`` are included, since a line without a unit may be a case.
    """
    product_versions = effective_changes(product_log, ["sku_code"]).select(
        "sku_code", "valid_from", "category", when(is_live(), col("mrp")).alias("mrp")
    )
    each_uom_lines = lines.where(col("raw_uom") == EACH)
    return (
        as_of_join(each_uom_lines, product_versions, ["sku_code"], "event_ts_utc")
        .where(col("mrp") > 0)
        .groupBy(trunc_to_month("business_date").alias("month"), "category")
        .agg(
            count("*").alias("line_count"),
            count_if(col("unit_price") > col("mrp")).alias("lines_above_mrp"),
            F.sum("gross_sales").alias("gross_sales"),
            F.sum(col("quantity") * col("mrp")).alias("value_at_mrp"),
        )
        .withColumn("realisation_pct", percent("gross_sales", "value_at_mrp"))
    )
