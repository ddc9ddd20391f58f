"""SQL views over the published tables and landing files, for ad hoc queries and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.operators.combine import union_all
from larder.plans.intake import audit_extracts
from larder.reporting.published import read_mart
from larder.sales.lines import conform_pos
from larder.sources.inventory import audit_files
from larder.sources.landing import LandingZone
from larder.sources.publish import list_published_tables
from larder.sources.tables import (
    CHANGE_LOGS,
    ORDER_LOG,
    OUTLET_LOG,
    POS,
    PRODUCT_LOG,
    SCANS,
    TELEMETRY,
    Inputs,
)

# Table aliases, mostly prefixed by layer, that existing SQL queries depend on.
LAYERED_NAMES = {
    "fiscal_calendar": "ref_fiscal_calendar",
    "uom_conversion": "ref_uom_conversion",
    "warehouse_master": "ref_warehouse",
    "carrier_master": "ref_carrier",
    "legacy_finance_weekly_report": "legacy_finance",
    "sales_lines": "mart_sales_lines",
    "sales_daily": "mart_sales_daily",
    "finance_reconciliation": "mart_finance_reconciliation",
    "cold_chain_trips": "mart_cold_chain_trip",
    "cold_chain_monthly": "mart_cold_chain_monthly",
    "order_cycles": "mart_warehouse_order_cycle",
    "warehouse_cycle_summary": "mart_warehouse_cycle_summary",
    "data_quality_report": "data_quality",
}
STAGING_NAMES = {
    POS: "stg_pos",
    TELEMETRY: "stg_telemetry",
    SCANS: "stg_wms",
    OUTLET_LOG: "stg_outlet_cdc",
    PRODUCT_LOG: "stg_product_cdc",
    ORDER_LOG: "stg_order_cdc",
}
VIEW_PROFILE_SQL = """
SELECT '{view}' AS view_name, key AS column_name, sum(times) AS row_count,
       sum(if(value IS NULL, times, 0)) AS null_count, count(value) AS distinct_count
FROM (SELECT key, value, count(*) AS times FROM (SELECT explode(map({cells})) FROM {view}) GROUP BY key, value
      UNION ALL SELECT explode(array({names})), NULL, 0)
GROUP BY key
"""
# Values are compared as strings, so keep DST-ambiguous timestamps distinct and normalise -0.0 to 0.0.
NORMALIZE_EXPR_BY_TYPE = {"timestamp": "unix_micros(`{}`)", "double": "`{}` + 0D"}


def register_views(spark: SparkSession, output_dir: str) -> list[str]:
    """Register each table in ``output_dir`` as a temporary view and return the table names.

    Tables in ``LAYERED_NAMES`` also get a view under their alias, with ``partition_name`` renamed to ``partition``.
    """
    table_names = list_published_tables(spark, output_dir)
    for name in table_names:
        df = read_mart(spark, output_dir, name)
        df.createOrReplaceTempView(name)
        if name in LAYERED_NAMES:
            df.withColumnRenamed("partition_name", "partition").createOrReplaceTempView(
                LAYERED_NAMES[name]
            )
    return table_names


def register_staging_views(inputs: Inputs) -> None:
    """Register the raw feeds and change logs as temporary views, without deduplication."""
    for table, view_name in STAGING_NAMES.items():
        df = conform_pos(inputs[table]) if table is POS else inputs[table]
        if table.partition_column == "dt":
            df = df.withColumn("partition_date", col("dt"))
        df.createOrReplaceTempView(view_name)


def register_landing_views(spark: SparkSession, landing_dir: str) -> None:
    """Register the six staging views directly over the landing zone, skipping unreadable event files."""
    zone = LandingZone(spark, landing_dir)
    event_audit = audit_files(zone.files())
    extract_audit = audit_extracts(zone)
    inputs = {
        table: zone.read(table, extract_audit if table in CHANGE_LOGS else event_audit)
        for table in STAGING_NAMES
    }
    register_staging_views(inputs)


def profile_staging_views(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute row, null and distinct counts for every column of the staging views using Spark SQL."""
    register_landing_views(spark, landing_dir)

    def profile_view(view: str) -> DataFrame:
        dtypes = spark.table(view).dtypes
        quoted_names = ", ".join(f"'{name}'" for name, _ in dtypes)
        map_entries = ", ".join(
            f"'{name}', string({NORMALIZE_EXPR_BY_TYPE.get(dtype, '`{}`').format(name)})"
            for name, dtype in dtypes
        )
        return spark.sql(
            VIEW_PROFILE_SQL.format(view=view, cells=map_entries, names=quoted_names)
        )

    return union_all(map(profile_view, STAGING_NAMES.values()))
