"""The KPI catalogue. Definitions are executed directly, keeping documentation and computed metrics in sync."""

from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True, kw_only=True)
class Metric:
    """An approved metric definition.

    ``formula`` is a Spark SQL aggregate over the rows of ``mart`` that satisfy ``row_filter``. It can be
    grouped and filtered only by ``dimensions``. Date range filters apply to ``date_column``.
    """

    name: str
    definition: str
    owner: str
    sources: tuple[str, ...]
    mart: str
    formula: str
    row_filter: str = "true"
    date_column: str
    dimensions: tuple[str, ...]
    exclusions: str
    limitations: str


_DAILY_SALES = {
    "sources": ("pos_transactions", "fiscal_calendar", "uom_conversion"),
    "mart": "sales_daily",
    "date_column": "business_date",
    "dimensions": (
        "business_date",
        "month",
        "iso_week",
        "fiscal_month_no",
        "fiscal_quarter",
        "fiscal_year",
        "channel",
    ),
}

_METRICS = (
    Metric(
        name="gross_sales",
        definition="What the tills rang up in rupees, before discount and tax, on the local day of sale.",
        owner="Finance",
        formula="sum(gross_sales)",
        exclusions="Earlier deliveries of a line, returns, and lines without a time or a price.",
        limitations="A day keeps changing while late rows and corrections arrive.",
        **_DAILY_SALES,
    ),
    Metric(
        name="net_sales",
        definition="Gross sales less line discounts, before tax.",
        owner="Finance",
        formula="sum(net_sales)",
        exclusions="As for gross sales.",
        limitations="An unknown discount counts as none, and returns are not deducted.",
        **_DAILY_SALES,
    ),
    Metric(
        name="units_sold",
        definition="Single items sold, a case counting as the items that it holds.",
        owner="Sales Operations",
        formula="sum(units_sold_eaches)",
        exclusions="Cases of unknown size, and units other than EA and CS.",
        limitations="Tills sent no unit before October 2025, so a case then counts as one item.",
        **_DAILY_SALES,
    ),
    Metric(
        name="finance_variance",
        definition="Rupees by which trusted gross sales exceed the figure that Finance published.",
        owner="Finance",
        sources=("pos_transactions", "legacy_finance_weekly_report"),
        mart="finance_reconciliation",
        formula="sum(variance_inr)",
        date_column="week_ending",
        dimensions=("week_ending", "month", "channel"),
        exclusions="Sales in no report week, and weeks that lack either figure.",
        limitations="Report weeks can overlap, and a total then holds the shared days twice.",
    ),
    Metric(
        name="excursion_rate",
        definition="Percentage of trips on which the load was measured warmer than 8 degrees Celsius.",
        owner="Supply Chain Operations",
        sources=("reefer_telemetry", "warehouse_master"),
        mart="cold_chain_monthly",
        formula="try_divide(100D * sum(breached_trips), sum(observed_trips))",
        date_column="month",
        dimensions=("month", "warehouse_code", "warehouse_name"),
        exclusions="Sensor dropouts and unreadable files.",
        limitations="A trip is a vehicle, route and day, one spike is enough to breach it, and its carrier is unknown.",
    ),
    Metric(
        name="cycle_time",
        definition="Median minutes from an order's first receipt to its last dispatch at one warehouse.",
        owner="Warehouse Operations",
        sources=("wms_scan_events",),
        mart="cycle_time_histogram",
        formula="percentile(cycle_minutes, 0.5, orders)",
        date_column="dispatch_date",
        dimensions=("dispatch_date", "month", "warehouse_code"),
        exclusions="Orders that lack either scan at the warehouse, or have them in the wrong order.",
        limitations="Handhelds lose scans, so some finished orders have no cycle time.",
    ),
    Metric(
        name="partition_completeness",
        definition="Percentage of the partitions in the manifest that arrived as listed.",
        owner="Data Engineering",
        sources=(
            "expected_partitions",
            "pos_transactions",
            "reefer_telemetry",
            "wms_scan_events",
        ),
        mart="partition_findings",
        formula="try_divide(100D * count_if(status = 'PASS'), count(*))",
        row_filter="check_name = 'manifest_reconciliation'",
        date_column="partition_date",
        dimensions=("partition_date", "month", "feed"),
        exclusions="Partitions that the manifest does not list.",
        limitations="Rows that never reached ingestion are missing from the manifest too.",
    ),
)

CATALOGUE = {metric.name: metric for metric in _METRICS}


def catalogue_table(spark: SparkSession) -> DataFrame:
    """Return the catalogue as a DataFrame for publishing alongside the marts it describes."""
    return spark.createDataFrame(
        pa.Table.from_pylist([asdict(metric) for metric in CATALOGUE.values()])
    )
