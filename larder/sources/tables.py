"""The fourteen raw input tables and their schemas.

Explicit schemas avoid opening files for schema inference, and let a single scan read files written
before and after a schema change: columns missing from a file are read as null.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when an input that a job requires for reliable results is missing."""


@dataclass(frozen=True, eq=False)
class Table:
    """A raw input table. ``former_names`` maps legacy CSV headers to current column names."""

    name: str
    schema: str
    partition_column: str | None = None
    key: str | None = None
    former_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def column_types(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def file_name(self) -> str:
        """The name of the table's Parquet file or directory within a data directory."""
        return f"{self.name}.parquet"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the declared columns so that the schema stays consistent across incremental writes."""
        return df.select(
            *[df[name].cast(dtype) for name, dtype in self.column_types.items()]
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.file_name}")


POS = Table(
    "pos_transactions",
    """txn_id string, txn_line_no smallint, basket_id string, outlet_code string, channel string,
    sku_code string, event_ts string, qty int, quantity_units int, uom string, unit_price double,
    discount_amount double, tax_amount double, payment_mode string, till_id smallint, cashier_id string,
    promo_code string, loyalty_id string, source_file string, ingest_date date""",
    partition_column="ingest_date",
)
TELEMETRY = Table(
    "reefer_telemetry",
    """device_id string, telemetry_vendor string, firmware_version string, vehicle_registration string,
    route_code string, warehouse_code string, gateway_id string, reading_ts string, temp_value double,
    temp_unit string, humidity_pct double, door_open_flag tinyint, gps_lat double, gps_lon double,
    battery_pct double, dt date""",
    partition_column="dt",
)
SCANS = Table(
    "wms_scan_events",
    """scan_id string, warehouse_code string, event_type string, order_number string, sku_code string,
    batch_id string, qty_cases smallint, pallet_id string, dock_door tinyint, operator_id string,
    handheld_device string, event_ts string, dt date""",
    partition_column="dt",
)
OUTLET_LOG = Table(
    "outlet_master",
    """outlet_code string, __op string, __op_ts string, __seq bigint, outlet_name string, channel string,
    outlet_format string, city string, route_code string, warehouse_code string, credit_limit double,
    credit_terms_days bigint, gst_number string, status string, extract_date date""",
    partition_column="extract_date",
    key="outlet_code",
)
PRODUCT_LOG = Table(
    "product_master",
    """sku_code string, __op string, __op_ts string, __seq bigint, product_name string, category string,
    brand string, case_pack bigint, mrp double, list_price double, gst_rate_pct double,
    shelf_life_days bigint, is_chilled bigint, status string, extract_date date""",
    partition_column="extract_date",
    key="sku_code",
)
ORDER_LOG = Table(
    "sales_order_header",
    """order_number string, __op string, __op_ts string, __seq bigint, outlet_code string,
    warehouse_code string, route_code string, order_date string, requested_delivery_date string,
    order_status string, line_count smallint, order_value_gross double, discount_amount double,
    tax_amount double, source_system string, extract_date date""",
    partition_column="extract_date",
    key="order_number",
)
MANIFEST = Table(
    "expected_partitions",
    "feed string, partition_name string, file_count bigint, row_count bigint, bytes bigint",
    former_names={"partition": "partition_name"},
)
FINANCE_REPORT = Table(
    "legacy_finance_weekly_report",
    """week_ending date, channel string, gross_sales_inr double, units_sold bigint, basket_count bigint,
    prepared_by string, note string""",
)
CONVERSIONS = Table(
    "uom_conversion",
    "sku_code string, eaches_per_case bigint, base_uom string, case_uom string",
    key="sku_code",
)
CALENDAR = Table(
    "fiscal_calendar",
    """calendar_date date, fiscal_year string, fiscal_quarter string, fiscal_month_no bigint,
    iso_week bigint, day_of_week string, is_weekend bigint""",
    key="calendar_date",
)
WAREHOUSES = Table(
    "warehouse_master",
    """warehouse_code string, warehouse_name string, city string, region_name string, timezone string,
    chilled_capacity_pallets bigint""",
    key="warehouse_code",
)
CARRIERS = Table(
    "carrier_master",
    "carrier_id string, carrier_name string, transport_mode string, sla_hours bigint, rate_per_km double",
    key="carrier_id",
    former_names={"mode": "transport_mode"},
)
ORDER_LINES = Table(
    "sales_order_line",
    "order_line_id bigint, order_number string, sku_code string, cases int",
)
ASSIGNMENTS = Table(
    "route_carrier_assignment",
    "assignment_id bigint, route_code string, carrier_id string, valid_from date, valid_to date, sla_hours bigint",
)

EVENT_FEEDS = (POS, TELEMETRY, SCANS)
CHANGE_LOGS = (OUTLET_LOG, PRODUCT_LOG, ORDER_LOG)
LOOKUPS = (CALENDAR, CONVERSIONS, WAREHOUSES, CARRIERS, FINANCE_REPORT)
REFRESH_INPUTS = (*EVENT_FEEDS, *CHANGE_LOGS, *LOOKUPS, MANIFEST)
ALL_TABLES = (*REFRESH_INPUTS, ORDER_LINES, ASSIGNMENTS)

# Maps each change log to the name of its published current-state table.
CURRENT_TABLES = {
    OUTLET_LOG: "current_outlets",
    PRODUCT_LOG: "current_products",
    ORDER_LOG: "current_orders",
}

Inputs = Mapping[Table, DataFrame]


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Read the given tables from a data directory."""
    return {table: table.read(spark, data_dir) for table in tables}
