"""Compare every job that can be expressed in SQL with its reference SQL statement.

Each job runs on the sample tables and on a dirty copy with many nulls, duplicates and one hot key.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from larder.cli import QUERIES
from larder.coldchain import sql as coldchain
from larder.masters import sql as masters
from larder.models import sql as models
from larder.quality import sql as quality
from larder.reporting import sql as reporting
from larder.sales import sql as sales
from larder.sources.tables import (
    ALL_TABLES,
    ORDER_LOG,
    OUTLET_LOG,
    POS,
    PRODUCT_LOG,
    SCANS,
    TELEMETRY,
)
from larder.warehouse import sql as warehouse
from tests.support import assert_results_equal, get_physical_plan, run_sql

# SQL constants are named <QUERY_NAME>_SQL, except for those mapped explicitly here.
SQL_STATEMENTS = {
    "extend_fiscal_calendar": sales.MISSING_CALENDAR_DATES_SQL,
    "check_partition_rows": quality.PARTITION_FINDINGS_SQL,
    "check_duplicate_keys": quality.DUPLICATE_KEYS_FINDING_SQL,
    "check_unresolved_uom": quality.UNRESOLVED_UOM_FINDING_SQL,
    "check_null_temperature": quality.NULL_TEMPERATURE_FINDING_SQL,
    "check_incomplete_orders": quality.INCOMPLETE_ORDERS_FINDING_SQL,
} | {
    name: getattr(module, f"{name.upper()}_SQL")
    for module in (sales, coldchain, warehouse, masters, quality, reporting, models)
    for name in QUERIES
    if hasattr(module, f"{name.upper()}_SQL")
}
ORDERED_QUERIES = {
    "gross_sales_by_quarter",
    "units_sold",
    "finance_variance",
    "cold_chain_excursion",
    "sales_trend",
    "warehouse_cycle_summary",
}

# Per table: (deduplication key columns, non-nullable columns, columns to skew).
DIRTY_DATA_SPECS = {
    POS: (
        "txn_id txn_line_no ingest_date source_file",
        "source_file",
        "txn_id basket_id outlet_code sku_code",
    ),
    TELEMETRY: (
        "device_id reading_ts route_code gateway_id temp_value",
        "device_id reading_ts",
        "device_id vehicle_registration route_code",
    ),
    SCANS: ("scan_id", "scan_id event_ts", "order_number pallet_id batch_id"),
    **{
        log: ("__seq", f"{log.key} __op_ts __seq", log.key)
        for log in (OUTLET_LOG, PRODUCT_LOG, ORDER_LOG)
    },
}


@pytest.fixture(scope="module")
def rough_data(small_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    for table in ALL_TABLES:
        arrow_table = pq.read_table(Path(small_data, table.file_name))
        if table in DIRTY_DATA_SPECS:
            key_columns, required_columns, skewed_columns = map(
                str.split, DIRTY_DATA_SPECS[table]
            )
            nullable_columns = [
                name
                for name in arrow_table.column_names
                if name not in (*required_columns, table.partition_column)
            ]
            hot_keys = {
                name: min(arrow_table[name].drop_null().to_pylist())
                for name in skewed_columns
            }
            rows_by_key = {}
            for row in arrow_table.to_pylist():
                row |= {
                    name: value
                    for name, value in hot_keys.items()
                    if rng.random() < 1 / 3
                }
                row |= {name: None for name in nullable_columns if rng.random() < 0.05}
                rows_by_key[tuple(row[name] for name in key_columns)] = row
            rows = list(rows_by_key.values())
            rows += (
                []
                if table is SCANS
                else rng.choices(rows, k=len(rows) // 5) + rows[:1] * 500
            )
            arrow_table = pa.Table.from_pylist(
                rng.sample(rows, len(rows)), arrow_table.schema
            )
        pq.write_table(arrow_table, data_dir / table.file_name)
    return str(data_dir)


@pytest.mark.parametrize("data", ["tiny_data", "rough_data"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    result = QUERIES[name](spark, data_dir)
    assert_results_equal(
        result, run_sql(SQL_STATEMENTS[name], data_dir), ordered=name in ORDERED_QUERIES
    )
    plan = get_physical_plan(result)
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
