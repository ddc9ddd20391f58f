"""Checks on published tables: key uniqueness and reconciliation of control totals between layers.

These catch two silent failures: join fan-out from a duplicate key in a lookup table, and a partial
refresh that leaves a mix of tables from different runs.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from larder.functions.measures import sum_or_zero
from larder.operators.combine import merge_by_key, union_all
from larder.quality.findings import FAIL, PASS
from larder.sales.lines import is_valid_sale

TABLE_KEYS = {
    "clean_pos": ("txn_id", "txn_line_no"),
    "sales_lines": ("txn_id", "txn_line_no"),
    "sales_daily": ("business_date", "channel"),
    "finance_reconciliation": ("week_ending", "channel"),
    "cold_chain_trips": ("trip_id", "warehouse_code", "month"),
    "cold_chain_monthly": ("month", "warehouse_code"),
    "order_cycles": ("order_number", "warehouse_code"),
    "warehouse_cycle_summary": ("warehouse_code",),
    "current_outlets": ("outlet_code",),
    "current_products": ("sku_code",),
    "current_orders": ("order_number",),
    "data_quality_report": ("check_name", "feed", "partition_name", "file"),
    "fiscal_calendar": ("calendar_date",),
    "uom_conversion": ("sku_code",),
    "warehouse_master": ("warehouse_code",),
    "carrier_master": ("carrier_id",),
    "legacy_finance_weekly_report": ("week_ending", "channel"),
}
# SQL expressions for key parts that are not columns. File-level findings prefix their details with the file name.
DERIVED_KEY_PARTS = {
    "file": "if(check_name = 'parquet_readable', substring_index(details, ': ', 1), NULL)"
}

# Relative tolerance for floating-point sums, which vary with summation order.
TOLERANCE = 1e-9


def _control_totals() -> dict[str, tuple[tuple[str, Column], tuple[str, Column]]]:
    """Map each control total to its source and target ``(table, aggregate)`` pairs."""
    return {
        "valid_lines": (
            ("clean_pos", count_if(is_valid_sale())),
            ("sales_lines", count("*")),
        ),
        "gross_sales": (
            ("sales_lines", sum_or_zero("gross_sales")),
            ("sales_daily", sum_or_zero("gross_sales")),
        ),
        "eaches": (
            ("sales_lines", sum_or_zero("eaches")),
            ("sales_daily", sum_or_zero("units_sold_eaches")),
        ),
        "readings": (
            ("clean_telemetry", count("temp_value")),
            ("cold_chain_trips", sum_or_zero("valid_readings")),
        ),
        "trips": (
            ("cold_chain_trips", count("*")),
            ("cold_chain_monthly", sum_or_zero("observed_trips")),
        ),
        "cycles": (
            ("order_cycles", count("*")),
            ("warehouse_cycle_summary", sum_or_zero("complete_orders")),
        ),
    }


def _build_finding(
    totals_df: DataFrame, check_name: str, table: str, details: str
) -> DataFrame:
    expected = col("expected")
    actual = col("actual")
    abs_tolerance = (
        TOLERANCE * F.abs(expected)
        if dict(totals_df.dtypes)["expected"] == "double"
        else 0
    )
    return totals_df.select(
        lit(check_name).alias("check_name"),
        lit(table).alias("table_name"),
        when(F.abs(actual - expected) <= abs_tolerance, PASS)
        .otherwise(FAIL)
        .alias("status"),
        expected.cast("double"),
        actual.cast("double"),
        lit(details).alias("details"),
    )


def _check_unique_key(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    key_counts_df = df.groupBy(
        *[expr(DERIVED_KEY_PARTS.get(part, part)) for part in key]
    ).count()
    totals_df = key_counts_df.agg(
        count("*").alias("expected"), sum_or_zero("count").alias("actual")
    )
    return _build_finding(
        totals_df, "unique_key", table, f"One row per {', '.join(key)}"
    )


def check_published_tables(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Validate the tables published by a refresh, returning one finding per unique key and per control total."""
    read = cache(read_table)
    findings = [
        _check_unique_key(read(table), table, key) for table, key in TABLE_KEYS.items()
    ]
    for name, ((source, expected), (target, actual)) in _control_totals().items():
        totals_df = merge_by_key(
            [
                read(source).agg(expected.alias("expected")),
                read(target).agg(actual.alias("actual")),
            ]
        )
        findings.append(
            _build_finding(totals_df, f"total_{name}", target, f"Agrees with {source}")
        )
    return union_all(findings)
