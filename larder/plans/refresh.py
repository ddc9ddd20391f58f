"""Full refresh: rebuild every clean table, every mart and both reports from the raw inputs.

Each table is a pure function of the raw inputs and is fully overwritten, so the refresh is idempotent
and safe to rerun after an interruption. All blocking validation runs before the first table is
written, and the run summary CSV is written last.
"""

import logging
import time
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.coldchain.readings import clean_telemetry
from larder.coldchain.trips import cold_chain_trips, excursion_monthly
from larder.operators.changelog import current_state
from larder.plans.incremental import record_files_read
from larder.plans.intake import audit_extracts, audit_landing_zone
from larder.quality import findings
from larder.quality.integrity import require_valid_times
from larder.quality.invariants import check_published_tables
from larder.quality.manifest import check_row_counts
from larder.reporting.catalogue import catalogue_table
from larder.reporting.summaries import run_summary
from larder.sales.finance import reconcile_finance
from larder.sales.lines import clean_pos, sales_lines
from larder.sales.marts import sales_daily
from larder.session import new_shared_path, run_concurrently, tasks_sized_for
from larder.sources import tables
from larder.sources.csv_files import export_csv
from larder.sources.filesystem import Folder
from larder.sources.landing import LandingZone
from larder.sources.publish import publish_table, read_published
from larder.warehouse.cycles import cycle_summary, order_cycles

log = logging.getLogger(__name__)


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all tables from a directory with one Parquet table per input, and return the run summary."""
    folder = Folder(spark, data_dir)
    if missing := [
        table.name
        for table in tables.REFRESH_INPUTS
        if not folder.exists(table.file_name)
    ]:
        raise tables.MissingInputError(f"{data_dir} lacks {', '.join(missing)}")
    inputs = tables.read_tables(spark, data_dir, *tables.REFRESH_INPUTS)
    return rebuild_tables(
        spark, inputs, output_dir or new_shared_path(spark, "published")
    )


def landing_zone_refresh(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Rebuild all tables from a landing zone, and return the run summary.

    Unreadable event files are reported and skipped; the other files in their partitions are still loaded.
    An unreadable change log extract fails the run, because skipping it could restore deleted records.
    """
    zone = LandingZone(spark, landing_dir)
    audit, extracts = run_concurrently(
        spark,
        partial(audit_landing_zone, spark, landing_dir, output_dir),
        partial(audit_extracts, zone),
    )

    def read_input(table: tables.Table) -> tuple[tables.Table, DataFrame]:
        return table, zone.read(
            table, extracts if table in tables.CHANGE_LOGS else audit.inventory
        )

    inputs = dict(
        run_concurrently(
            spark, *[partial(read_input, table) for table in tables.REFRESH_INPUTS]
        )
    )
    return rebuild_tables(spark, inputs, output_dir, audit.findings)


def verify_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """Check the keys and control totals of the tables that a refresh has published."""
    return check_published_tables(partial(read_published, spark, output_dir))


def verified_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`full_refresh` and return the findings of :func:`verify_published` on its tables."""
    output_dir = output_dir or new_shared_path(spark, "published")
    full_refresh(spark, data_dir, output_dir)
    return verify_published(spark, output_dir)


def rebuild_tables(
    spark: SparkSession,
    inputs: tables.Inputs,
    output_dir: str,
    ingestion_findings: DataFrame | None = None,
) -> DataFrame:
    """Publish all tables and reports. Each step reads the published output of its upstream step.

    Without ``ingestion_findings`` from a file audit, the manifest is reconciled against the feeds' row counts.
    """
    input_counts = require_valid_times(inputs)
    row_counts = input_counts.where(
        input_counts["feed"].isin([feed.name for feed in tables.EVENT_FEEDS])
    )
    if ingestion_findings is None:
        ingestion_findings = check_row_counts(inputs[tables.MANIFEST], row_counts)
    calendar = inputs[tables.CALENDAR]
    warehouses = inputs[tables.WAREHOUSES]
    published = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        published[name] = publish_table(df, name, output_dir)
        log.info("Published %s", name)
        return published[name]

    def build_sales() -> None:
        start_time = time.time()
        clean = publish("clean_pos", clean_pos(inputs[tables.POS]))
        record_files_read(inputs[tables.POS], start_time, output_dir)
        lines = publish(
            "sales_lines", sales_lines(clean, calendar, inputs[tables.CONVERSIONS])
        )
        daily = publish("sales_daily", sales_daily(lines, calendar))
        publish(
            "finance_reconciliation",
            reconcile_finance(daily, inputs[tables.FINANCE_REPORT]),
        )

    def build_cold_chain() -> None:
        readings = publish("clean_telemetry", clean_telemetry(inputs[tables.TELEMETRY]))
        trips = publish("cold_chain_trips", cold_chain_trips(readings))
        publish("cold_chain_monthly", excursion_monthly(trips, warehouses))

    def build_warehouse() -> None:
        cycles = publish("order_cycles", order_cycles(inputs[tables.SCANS]))
        publish("warehouse_cycle_summary", cycle_summary(cycles, warehouses))

    def build_masters() -> None:
        for change_log, name in tables.CURRENT_TABLES.items():
            publish(name, current_state(inputs[change_log], [change_log.key]))

    def copy_lookups() -> None:
        for lookup in tables.LOOKUPS:
            publish(lookup.name, inputs[lookup])
        publish("kpi_catalogue", catalogue_table(spark))

    max_feed_rows = max(
        (
            count
            for _, count in input_counts.groupBy("feed").sum("actual_rows").collect()
        ),
        default=0,
    )
    with tasks_sized_for(spark, max_feed_rows):
        run_concurrently(
            spark,
            build_sales,
            build_cold_chain,
            build_warehouse,
            build_masters,
            copy_lookups,
        )
        return _publish_reports(
            inputs, published, ingestion_findings, row_counts, output_dir
        )


def _publish_reports(
    inputs: tables.Inputs,
    published: Mapping[str, DataFrame],
    ingestion_findings: DataFrame,
    row_counts: DataFrame,
    output_dir: str,
) -> DataFrame:
    raw_pos_rows = findings.count_raw_pos_rows(row_counts)
    report = findings.quality_report(
        ingestion_findings,
        findings.check_duplicate_count(
            raw_pos_rows, findings.count_keys(published["clean_pos"])
        ),
        findings.check_unresolved_uom(published["sales_lines"]),
        findings.check_null_temperature(published["clean_telemetry"]),
        findings.check_incomplete_orders(inputs[tables.SCANS]),
    )
    counts = run_summary(
        raw_pos_rows,
        clean_pos_rows=published["clean_pos"],
        valid_sales_lines=published["sales_lines"],
        observed_cold_chain_trips=published["cold_chain_trips"],
        complete_wms_orders=published["order_cycles"],
    )
    summary, _ = run_concurrently(
        report.sparkSession,
        partial(publish_table, counts, "run_summary", output_dir),
        partial(findings.publish_quality_report, report, output_dir),
    )
    export_csv(summary, output_dir, "run_summary")
    return summary
