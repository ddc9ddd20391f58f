import csv
from datetime import date, timedelta
from pathlib import Path

import pytest

from larder.cli import main
from larder.coldchain import sql as coldchain
from larder.masters import sql as masters
from larder.plans.intake import land_tables
from larder.plans.refresh import full_refresh, landing_zone_refresh, verify_published
from larder.plans.sql import RUN_SUMMARY_SQL
from larder.quality.integrity import MalformedTimeError, require_valid_times
from larder.quality.invariants import check_published_tables
from larder.quality.sql import DATA_QUALITY_REPORT_SQL
from larder.reporting.catalogue import CATALOGUE
from larder.reporting.governed import Question, query_published_tables
from larder.reporting.views import register_staging_views, register_views
from larder.sales import lines
from larder.sales import sql as sales
from larder.sales.queries import clean_pos
from larder.session import session_settings
from larder.sources.landing import LandingZone
from larder.sources.publish import read_published
from larder.sources.tables import (
    ALL_TABLES,
    LOOKUPS,
    MANIFEST,
    ORDER_LOG,
    POS,
    REFRESH_INPUTS,
    SCANS,
    TELEMETRY,
    MissingInputError,
    read_tables,
)
from larder.warehouse import sql as warehouse
from tests.support import (
    assert_results_equal,
    file_states,
    rows_of,
    rows_per_writing_task,
    run_sql,
    make_raw_table,
    write_data_folder,
)

PUBLISHED_TABLE_SQL = {
    "clean_pos": sales.CLEAN_POS_SQL,
    "sales_lines": sales.SALES_LINES_SQL,
    "sales_daily": sales.SALES_DAILY_SQL,
    "finance_reconciliation": sales.FINANCE_RECONCILIATION_SQL,
    "clean_telemetry": coldchain.CLEAN_TELEMETRY_SQL,
    "cold_chain_trips": coldchain.COLD_CHAIN_TRIPS_SQL,
    "cold_chain_monthly": coldchain.COLD_CHAIN_MONTHLY_SQL,
    "order_cycles": warehouse.ORDER_CYCLES_SQL,
    "warehouse_cycle_summary": warehouse.WAREHOUSE_CYCLE_SUMMARY_SQL,
    "current_outlets": masters.CURRENT_OUTLETS_SQL,
    "current_products": masters.CURRENT_PRODUCTS_SQL,
    "current_orders": masters.CURRENT_ORDERS_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
    "run_summary": RUN_SUMMARY_SQL,
} | {lookup.name: f"FROM {lookup.name}" for lookup in LOOKUPS}


def read_csv_rows(directory: Path) -> list[dict]:
    return [
        row
        for part in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines())
    ]


@pytest.fixture(scope="module")
def other_data(spark, tmp_path_factory) -> str:
    tables = {
        POS: make_raw_table(
            spark, POS, {"txn_id": "T"}, {"txn_id": "T"}, {"quantity_units": 0}
        ),
        TELEMETRY: make_raw_table(spark, TELEMETRY, {}),
        SCANS: make_raw_table(
            spark, SCANS, {"event_type": "RECEIVE"}, {"event_type": "DISPATCH"}
        ),
        ORDER_LOG: make_raw_table(spark, ORDER_LOG, {"order_number": "N1"}),
    }
    return write_data_folder(spark, tmp_path_factory.mktemp("other"), tables)


@pytest.fixture(scope="module")
def output_dir(spark, other_data, tiny_data, tmp_path_factory) -> str:
    """Return a directory where a full refresh of the sample data has overwritten a run on different data."""
    output_dir = str(tmp_path_factory.mktemp("published"))
    for data_dir in (other_data, tiny_data):
        full_refresh(spark, data_dir, output_dir)
    return output_dir


@pytest.mark.parametrize("name", PUBLISHED_TABLE_SQL)
def test_full_refresh_overwrites_every_table(spark, tiny_data, output_dir, name):
    expected = run_sql(PUBLISHED_TABLE_SQL[name], tiny_data)
    published_df = read_published(spark, output_dir, name)
    assert sorted(published_df.columns) == sorted(expected.column_names)
    assert_results_equal(published_df.select(*expected.column_names), expected)


def test_write_task_count_scales_with_row_count(spark, tmp_path):
    days = [
        date(2026, 1, 1) + timedelta(days=n)
        for n in range(4 * spark.sparkContext.defaultParallelism)
    ]
    tables = {
        POS: make_raw_table(spark, POS, *[{"ingest_date": day} for day in days] * 100),
        **{table: make_raw_table(spark, table, {}) for table in (TELEMETRY, SCANS)},
    }
    data_dir = write_data_folder(spark, tmp_path / "data", tables)
    zone = LandingZone(spark, tmp_path / "zone")
    small_task_conf = {
        "spark.larder.rowsPerTask": "100",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    with session_settings(spark, small_task_conf):
        conf_before = spark.conf.getAll
        land_tables(
            zone, read_tables(spark, data_dir, *set(REFRESH_INPUTS) - {MANIFEST})
        )
        landing_zone_refresh(spark, zone.root, str(tmp_path / "refreshed"))
        clean_pos(spark, data_dir, str(tmp_path / "alone"))
        assert spark.conf.getAll == conf_before
    for output in (tmp_path / "refreshed", tmp_path / "alone"):
        assert max(rows_per_writing_task(output / "clean_pos")) <= 200
        assert_results_equal(
            read_published(spark, str(output), "clean_pos"),
            lines.clean_pos(tables[POS]),
        )


def test_run_summary_and_quality_report_are_exported_as_csv(tiny_data, output_dir):
    (summary,) = run_sql(RUN_SUMMARY_SQL, tiny_data).to_pylist()
    assert read_csv_rows(Path(output_dir, "run_summary.csv")) == [
        {name: str(count) for name, count in summary.items()}
    ]
    statuses = [
        finding["status"]
        for finding in read_csv_rows(Path(output_dir, "data_quality_report.csv"))
    ]
    assert statuses == sorted(
        run_sql(DATA_QUALITY_REPORT_SQL, tiny_data)["status"].to_pylist()
    )


def test_every_metric_is_queryable_without_modifying_published_tables(
    spark, output_dir
):
    files_before = file_states(output_dir)
    assert {
        metric.name
        for metric in read_published(spark, output_dir, "kpi_catalogue").collect()
    } == set(CATALOGUE)
    for metric in CATALOGUE.values():
        assert not query_published_tables(
            spark, output_dir, Question(metric.name, by=metric.dimensions)
        ).isEmpty()
    assert file_states(output_dir) == files_before


def test_registered_views_support_ad_hoc_sql(spark, tiny_data, output_dir, capsys):
    assert set(PUBLISHED_TABLE_SQL) <= set(register_views(spark, output_dir))
    register_staging_views(read_tables(spark, tiny_data, *ALL_TABLES))
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {view})"
        for view in (
            "stg_pos",
            "clean_pos",
            "mart_sales_lines",
            "mart_cold_chain_trip",
            "mart_warehouse_order_cycle",
        )
    )
    assert rows_of(spark.sql(f"SELECT {count_subqueries}").toDF(*"abcde")) == rows_of(
        spark.table("run_summary")
    )

    statement = "SELECT count(*) AS checks FROM data_quality WHERE partition = :scope"
    assert main(["sql", output_dir, statement, "--param", "scope", "ALL"]) == 0
    assert "|4     |" in capsys.readouterr().out


def test_verification_passes_consistent_tables_and_flags_inconsistent_ones(
    spark, output_dir
):
    assert set(rows_of(verify_published(spark, output_dir), "status")) == {("PASS",)}

    def read_with_duplicate_row(name: str):
        df = read_published(spark, output_dir, name)
        return df.union(df.limit(1)) if name == "cold_chain_monthly" else df

    failures_df = check_published_tables(read_with_duplicate_row).where(
        "status = 'FAIL'"
    )
    assert rows_of(failures_df, "check_name") == [("total_trips",), ("unique_key",)]


def test_invalid_input_aborts_refresh_before_overwriting_output(
    spark, output_dir, tmp_path
):
    files_before = file_states(output_dir)
    # The malformed timestamp is synthetic test data, on a scan event that no mart reads.
    scans_df = make_raw_table(spark, SCANS, {"event_type": "PICK", "event_ts": "soon"})
    data_dir = write_data_folder(spark, tmp_path, {SCANS: scans_df})
    with pytest.raises(MalformedTimeError):
        full_refresh(spark, data_dir, output_dir)
    for table in (MANIFEST, TELEMETRY):
        (tmp_path / table.file_name).rename(tmp_path / f"mislaid {table.name}")
    with pytest.raises(MissingInputError, match=f"{TELEMETRY.name}, {MANIFEST.name}"):
        full_refresh(spark, data_dir, output_dir)
    assert file_states(output_dir) == files_before


def test_truncated_timestamps_are_malformed(spark):
    # These timestamps are deliberately truncated for this test.
    rows = [
        {"event_ts": ts}
        for ts in ("2026", "2026-03", "2026-03-1", "2026-03-10T06:00:00", None)
    ]
    inputs = {table: make_raw_table(spark, table) for table in ALL_TABLES} | {
        POS: make_raw_table(spark, POS, {}, *rows)
    }
    with pytest.raises(MalformedTimeError, match="4 in pos_transactions.event_ts"):
        require_valid_times(inputs)


def test_duplicate_key_is_detected_in_every_keyed_table(spark, output_dir):
    def read_with_duplicate_row(name: str):
        df = read_published(spark, output_dir, name)
        return df.union(df.limit(1))

    failures_df = check_published_tables(read_with_duplicate_row).where(
        "check_name = 'unique_key' AND status = 'FAIL'"
    )
    assert {
        name for (name,) in rows_of(failures_df, "table_name")
    } == PUBLISHED_TABLE_SQL.keys() - {"clean_telemetry", "run_summary"}


def test_cli_land_refresh_and_query_end_to_end(spark, other_data, tmp_path, capsys):
    zone = str(tmp_path / "zone")
    output = str(tmp_path / "out")
    assert main(["refresh-landing", zone, output]) == 1
    assert "has no expected_partitions" in capsys.readouterr().err

    assert main(["ask", "gross_sales", output]) == 1
    assert "sales_daily has not been published" in capsys.readouterr().err

    assert main(["land", other_data, zone]) == 0
    # The empty files in this test simulate unreadable Parquet files.
    Path(zone, "raw", POS.name, "ingest_date=2026-01-05", "extra.parquet").touch()
    files_before = file_states(zone)
    assert main(["refresh-landing", zone, output]) == 0
    assert file_states(zone) == files_before
    assert rows_of(read_published(spark, output, "run_summary")) == [(3, 2, 1, 1, 1)]
    failures_df = read_published(spark, output, "data_quality_report").where(
        "status = 'FAIL'"
    )
    assert rows_of(failures_df, "check_name") == [
        ("manifest_reconciliation",),
        ("parquet_readable",),
    ]

    Path(
        zone,
        "raw",
        "erp_cdc",
        ORDER_LOG.name,
        "extract_date=2026-01-05",
        "extra.parquet",
    ).touch()
    assert main(["refresh-landing", zone, output]) == 1
    assert f"extra.parquet of {ORDER_LOG.name}" in capsys.readouterr().err

    query_args = [
        "gross_sales",
        "--by",
        "month",
        "--where",
        "channel",
        "GT",
        "MT",
        "--start",
        "2026-01-01",
    ]
    assert (
        main(["ask", query_args[0], output, *query_args[1:], "--csv", str(tmp_path)])
        == 0
    )
    assert read_csv_rows(tmp_path / "result.csv") == [
        {"month": "2026-01-01", "gross_sales": "10.0"}
    ]
    assert main(["query", "units_sold", other_data, "--end", "2026-01-05"]) == 0
    assert "|2026-01-05   |GT     |1.0" in capsys.readouterr().out
