import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from larder.cli import update_current, update_sales
from larder.coldchain.readings import clean_telemetry
from larder.coldchain.trips import cold_chain_trips, excursion_rates
from larder.plans import backfill, incremental, sql
from larder.plans.refresh import full_refresh
from larder.reporting.governed import Question, query_published_tables
from larder.reporting.views import register_views
from larder.sales.lines import trusted_lines, with_eaches
from larder.sales.marts import daily_totals
from larder.sources.journal import Journal, read_maintained
from larder.sources.landing import LandingZone
from larder.sources.tables import CONVERSIONS, ORDER_LOG, POS, TELEMETRY
from tests.support import (
    CRASH_POINTS,
    assert_results_equal,
    changed_folders,
    file_states,
    rows_of,
    run_sql,
    stopping_at,
    make_raw_table,
    write_data_folder,
)


def january(day: int) -> date:
    return date(2026, 1, day)


def make_sale(
    txn_id: str | None, sale_day: int | None, ingest_day: int, **columns
) -> dict:
    event_ts = sale_day and f"{january(sale_day)}T06:00:00Z"
    return {
        "txn_id": txn_id,
        "event_ts": event_ts,
        "ingest_date": january(ingest_day),
        **columns,
    }


INITIAL_SALES = (
    *(
        make_sale("kept", 1, 1),
        make_sale("moved", 2, 2),
        make_sale("voided", 3, 3),
        make_sale(None, 4, 4),
        make_sale("undated", None, 4),
    ),
    make_sale("latest", 5, 5),
)
CORRECTIONS = (
    *(
        make_sale("moved", 8, 9, channel=None),
        make_sale("voided", 3, 9, quantity_units=0),
    ),
    *(make_sale(None, None, 9), make_sale("undated", 9, 9), make_sale("undated", 9, 9)),
)


@pytest.fixture
def conversions(spark):
    return make_raw_table(spark, CONVERSIONS)


def assert_mart_is_current(spark, output_dir, raw_df, conversions):
    expected_df = daily_totals(with_eaches(trusted_lines(raw_df), conversions))
    assert_results_equal(
        read_maintained(spark, str(output_dir), "sales_daily"), expected_df
    )


def test_sales_refresh_reads_only_new_files_and_rewrites_only_affected_partitions(
    spark, conversions, tmp_path
):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    output_dir = str(tmp_path / "out")
    zone.land(POS, make_raw_table(spark, POS, *INITIAL_SALES))
    assert incremental.refresh_sales(zone.read(POS), conversions, output_dir) == [
        january(day) for day in range(1, 6)
    ]
    mart_snapshot = file_states(f"{output_dir}/sales_daily")

    # Deliberately corrupt the already loaded files so that any attempt to reread them fails.
    for file in Path(zone.folder(POS)).glob("ingest_date=*/*.parquet"):
        mtime_ns = file.stat().st_mtime_ns
        file.write_bytes(b"no longer readable")
        os.utime(file, ns=(mtime_ns, mtime_ns))
    late_sale = make_sale("straggler", 2, 2)
    zone.land(POS, make_raw_table(spark, POS, *CORRECTIONS, late_sale))
    assert incremental.refresh_sales(zone.read(POS), conversions, output_dir) == [
        january(2),
        january(9),
    ]
    assert_mart_is_current(
        spark,
        output_dir,
        make_raw_table(spark, POS, *INITIAL_SALES, *CORRECTIONS, late_sale),
        conversions,
    )
    rewritten_partitions = changed_folders(mart_snapshot, f"{output_dir}/sales_daily")
    assert (
        "business_date=2026-01-02" in rewritten_partitions
        and "business_date=2026-01-01" not in rewritten_partitions
    )

    output_snapshot = file_states(output_dir)
    assert incremental.refresh_sales(zone.read(POS), conversions, output_dir) == []
    assert file_states(output_dir) == output_snapshot


@pytest.mark.parametrize("moment", CRASH_POINTS)
def test_sales_refresh_recovers_after_crash(spark, conversions, tmp_path, moment):
    incremental.refresh_sales(
        make_raw_table(spark, POS, *INITIAL_SALES, make_sale("bystander", 3, 3)),
        conversions,
        str(tmp_path),
    )
    raw_df = make_raw_table(
        spark, POS, *INITIAL_SALES, make_sale("bystander", 3, 3), *CORRECTIONS
    )
    with stopping_at(moment):
        incremental.refresh_sales(raw_df, conversions, str(tmp_path))
    incremental.refresh_sales(raw_df, conversions, str(tmp_path))
    assert_mart_is_current(spark, tmp_path, raw_df, conversions)
    assert read_maintained(spark, str(tmp_path), "clean_pos").count() == 7


def test_incremental_refresh_result_includes_late_arriving_sales(spark, tmp_path):
    data_dir = write_data_folder(
        spark, tmp_path / "a b%", {POS: make_raw_table(spark, POS, {})}
    )
    output_dir = str(tmp_path / "out")
    cutoffs = [january(8)]
    incremental.incremental_sales_refresh(spark, data_dir, output_dir, cutoffs)
    for expected_total, new_sales in (
        (20.0, [make_sale("new", 5, 9)]),
        (40.0, [make_sale("old", 5, 5), make_sale("newer", 5, 9)]),
    ):
        make_raw_table(spark, POS, *new_sales).coalesce(1).write.mode("append").parquet(
            f"{data_dir}/{POS.file_name}"
        )
        history_df = incremental.incremental_sales_refresh(
            spark, data_dir, output_dir, cutoffs
        )
        assert rows_of(history_df, "run_no", "gross_sales") == [
            (1, 10.0),
            (2, expected_total),
        ]
    assert rows_of(
        query_published_tables(
            spark, output_dir, Question("gross_sales", by=("fiscal_quarter",))
        )
    ) == [("Q4", 40.0)]


def test_incremental_refresh_bootstraps_from_full_refresh(spark, conversions, tmp_path):
    data_dir = write_data_folder(
        spark, tmp_path / "data", {POS: make_raw_table(spark, POS, *INITIAL_SALES)}
    )
    published_dir = str(tmp_path / "published")
    output_dir = str(tmp_path / "out")
    full_refresh(spark, data_dir, published_dir)
    new_sales_df = make_raw_table(
        spark, POS, *CORRECTIONS, make_sale("straggler", 1, 1)
    )
    new_sales_df.coalesce(1).write.mode("append").parquet(f"{data_dir}/{POS.file_name}")

    incremental.bootstrap_from_refresh(published_dir, conversions, output_dir)
    assert incremental.refresh_sales(
        POS.read(spark, data_dir), conversions, output_dir
    ) == [january(1), january(9)]
    assert_mart_is_current(spark, output_dir, POS.read(spark, data_dir), conversions)


def test_hidden_files_are_loaded_exactly_once_when_complete(
    spark, conversions, tmp_path, caplog
):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    output_dir = str(tmp_path / "out")
    original_sale = make_sale("moved", 2, 2)
    resent_sale = make_sale("moved", 3, 4)
    late_sale = make_sale("late", 2, 4)
    zone.land(CONVERSIONS, conversions)
    zone.land(POS, make_raw_table(spark, POS, original_sale))
    partition_dir = Path(zone.folder(POS), f"ingest_date={january(4)}")
    (partition_dir / "_temporary").mkdir(parents=True)

    def write_pos_file(name: str, row: dict) -> None:
        pq.write_table(
            make_raw_table(spark, POS, row).drop("ingest_date").toArrow(),
            partition_dir / name,
        )

    write_pos_file("_resent.parquet", resent_sale)
    write_pos_file("_temporary/part-0.parquet", make_sale("uncommitted", 2, 4))
    # Simulate a partially written file.
    (partition_dir / ".slow.parquet").write_bytes(b"PAR1")
    update_sales(spark, zone.root, output_dir)
    assert_mart_is_current(
        spark,
        output_dir,
        make_raw_table(spark, POS, original_sale, resent_sale),
        conversions,
    )
    assert ".slow.parquet" in caplog.text

    write_pos_file(".slow.parquet", late_sale)
    for _ in range(2):
        update_sales(spark, zone.root, output_dir)
    assert_mart_is_current(
        spark,
        output_dir,
        make_raw_table(spark, POS, original_sale, resent_sale, late_sale),
        conversions,
    )
    assert Journal(spark, output_dir).last_run == 2


def test_merge_loads_hidden_extract_file(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    output_dir = str(tmp_path / "out")
    partition_dir = Path(zone.folder(ORDER_LOG), f"extract_date={january(4)}")
    partition_dir.mkdir(parents=True)
    extract_df = make_raw_table(spark, ORDER_LOG, {"order_number": "N1"}).drop(
        "extract_date"
    )
    pq.write_table(extract_df.toArrow(), partition_dir / "_extract.parquet")
    update_current(spark, ORDER_LOG.name, zone.root, output_dir)
    assert rows_of(
        read_maintained(spark, output_dir, "current_orders"), "order_number"
    ) == [("N1",)]


def test_journal_tracks_last_committed_run(spark, tmp_path):
    for run_no in range(10):
        journal = Journal(spark, str(tmp_path))
        assert journal.last_run == run_no
        journal.commit()


def test_sales_refresh_rejects_table_owned_by_another_job(spark, conversions, tmp_path):
    (tmp_path / "clean_pos").mkdir()
    with pytest.raises(FileExistsError, match="another job"):
        incremental.refresh_sales(
            make_raw_table(spark, POS, {}), conversions, str(tmp_path)
        )


def test_merge_retains_tombstones_across_runs(spark, tmp_path):
    def make_cdc_record(
        order_number: str, op: str | None, op_day: int, extract_day: int
    ) -> dict:
        op_ts = f"{january(op_day)}T00:00:00Z"
        return {
            "order_number": order_number,
            "__op": op,
            "__op_ts": op_ts,
            "extract_date": january(extract_day),
        }

    cdc_df = make_raw_table(
        spark,
        ORDER_LOG,
        *(
            make_cdc_record("stays", "I", 1, 20),
            make_cdc_record("dropped", "I", 1, 20),
            make_cdc_record("dropped", None, 21, 21),
        ),
        *(make_cdc_record("dead", "D", 15, 20), make_cdc_record("dead", "U", 2, 21)),
        *(
            make_cdc_record("revived", "D", 2, 20),
            make_cdc_record("revived", "U", 15, 21),
        ),
    )
    incremental.merge_extracts(
        cdc_df.where(cdc_df.extract_date == january(20)), ORDER_LOG, str(tmp_path)
    )
    incremental.merge_extracts(cdc_df, ORDER_LOG, str(tmp_path))
    assert register_views(spark, str(tmp_path)) == [
        "current_orders",
        "sales_order_header_last_changes",
    ]
    orders_df = spark.table("current_orders")
    assert rows_of(orders_df, "order_number", "applied_in_run") == [
        ("revived", 2),
        ("stays", 1),
    ]


@pytest.mark.parametrize(
    ("catch_up", "statement"),
    [
        (incremental.incremental_sales_refresh, sql.SALES_DAILY_AFTER_EACH_RUN_SQL),
        (incremental.incremental_order_merge, sql.MERGED_ORDERS_SQL),
    ],
    ids=["sales", "orders"],
)
def test_incremental_load_is_idempotent_and_matches_full_rebuild(
    spark, tiny_data, tmp_path, catch_up, statement
):
    for _ in range(2):
        assert_results_equal(
            catch_up(spark, tiny_data, str(tmp_path)), run_sql(statement, tiny_data)
        )


def make_reading(day: date, time: str, value: float, **columns) -> dict:
    return {
        "dt": day,
        "reading_ts": f"{day}T{time}:00Z",
        "temp_value": value,
        **columns,
    }


FEBRUARY_START = date(2026, 2, 1)
BASELINE_READINGS = (
    *(
        make_reading(date(2025, 12, 5), "10:00", 9.0),
        make_reading(january(20), "10:00", 4.0),
        make_reading(january(31), "10:00", 4.0),
    ),
    make_reading(date(2026, 2, 20), "10:00", 9.0, route_code=None),
)
FIRST_BATCH = (
    make_reading(FEBRUARY_START, "12:00", 4.0, warehouse_code="W2"),
    make_reading(date(2026, 3, 3), "12:00", 4.0),
)
# Correcting for the firmware's clock skew moves the first reading back to January 31.
SECOND_BATCH = (
    *(
        make_reading(FEBRUARY_START, "03:00", 9.0, firmware_version="2.1.4"),
        make_reading(FEBRUARY_START, "12:00", 4.0, route_code=None),
    ),
    make_reading(date(2026, 3, 3), "12:00", None),
)


def assert_cold_chain_is_current(spark, output_dir, raw_df):
    readings_df = clean_telemetry(raw_df)
    assert_results_equal(
        read_maintained(spark, output_dir, backfill.READINGS), readings_df
    )
    assert_results_equal(
        read_maintained(spark, output_dir, backfill.TRIPS).drop("trip_day"),
        cold_chain_trips(readings_df),
    )
    assert_results_equal(
        read_maintained(spark, output_dir, backfill.MONTHLY),
        excursion_rates(cold_chain_trips(readings_df)),
    )


def test_backfill_rewrites_only_changed_and_downstream_partitions(spark, tmp_path):
    output_dir = str(tmp_path)
    backfill.load_telemetry_partitions(
        make_raw_table(spark, TELEMETRY, *BASELINE_READINGS, *FIRST_BATCH), output_dir
    )
    table_snapshots = {
        name: file_states(tmp_path / name)
        for name in (backfill.READINGS, backfill.TRIPS, backfill.MONTHLY)
    }
    raw_df = make_raw_table(spark, TELEMETRY, *SECOND_BATCH, *BASELINE_READINGS)

    repaired_rows = rows_of(backfill.repair_cold_chain(raw_df, output_dir))
    assert repaired_rows == [
        (date(2025, 12, 1), "W1", 1, 1, 1, 1, 100.0),
        (january(1), "W1", 2, 0, 2, 1, 50.0),
        (FEBRUARY_START, "W1", 1, 1, 1, 1, 100.0),
    ]
    assert_cold_chain_is_current(spark, output_dir, raw_df)
    assert [
        changed_folders(snapshot, tmp_path / name)
        for name, snapshot in table_snapshots.items()
    ] == [
        {"dt=2026-02-01", "dt=2026-03-03"},
        {"trip_day=2026-01-31", "trip_day=2026-02-01", "trip_day=2026-03-03"},
        {"month=2026-01-01", "month=2026-02-01", "month=2026-03-01"},
    ]
    output_snapshot = file_states(output_dir)
    assert (
        rows_of(
            backfill.repair_cold_chain(raw_df.orderBy(desc("reading_ts")), output_dir)
        )
        == repaired_rows
    )
    assert file_states(output_dir) == output_snapshot


def test_interrupted_backfill_recovers_without_source_batch(spark, tmp_path):
    output_dir = str(tmp_path)
    backfill.load_telemetry_partitions(
        make_raw_table(spark, TELEMETRY, *BASELINE_READINGS, *FIRST_BATCH), output_dir
    )
    with stopping_at("while overwriting"):
        backfill.load_telemetry_partitions(
            make_raw_table(spark, TELEMETRY, *SECOND_BATCH), output_dir
        )
    assert (
        backfill.load_telemetry_partitions(make_raw_table(spark, TELEMETRY), output_dir)
        == []
    )
    assert_cold_chain_is_current(
        spark,
        output_dir,
        make_raw_table(spark, TELEMETRY, *BASELINE_READINGS, *SECOND_BATCH),
    )


def test_truncated_file_is_skipped_until_complete(spark, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    output_dir = str(tmp_path / "out")
    raw_df = make_raw_table(spark, TELEMETRY, *BASELINE_READINGS)
    zone.land(TELEMETRY, raw_df)
    (file,) = Path(zone.folder(TELEMETRY)).glob("dt=2026-01-20/*.parquet")
    original_bytes = file.read_bytes()
    # Simulate a truncated file.
    file.write_bytes(original_bytes[:100])
    assert january(20) not in backfill.load_landed_telemetry(
        spark, zone.root, output_dir
    )
    file.write_bytes(original_bytes)
    assert backfill.load_landed_telemetry(spark, zone.root, output_dir) == [january(20)]
    assert_cold_chain_is_current(spark, output_dir, raw_df)
