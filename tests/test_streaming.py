"""Streaming job tests. Input arrives through a landing zone, and the stream is restarted for each batch."""

from datetime import UTC, date, datetime
from unittest import mock

import pytest
from pyspark.sql.functions import pmod

from larder.coldchain.readings import clean_telemetry
from larder.operators.changelog import current_state
from larder.sales.lines import trusted_lines, with_eaches
from larder.sales.marts import daily_totals
from larder.sources.landing import LandingZone
from larder.sources.tables import (
    CONVERSIONS,
    ORDER_LOG,
    OUTLET_LOG,
    POS,
    SCANS,
    TELEMETRY,
    WAREHOUSES,
)
from larder.streaming import masters, orders, sales, telemetry
from larder.streaming.jobs import start_on_landing_zone
from tests.support import (
    DAY_ONE,
    CRASH_POINTS,
    SimulatedCrash,
    assert_results_equal,
    rows_of,
    stopping_at,
    make_raw_table,
)

LATER_DATE = date(2026, 2, 20)


class Feeder:
    """Test harness that writes input to a landing zone and runs a streaming job on it."""

    def __init__(self, spark, base_dir, job: str):
        self.spark, self.job = spark, job
        self.zone = LandingZone(spark, str(base_dir / "zone"))
        self.output = str(base_dir / "out")

    def land(self, table, *rows) -> "Feeder":
        self.zone.land(table, make_raw_table(self.spark, table, *rows))
        return self

    def run(self, **options) -> tuple:
        """Process all available input and return (spark, output path) to pass to the job's reader."""
        start_on_landing_zone(
            self.spark, self.job, self.zone.root, self.output, **options
        ).awaitTermination()
        return self.spark, self.output


def test_sales_corrections_apply_regardless_of_arrival_order(spark, tmp_path):
    batches = [
        [
            {"txn_id": "voided", "quantity_units": 0, "ingest_date": LATER_DATE},
            {"txn_id": "moved", "channel": "MT"},
        ],
        [
            {"txn_id": "voided"},
            {"txn_id": "case", "uom": "CS"},
            {"txn_id": None, "event_ts": "2026-01-01T00:00:00Z"},
        ],
        [
            {
                "txn_id": "moved",
                "channel": None,
                "event_ts": "2026-01-09T06:00:00Z",
                "source_file": "b",
            },
            {"txn_id": None, "event_ts": None, "source_file": "b"},
            {"txn_id": "case", "uom": "CS"},
        ],
    ]
    feeder = Feeder(spark, tmp_path, "sales_daily").land(
        CONVERSIONS, {"sku_code": "S1", "eaches_per_case": 6}
    )
    for rows in batches:
        mart_df = sales.read_sales_daily(*feeder.land(POS, *rows).run())
        trusted_df = trusted_lines(feeder.zone.read(POS))
        assert_results_equal(
            mart_df,
            daily_totals(with_eaches(trusted_df, feeder.zone.read(CONVERSIONS))),
        )
    assert rows_of(mart_df) == [
        (DAY_ONE, "GT", 10.0, 10.0, 6.0, 1, 0),
        (date(2026, 1, 9), None, 10.0, 10.0, 1.0, 1, 0),
    ]


def test_readings_are_deduplicated_regardless_of_clock_skew(spark, tmp_path):
    feeder = Feeder(spark, tmp_path, "clean_telemetry")
    null_reading = {"temp_value": None, "route_code": None}
    feeder.land(
        TELEMETRY, {}, null_reading, {"reading_ts": "2099-01-01T00:00:00Z"}
    ).run()
    feeder.land(
        TELEMETRY,
        {},
        null_reading,
        {"gateway_id": "G2"},
        {"reading_ts": "1999-01-01T00:00:00Z"},
    ).run()
    feeder.land(
        TELEMETRY,
        {
            "dt": LATER_DATE,
            "reading_ts": "2026-02-20T07:00:00Z",
            "firmware_version": "2.1.4",
        },
    )
    output_df = telemetry.read_clean_telemetry(*feeder.run())
    assert output_df.count() == 6
    assert_results_equal(
        output_df,
        clean_telemetry(feeder.zone.read(TELEMETRY)).select(*output_df.columns),
    )


def test_late_reading_is_written_exactly_once_after_crash(spark, tmp_path):
    def append_then_crash(*args, append=telemetry.write_partitioned) -> None:
        append(*args)
        raise SimulatedCrash("after appending")

    feeder = Feeder(spark, tmp_path, "clean_telemetry")
    late_reading = {"gateway_id": "weeks behind"}
    feeder.land(
        TELEMETRY, {}, {"dt": LATER_DATE, "reading_ts": "2026-02-20T07:00:00Z"}
    ).run()
    with mock.patch.object(telemetry, "write_partitioned", append_then_crash):
        with pytest.raises(Exception, match="after appending"):
            feeder.land(TELEMETRY, {}, late_reading).run()
    output_df = telemetry.read_clean_telemetry(
        *feeder.land(TELEMETRY, late_reading).run()
    )
    assert rows_of(output_df, "dt", "gateway_id") == [
        (DAY_ONE, "G1"),
        (DAY_ONE, "weeks behind"),
        (LATER_DATE, "G1"),
    ]


def test_excursion_alert_is_emitted_immediately_then_updated(spark, tmp_path):
    feeder = Feeder(spark, tmp_path, "excursion_alerts")
    feeder.land(WAREHOUSES, {"warehouse_code": "W1", "warehouse_name": "First"})
    trip = ("V1", "R1", DAY_ONE, "W1", "First")
    reading_ts = datetime(2026, 1, 5, 6)
    feeder.land(TELEMETRY, {"temp_value": 8.0}, {"temp_value": 9.0, "route_code": None})
    assert rows_of(telemetry.read_excursion_alerts(*feeder.run())) == []
    feeder.land(TELEMETRY, {"temp_value": 9.0})
    assert rows_of(telemetry.read_excursion_alerts(*feeder.run())) == [
        (*trip, reading_ts, reading_ts, 1, 9.0)
    ]
    earlier_reading = {
        "temp_value": 50.0,
        "temp_unit": "F",
        "reading_ts": "2026-01-05T05:00:00Z",
    }
    feeder.land(TELEMETRY, {"temp_value": 9.0}, earlier_reading)
    assert rows_of(telemetry.read_excursion_alerts(*feeder.run())) == [
        (*trip, reading_ts.replace(hour=5), reading_ts, 2, 10.0)
    ]


@pytest.mark.parametrize("moment", CRASH_POINTS)
def test_gateway_readings_are_counted_exactly_once_after_crash(spark, tmp_path, moment):
    feeder = Feeder(spark, tmp_path, "gateway_hourly")
    feeder.land(
        TELEMETRY, {}, {"gateway_id": None, "reading_ts": "2026-01-05T07:00:00Z"}
    ).run()
    feeder.land(
        TELEMETRY,
        {},
        {
            "reading_ts": "2026-01-05T13:59:59Z",
            "firmware_version": "2.1.4",
            "temp_value": None,
        },
    )
    with stopping_at(moment):
        feeder.run()
    assert rows_of(telemetry.read_gateway_hourly(*feeder.run())) == [
        ("G1", datetime(2026, 1, 5, 6), 3, 1, datetime(2026, 1, 5, 6, 59, 59)),
        (None, datetime(2026, 1, 5, 7), 1, 0, datetime(2026, 1, 5, 7)),
    ]


def test_rejects_existing_output_with_missing_checkpoint(spark, tmp_path):
    feeder = Feeder(spark, tmp_path, "gateway_hourly")
    feeder.land(TELEMETRY, {}).run()
    (tmp_path / "out" / "_checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(RuntimeError, match="do not belong together"):
        feeder.run()


def test_running_stream_reads_new_files_from_initially_empty_source(spark, tmp_path):
    feeder = Feeder(spark, tmp_path, "order_progress").land(SCANS)
    query = start_on_landing_zone(
        spark, feeder.job, feeder.zone.root, feeder.output, interval="200 milliseconds"
    )
    try:
        for upload_date in (DAY_ONE, LATER_DATE):
            feeder.land(SCANS, {"dt": upload_date})
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(
        orders.read_order_progress(spark, feeder.output), "order_number", "scan_count"
    ) == [("N1", 2)]


def test_stream_logs_ignored_hidden_files(spark, tmp_path, caplog):
    feeder = Feeder(spark, tmp_path, "order_progress").land(SCANS, {})
    (landed_file,) = tmp_path.glob(f"**/{SCANS.name}/*/*.parquet")
    landed_file.with_name("_resent.parquet").write_bytes(landed_file.read_bytes())
    feeder.run()
    assert "_resent.parquet" in caplog.text


def test_late_scans_update_order_cycle(spark, tmp_path):
    feeder = Feeder(spark, tmp_path, "order_progress")
    steps = [
        ("DISPATCH", "10:01:00", DAY_ONE, (1, "INCOMPLETE", None)),
        ("RECEIVE", "11:00:00", LATER_DATE, (2, "INVERTED", None)),
        ("RECEIVE", "10:00:59", DAY_ONE, (3, "COMPLETE", 1)),
        ("DISPATCH", "12:00:00", DAY_ONE, (4, "COMPLETE", 120)),
    ]
    for event_type, time, upload_date, expected in steps:
        scan = {
            "event_type": event_type,
            "event_ts": f"{DAY_ONE} {time}",
            "dt": upload_date,
            "warehouse_code": None,
        }
        progress_df = orders.read_order_progress(*feeder.land(SCANS, scan).run())
        assert rows_of(progress_df, "scan_count", "cycle_state", "cycle_minutes") == [
            expected
        ]


def test_current_outlets_handles_out_of_order_cdc_events(spark, tiny_data, tmp_path):
    feeder = Feeder(spark, tmp_path, "current_outlets")
    changelog_df = OUTLET_LOG.read(spark, tiny_data)
    stale_change = {
        "outlet_code": "gone",
        "__op_ts": "2025-01-01T00:00:00Z",
        "__seq": -1,
    }
    changelog_df = changelog_df.union(
        make_raw_table(
            spark,
            OUTLET_LOG,
            {"outlet_code": "gone", "__op": "D", "__seq": -3},
            stale_change,
        )
    )
    for remainder in range(3):
        feeder.zone.land(OUTLET_LOG, changelog_df.where(pmod("__seq", 3) == remainder))
        outlets_df = masters.read_current_table(
            *feeder.run(max_files_per_batch=12), OUTLET_LOG
        )
    assert_results_equal(
        outlets_df,
        current_state(changelog_df, ["outlet_code"]).select(*outlets_df.columns),
    )


def test_confirmations_match_within_two_hours_before_or_after_dispatch(spark, tmp_path):
    def make_dispatch(order_number: str) -> dict:
        """Build a dispatch scan at 01:00 local time on Monday (19:30 UTC), one hour after the week boundary."""
        return {
            "scan_id": order_number,
            "order_number": order_number,
            "event_type": "DISPATCH",
            "event_ts": "2026-01-05 01:00:00",
        }

    def make_confirmation(order_number: str, time: str, op: str | None = "U") -> dict:
        return {
            "order_number": order_number,
            "order_status": "DISPATCHED",
            "__op": op,
            "__op_ts": f"2026-01-04T{time}Z",
        }

    def run_and_get_confirmation_times() -> dict:
        rows = rows_of(
            orders.read_dispatch_confirmations(*feeder.run()),
            "scan_id",
            "confirmed_ts",
            "confirmed",
        )
        assert all(
            confirmed == (confirmed_ts is not None)
            for _, confirmed_ts, confirmed in rows
        )
        return {scan_id: confirmed_ts for scan_id, confirmed_ts, _ in rows}

    feeder = Feeder(spark, tmp_path, "dispatch_confirmations").land(SCANS)
    window_start = datetime(2026, 1, 4, 17, 30, tzinfo=UTC)
    window_end = datetime(2026, 1, 4, 21, 30, tzinfo=UTC)
    feeder.land(
        ORDER_LOG,
        *[
            make_confirmation("before", time)
            for time in ("17:29:59", "17:30:00", "19:30:00")
        ],
    )
    assert run_and_get_confirmation_times() == {}
    feeder.land(SCANS, *map(make_dispatch, ("before", "after", "never")))
    assert run_and_get_confirmation_times() == {
        "before": window_start,
        "after": None,
        "never": None,
    }
    feeder.land(
        ORDER_LOG,
        make_confirmation("after", "21:30:00"),
        make_confirmation("never", "21:30:01"),
    )
    feeder.land(ORDER_LOG, make_confirmation("never", "19:30:00", op=None))
    assert run_and_get_confirmation_times() == {
        "before": window_start,
        "after": window_end,
        "never": None,
    }
