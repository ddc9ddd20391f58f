import random
from datetime import date, datetime, timedelta
from itertools import accumulate

from larder.coldchain import (
    excursions,
    fleet,
    percentiles,
    queries,
    readings,
    runs,
    sql,
    trips,
)
from larder.sources.tables import TELEMETRY, WAREHOUSES
from tests.support import (
    assert_percentiles,
    assert_results_equal,
    make_df,
    get_physical_plan,
    rows_of,
    run_sql,
    make_raw_table,
    write_data_folder,
)

BASE_TIME = datetime(2026, 1, 5, 23, 30)


def time_after(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def make_readings(temperatures: dict[float, float | None], **columns) -> list[dict]:
    """Build readings from temperatures keyed by minutes after 23:30, so that most series cross midnight."""
    return [
        {
            "reading_ts": f"{time_after(minutes).isoformat()}Z",
            "temp_value": value,
            **columns,
        }
        for minutes, value in temperatures.items()
    ]


def clean_readings(spark, *rows):
    return readings.clean_telemetry(make_raw_table(spark, TELEMETRY, *rows))


def test_explicit_unit_overrides_vendor_default(spark):
    cases = [
        (None, "COLDEYE"),
        ("f", "OTHER"),
        ("C", "COLDEYE"),
        (None, None),
        ("F ", "COLDEYE"),
    ]
    rows = [
        {
            "device_id": str(index),
            "temp_value": 50.0,
            "temp_unit": unit,
            "telemetry_vendor": vendor,
        }
        for index, (unit, vendor) in enumerate(cases)
    ]
    converted = rows_of(clean_readings(spark, *rows), "device_id", "temperature_c")
    assert [temp_c for _, temp_c in converted] == [10.0, 10.0, 50.0, 50.0, 50.0]


def test_clock_correction_applies_only_to_affected_firmware(spark):
    rows = [
        {
            "device_id": str(version),
            "reading_ts": "2025-03-01T03:00:00Z",
            "firmware_version": version,
        }
        for version in ("2.1.4", "2.1.40", None)
    ]
    assert rows_of(clean_readings(spark, *rows), "firmware_version", "reading_ts") == [
        ("2.1.4", datetime(2025, 2, 28, 20)),
        ("2.1.40", datetime(2025, 3, 1, 3)),
        (None, datetime(2025, 3, 1, 3)),
    ]


def test_removes_duplicates_but_keeps_readings_from_other_gateways(spark):
    result = clean_readings(
        spark, {"temp_value": None}, {"temp_value": None}, {}, {}, {"gateway_id": "G2"}
    )
    assert rows_of(result, "gateway_id", "temp_value") == [
        ("G1", 4.0),
        ("G1", None),
        ("G2", 4.0),
    ]


def test_trips_breach_strictly_above_threshold(spark):
    result = trips.cold_chain_trips(
        clean_readings(
            spark,
            *make_readings({0: 8.0, 1: -30.0}, vehicle_registration="cool"),
            *make_readings({2: 8.01, 3: None}, vehicle_registration="warm"),
            *make_readings({4: 1.0}, vehicle_registration="warm", warehouse_code="W2"),
            *make_readings({5: None}, vehicle_registration="silent"),
            *make_readings({6: 1.0, 60: 9.0}, route_code=None),
        )
    )
    assert rows_of(
        result, "trip_id", "warehouse_code", "valid_readings", "breached"
    ) == [
        ("cool|R1|2026-01-05", "W1", 2, False),
        ("warm|R1|2026-01-05", "W1", 1, True),
        ("warm|R1|2026-01-05", "W2", 1, False),
        (None, "W1", 2, True),
    ]
    warehouses = make_raw_table(
        spark, WAREHOUSES, {"warehouse_code": "W2", "warehouse_name": "Second"}
    )
    assert rows_of(trips.excursion_monthly(result, warehouses)) == [
        (date(2026, 1, 1), "W1", None, 3, 2, 200 / 3),
        (date(2026, 1, 1), "W2", "Second", 1, 0, 0.0),
    ]


def test_excursions_span_midnight_and_end_at_gap_or_in_range_reading(spark):
    result = excursions.sustained_excursions(
        clean_readings(
            spark,
            *make_readings(
                {
                    0: 9.0,
                    30: 11.0,
                    35: None,
                    40: 9.0,
                    70.5: 9.0,
                    80: 9.0,
                    90: 8.0,
                    100: 9.0,
                }
            ),
            *make_readings({30: 2.0}, gateway_id="G2"),
            *make_readings({0: 9.0, 5: 9.0, 14: 9.0}, device_id="brief"),
        )
    )
    assert rows_of(result) == [("D1", time_after(0), time_after(40), 2400, 3, 11.0)]


def test_excursion_rule_comparison_matches_sql_across_midnight_in_one_scan(
    spark, tmp_path
):
    rng, rows = random.Random(8), []
    for device in range(300):
        gaps = rng.choices([0, 1, 5, 7, 10, 14, 30, 30, 31], k=rng.randint(2, 9))
        for minutes in accumulate(gaps, initial=rng.randint(-70, 35)):
            overrides = {
                "device_id": f"D{device}",
                "warehouse_code": rng.choice([None, f"A{device}", f"B{device}"]),
            }
            rows += make_readings(
                {minutes: rng.choice([None, 8.0, 9.0, 9.0, 9.0, 12.0])}, **overrides
            )
    data_dir = write_data_folder(
        spark, tmp_path, {TELEMETRY: make_raw_table(spark, TELEMETRY, *rows)}
    )
    comparison_df = queries.excursion_rule_comparison(spark, data_dir)
    assert get_physical_plan(comparison_df).count("FileScan") == 1
    assert_results_equal(
        comparison_df, run_sql(sql.EXCURSION_RULE_COMPARISON_SQL, data_dir)
    )


def test_spike_requires_two_close_neighbours_and_jump_over_five_degrees(spark):
    temperatures = {
        10: 3.0,
        25: 3.0,
        31: 12.0,
        40: 3.3,
        50: 8.3,
        60: 3.3,
        70: -2.0,
        80: 3.3,
        120: 20.0,
        130: 3.0,
    }
    assert rows_of(
        excursions.sensor_spikes(clean_readings(spark, *make_readings(temperatures)))
    ) == [
        ("D1", time_after(31), 12.0, 3.0, 3.3, True),
        ("D1", time_after(70), -2.0, 3.3, 3.3, False),
    ]


def test_sessions_split_only_on_gaps_over_two_hours(spark):
    rows = (
        make_readings({0: 4.0, 120: 9.0})
        + make_readings({240: 4.0}, route_code="R2")
        + make_readings({360.5: None}, route_code=None)
    )
    assert rows_of(runs.vehicle_sessions(clean_readings(spark, *rows))) == [
        ("V1", time_after(0), time_after(240), 3, 2, 9.0, True),
        ("V1", time_after(360.5), time_after(360.5), 1, 0, None, False),
    ]


def test_assigns_order_to_next_departure_with_fallback_to_active_run(spark):
    runs_df = runs.route_runs(
        clean_readings(
            spark,
            *make_readings({0: 4.0, 100: 9.0}),
            *make_readings({60: 4.0, 90: 5.0}, vehicle_registration="V2"),
        )
    )
    offsets = {
        "too early": -181,
        "early": -180,
        "on the dot": 0,
        "between": 10,
        "late": 90,
        "too late": 400,
    }
    dispatches_df = make_df(
        spark,
        "order_number string, route_code string, dispatch_utc timestamp_ntz",
        [(name, "R1", time_after(minutes)) for name, minutes in offsets.items()]
        + [("unrouted", None, time_after(0))],
    )
    result = runs.assign_dispatches(dispatches_df, runs_df)
    assert rows_of(
        result,
        "order_number",
        "assignment",
        "vehicle_registration",
        "dock_wait_seconds",
        "breached",
    ) == [
        ("between", "NEXT_DEPARTURE", "V2", 3000, False),
        ("early", "NEXT_DEPARTURE", "V1", 10800, True),
        ("late", "UNDER_WAY", "V2", 0, False),
        ("on the dot", "NEXT_DEPARTURE", "V1", 0, True),
        ("too early", "NO_RUN", None, None, None),
        ("too late", "NO_RUN", None, None, None),
        ("unrouted", "NO_ROUTE", None, None, None),
    ]


def test_detects_gateway_outage_between_active_days(spark):
    raw = make_raw_table(
        spark,
        TELEMETRY,
        *[{"dt": date(2026, 1, day)} for day in (1, 1, 2, 5, 6)],
        {"gateway_id": None},
    )
    assert rows_of(fleet.gateway_outages(raw)) == [
        ("G1", date(2026, 1, 3), date(2026, 1, 4), 2, 3 / 7)
    ]


def test_small_sample_percentiles_exclude_duplicates_and_nulls(spark):
    rows = make_readings(
        {0: 1.0, 1: 8.0, 2: 9.0, 3: None}, route_code=None
    ) * 2 + make_readings({4: None})
    assert rows_of(
        percentiles.route_temperature_percentiles(clean_readings(spark, *rows))
    ) == [(None, 3, 1, 1.0, 8.0, 9.0)]


def test_temperature_percentiles_are_within_rank_tolerance(spark, large_data):
    exact = run_sql(
        f"SELECT route_code, list(temperature_c) FROM ({sql.TRIP_READINGS_SQL}) GROUP BY 1",
        large_data,
    )
    by_route = dict(rows_of(exact))
    estimated = rows_of(queries.approx_temperature_percentiles(spark, large_data))
    assert [row[0] for row in estimated] == list(by_route)
    for route, count, breach_count, *estimates in estimated:
        assert (count, breach_count) == (
            len(by_route[route]),
            sum(temp_c > 8 for temp_c in by_route[route]),
        )
        assert_percentiles(by_route[route], dict(zip((0.05, 0.5, 0.95), estimates)))
