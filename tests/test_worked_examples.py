"""Test queries against a small synthetic dataset with hand-calculated expected results."""

import re
from datetime import date, datetime, timedelta
from math import log, pi

import pytest

from larder.cli import QUERIES, main
from larder.masters.audit import summarise_daily_extracts
from larder.plans.intake import load_lookups
from larder.sources import tables
from larder.sources.landing import LandingZone
from tests.support import (
    DAY_ONE,
    get_physical_plan,
    rows_of,
    make_raw_table,
    write_data_folder,
)

JANUARY = date(2026, 1, 1)
DAY_TWO = date(2026, 1, 6)
WEEK_END = date(2026, 1, 7)
LATE = date(2026, 3, 20)
KM_PER_DEGREE = 6371 * pi / 180


def make_reading(time: str, temp_value: float | None, **overrides) -> dict:
    return {
        "reading_ts": f"{DAY_ONE}T{time}:00Z",
        "temp_value": temp_value,
        **overrides,
    }


def make_scan_event(order_number: str, event_type: str, time: str, **overrides) -> dict:
    return {
        "order_number": order_number,
        "event_type": event_type,
        "event_ts": f"{DAY_ONE} {time}:00",
        **overrides,
    }


def make_order(
    order_number: str,
    route_code: str | None,
    status: str,
    requested_date: date,
    gross_value: float,
    source_system: str,
) -> dict:
    date_fields = {
        "order_date": "2026-01-02",
        "requested_delivery_date": str(requested_date),
        "__op_ts": f"{DAY_ONE}T09:00:00Z",
    }
    key_fields = {
        "order_number": order_number,
        "outlet_code": "O1",
        "warehouse_code": "W1",
        "route_code": route_code,
    }
    return (
        key_fields
        | date_fields
        | {
            "order_status": status,
            "order_value_gross": gross_value,
            "source_system": source_system,
        }
    )


FAST_CLOCK_DEVICE = {
    "device_id": "D2",
    "vehicle_registration": "V2",
    "route_code": "R2",
    "firmware_version": "2.1.4",
}
ROWS = {
    # Trusted GT sales: A (20) and B (120) on day one, C (50) on day two. D is a return; a correction moves E to March.
    tables.POS: [
        *[{"txn_id": "A", "quantity_units": 2, "discount_amount": 5.0}] * 2,
        {
            "txn_id": "B",
            "uom": "CS",
            "sku_code": "S2",
            "quantity_units": 3,
            "unit_price": 40.0,
            "basket_id": "B2",
        },
        {
            "txn_id": "C",
            "event_ts": "2025-12-01T06:00:00Z",
            "ingest_date": date(2025, 12, 1),
        },
        {
            "txn_id": "C",
            "event_ts": f"{DAY_ONE}T19:00:00Z",
            "unit_price": 50.0,
            "ingest_date": LATE,
        },
        {"txn_id": "D", "quantity_units": -1, "unit_price": 19.0},
        {"txn_id": "E", "unit_price": 7.0},
        {
            "txn_id": "E",
            "event_ts": f"{LATE}T06:00:00Z",
            "ingest_date": LATE,
            "quantity_units": 0,
        },
    ],
    # V1 has a 20-minute excursion, then a sensor dropout. V2 has a fast clock and one spike, at 20:00 corrected time.
    tables.TELEMETRY: [
        *[make_reading("06:00", 9.0, gps_lat=10.0, gps_lon=70.0, battery_pct=80.0)] * 2,
        make_reading("06:10", 11.0, gps_lat=99.0, gps_lon=70.0, temp_unit=None),
        make_reading("06:20", 10.0, gps_lat=11.0, gps_lon=70.0, battery_pct=70.0),
        make_reading("06:40", None),
        {**FAST_CLOCK_DEVICE, "reading_ts": f"{DAY_TWO}T03:00:00Z", "temp_value": 12.0},
    ],
    tables.SCANS: [
        make_scan_event(
            "N1", "RECEIVE", "10:00", sku_code="S1", batch_id="L1", pallet_id="P1"
        ),
        make_scan_event("N1", "DISPATCH", "11:40"),
        make_scan_event(
            "N2", "DISPATCH", "11:40", sku_code="S2", batch_id="L2", pallet_id="P1"
        ),
    ],
    tables.ORDER_LOG: [
        make_order("N1", "R1", "DELIVERED", DAY_ONE, 217.0, "PARTNER_API"),
        make_order("N2", "R2", "DELIVERED", JANUARY, 30.0, "ERP"),
        make_order("N3", None, "CREATED", DAY_TWO, 50.0, "ERP"),
    ],
    tables.ORDER_LINES: [
        {
            "order_line_id": line_id,
            "order_number": order_number,
            "sku_code": sku,
            "cases": cases,
        }
        for line_id, order_number, sku, cases in [
            *[(1, "N1", "S1", 2)] * 2,
            (2, "N2", "S1", 3),
            (3, "N3", "S2", 4),
        ]
    ],
    tables.PRODUCT_LOG: [
        {
            "sku_code": "S1",
            "category": "Dairy",
            "mrp": 20.0,
            "is_chilled": 1,
            "case_pack": 6,
            "list_price": 15.0,
        },
        {
            "sku_code": "S1",
            "category": "Dairy",
            "mrp": 30.0,
            "__op_ts": f"{DAY_ONE}T12:00:00Z",
        },
        {"sku_code": "S2", "case_pack": 12, "status": "RECALLED"},
    ],
    tables.OUTLET_LOG: [
        {"outlet_code": "O1", "outlet_name": "Corner", "warehouse_code": "W1"}
    ],
    tables.ASSIGNMENTS: [
        {
            "assignment_id": 2,
            "route_code": "R1",
            "carrier_id": "K0",
            "valid_from": date(2020, 1, 1),
        },
        {
            "assignment_id": 1,
            "route_code": "R1",
            "carrier_id": "K1",
            "valid_from": DAY_ONE,
            "sla_hours": 3,
        },
        {
            "assignment_id": 3,
            "route_code": "R2",
            "carrier_id": "K1",
            "valid_from": JANUARY,
            "valid_to": JANUARY,
        },
    ],
    tables.CARRIERS: [
        {
            "carrier_id": "K1",
            "carrier_name": "Swift",
            "sla_hours": 1,
            "rate_per_km": 2.0,
        }
    ],
    tables.CONVERSIONS: [{"sku_code": "S1", "eaches_per_case": 6}],
    tables.CALENDAR: [
        {"calendar_date": DAY_ONE, "fiscal_year": "FY26", "fiscal_quarter": "Q4"}
    ],
    tables.WAREHOUSES: [{"warehouse_code": "W1", "warehouse_name": "First"}],
    tables.FINANCE_REPORT: [
        {
            "week_ending": WEEK_END,
            "channel": "GT",
            "gross_sales_inr": 200.0,
            "units_sold": 9,
        }
    ],
}
EXPECTED_ROWS = {
    "gross_sales_by_quarter": [("FY26", "Q4", "GT", 140.0), (None, None, "GT", 50.0)],
    "sales_trend": [(DAY_ONE, 140.0), (DAY_TWO, 50.0)],
    "sales_returns": [(JANUARY, "GT", 190.0, 1, 19.0, 10.0)],
    "finance_variance": [(WEEK_END, "GT", 190.0, 200.0, -10.0, -5.0, 3.0, 9, 3, None)],
    "finance_variance_bridge": [(WEEK_END, "GT", 200.0, 167.0, 140.0, 190.0)],
    "outlet_sales_daily": [
        (DAY_ONE, "GT", "O1", "FY26", "Q4", 140.0, 135.0, 2, 2),
        (DAY_TWO, "GT", "O1", None, None, 50.0, 50.0, 1, 1),
    ],
    "sales_lineage": [
        (DAY_ONE, "GT", DAY_ONE, "a", 2, 140.0),
        (DAY_TWO, "GT", LATE, "a", 1, 50.0),
    ],
    "unresolved_uom_by_sku": [("S2", 1, 3.0, 120.0, 12, 36.0)],
    "price_realisation": [(JANUARY, "Dairy", 2, 1, 70.0, 70.0, 100.0)],
    "device_health": [
        ("D1", JANUARY, 5, 4, 1, 1, 25.0, 1, 70.0),
        ("D2", JANUARY, 1, 1, 0, 0, 0.0, 1, None),
    ],
    "firmware_clock_audit": [
        (None, "2.1.4", 1, 1, 1, 0, 97_200, 97_200),
        (None, None, 4, 1, 0, 0, 21_600, 24_000),
    ],
    "excursion_rule_comparison": [(JANUARY, "W1", 2, 2, 1, 100.0, 50.0)],
    "telemetry_coverage": [
        ("V1", JANUARY, 2400, 1, 1200, 50.0),
        ("V2", JANUARY, 0, 0, 0, None),
    ],
    "order_cold_exposure": [
        ("N1", "R1", datetime(2026, 1, 5, 6, 10), 2, 11.0, True),
        ("N2", "R2", datetime(2026, 1, 5, 6, 10), 0, None, None),
    ],
    "on_time_dispatch": [(JANUARY, "W1", 1, 1, 1, 50.0)],
    "order_value_by_source": [
        (JANUARY, "ERP", 2, 80.0, 80.0, 40.0),
        (JANUARY, "PARTNER_API", 1, 217.0, 200.0, 200.0),
    ],
    "warehouse_scorecard": [(JANUARY, "W1", "First", 190.0, 2, 100.0, 1, 100.0)],
    "chilled_goods_at_risk": [(JANUARY, "W1", "Dairy", 5, 2, 3, 1, 180.0, 0)],
    "outlet_sell_through": [
        ("O1", "S1", JANUARY, 30.0, 3.0, 0, 27.0),
        ("O1", "S2", JANUARY, 0.0, 0.0, 1, 0.0),
    ],
    "recall_outlet_pull_list": [
        ("O1", "S1", "Corner", 1, 1, 2, 0),
        ("O1", "S2", "Corner", 0, 1, 0, 4),
    ],
    "carrier_excursion_rate": [
        (JANUARY, "K1", "Swift", 1, 1, 100.0, 1, 1, 1, 100.0),
        (JANUARY, None, None, 1, 1, 100.0, 1, 0, 0, None),
    ],
    "carrier_freight_cost": [
        (JANUARY, "K1", "Swift", 1, 1, KM_PER_DEGREE, 2 * KM_PER_DEGREE)
    ],
}


def write_input_tables(spark, data_dir, rows_by_table: dict) -> str:
    return write_data_folder(
        spark,
        data_dir,
        {
            table: make_raw_table(spark, table, *rows)
            for table, rows in rows_by_table.items()
        },
    )


def assert_rows_match(result_df, expected: list[tuple]) -> None:
    approx_expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert rows_of(result_df) == approx_expected


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory) -> str:
    return write_input_tables(spark, tmp_path_factory.mktemp("worked"), ROWS)


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(spark, worked, name):
    assert_rows_match(QUERIES[name](spark, worked), EXPECTED_ROWS[name])


def test_null_temperatures_and_missing_calendar_dates(spark, worked):
    assert rows_of(
        QUERIES["check_null_temperature"](spark, worked), "status", "actual"
    ) == [("WARNING", 1)]
    first_row, *middle_rows, last_row = rows_of(
        QUERIES["extend_fiscal_calendar"](spark, worked)
    )
    assert first_row == (date(2025, 4, 1), "FY26", "Q1", 1, 14, "Tuesday", 0)
    assert last_row == (date(2026, 3, 31), "FY26", "Q4", 12, 14, "Tuesday", 0)
    assert len(middle_rows) == 362


def test_date_filter_is_applied_before_shuffle_and_respects_corrections(spark, worked):
    def query_units_sold(day: date):
        return QUERIES["units_sold"](spark, worked, day, day)

    assert rows_of(query_units_sold(date(2025, 12, 1))) == []
    assert rows_of(query_units_sold(DAY_ONE)) == [(DAY_ONE, "GT", 2.0)]
    assert rows_of(query_units_sold(DAY_TWO)) == [(DAY_TWO, "GT", 1.0)]
    filter_pattern = rf"txn_id#\d+ >= E.*txn_id#\d+ <= E.*ingest_date#\d+ >= {LATE}"
    assert re.search(
        rf"(?s)Exchange hashpartitioning\(txn_id.*{filter_pattern}.*FileScan",
        get_physical_plan(query_units_sold(LATE)),
    )
    monthly_df = QUERIES["cold_chain_excursion"](spark, worked, JANUARY, JANUARY)
    assert re.search(
        r"reading_ts#\d+ >= 2025-12-31.*reading_ts#\d+ < 2026-02-02",
        get_physical_plan(monthly_df),
    )


def test_cli_queries_published_marts_and_landed_files(spark, worked, tmp_path, capsys):
    marts_dir = str(tmp_path / "marts")
    landing_dir = str(tmp_path / "zone")
    QUERIES["published_mart_report"](spark, worked, marts_dir)
    assert (
        main(["report", marts_dir, "--only", "gross_sales", "--end", str(DAY_ONE)]) == 0
    )
    assert re.findall(r"[\d.]+ *\|\n", capsys.readouterr().out.replace(" ", "")) == [
        "140.0|\n"
    ]

    assert main(["land", worked, landing_dir]) == 0
    views = ("pos", "telemetry", "wms", "outlet_cdc", "product_cdc", "order_cdc")
    count_subqueries = ", ".join(f"(SELECT count(*) FROM stg_{view})" for view in views)
    assert (
        main(
            ["sql-landing", landing_dir, f"SELECT array({count_subqueries}) AS counts"]
        )
        == 0
    )
    assert "[8, 6, 3, 1, 3, 3]" in capsys.readouterr().out


def test_lookup_load_report_and_extract_summary(spark, worked, tmp_path):
    zone = LandingZone(spark, str(tmp_path / "zone"))
    for table in (*tables.LOOKUPS, tables.MANIFEST):
        zone.land(table, table.read(spark, worked))
    assert [
        row[1:]
        for row in rows_of(load_lookups(spark, zone.root, str(tmp_path / "out")))[:5]
    ] == [
        *(
            ("carrier_id", 1, 0, 1, 2),
            ("carrier_name", 1, 0, 1, 5),
            ("rate_per_km", 1, 0, 1, None),
        ),
        *(("sla_hours", 1, 0, 1, None), ("transport_mode", 1, 1, 0, 0)),
    ]
    summary_df = summarise_daily_extracts(
        tables.read_tables(spark, worked, tables.PRODUCT_LOG)
    )
    assert rows_of(summary_df) == [("product_master", DAY_ONE, 3, 0, 3, 0, 2, 3)]


def test_elasticity_and_volume_anomalies(spark, tmp_path):
    # Quadrupling the price halves the quantity sold. One Monday has 32 sales lines; all other days have one.
    price_points = [
        {"unit_price": 1.0, "quantity_units": 4},
        {"unit_price": 4.0, "quantity_units": 2},
    ]
    sale_dates = [DAY_ONE + timedelta(offset) for offset in (*range(21), *[7] * 31)]
    sales = [
        price_points[i % 2] | {"event_ts": f"{day}T06:00:00Z"}
        for i, day in enumerate(sale_dates)
    ]
    data_dir = write_input_tables(spark, tmp_path, {tables.POS: sales})
    assert_rows_match(
        QUERIES["price_elasticity"](spark, data_dir), [("S1", 52, -0.5, log(4))]
    )
    assert_rows_match(
        QUERIES["sales_volume_anomalies"](spark, data_dir),
        [("GT", date(2026, 1, 12), 32, 1.0, 31.0)],
    )


def test_basket_affinity_excludes_pairs_below_minimum_support(spark, tmp_path):
    baskets = [("a", "b")] * 6 + [("c", "d")] * 5 + [("e",)] * 9990
    sales = [
        {"basket_id": str(basket_id), "sku_code": sku}
        for basket_id, skus in enumerate(baskets)
        for sku in skus
    ]
    result_df = QUERIES["basket_affinity"](
        spark, write_input_tables(spark, tmp_path, {tables.POS: sales})
    )
    assert_rows_match(result_df, [("a", "b", 6, 6, 6, 10_001 / 6)])


def test_sensor_outage_reduces_coverage_and_isolated_readings_do_not_mask_active_trip(
    spark, tmp_path
):
    times = [f"{minute // 60:02d}:{minute % 60:02d}" for minute in range(0, 361, 10)]
    readings = [
        make_reading(time, None if "01:00" < time < "05:00" else 4.0) for time in times
    ]
    readings += [
        make_reading(time, None, device_id="D2", vehicle_registration="V2")
        for time in ("02:00", "02:10")
    ]
    rows_by_table = {
        tables.ORDER_LOG: ROWS[tables.ORDER_LOG][:1],
        tables.SCANS: [make_scan_event("N1", "DISPATCH", "09:00")],
    }
    data_dir = write_input_tables(
        spark, tmp_path, rows_by_table | {tables.TELEMETRY: readings}
    )
    expected_coverage = [
        ("V1", JANUARY, 21_600, 1, 14_400, 100 / 3),
        ("V2", JANUARY, 600, 1, 600, 0.0),
    ]
    assert_rows_match(QUERIES["telemetry_coverage"](spark, data_dir), expected_coverage)
    assignments_df = QUERIES["dispatch_assignment_trips"](spark, data_dir)
    assert rows_of(assignments_df, "assignment", "vehicle_registration") == [
        ("UNDER_WAY", "V1")
    ]
