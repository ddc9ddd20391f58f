from datetime import date, datetime

from larder.quality.findings import check_incomplete_orders
from larder.sources.tables import ORDER_LOG, PRODUCT_LOG, SCANS, WAREHOUSES
from larder.warehouse import cycles, fulfilment, queries, sql, stages, traceability
from tests.support import assert_percentiles, make_df, rows_of, run_sql, make_raw_table


def make_scan_event(
    order_number: str | None,
    event_type: str | None,
    time: str = "10:00:00",
    **overrides,
) -> dict:
    return {
        "order_number": order_number,
        "event_type": event_type,
        "event_ts": f"2026-01-05 {time}",
        **overrides,
    }


VISIT_SCANS = (
    *(
        make_scan_event("quick", "RECEIVE", "10:00:59"),
        make_scan_event("quick", "DISPATCH", "10:01:00"),
    ),
    *(make_scan_event(None, "RECEIVE"), make_scan_event(None, "DISPATCH")),
    *(
        make_scan_event("twice", "RECEIVE", "09:00:00"),
        make_scan_event("twice", "RECEIVE"),
        make_scan_event("twice", "DISPATCH", "11:00:00"),
    ),
    *(
        make_scan_event("inverted", "RECEIVE", "10:00:30"),
        make_scan_event("inverted", "DISPATCH", "10:00:10"),
    ),
    *(
        make_scan_event("split", "RECEIVE"),
        make_scan_event("split", "DISPATCH", warehouse_code=None),
    ),
    *(
        make_scan_event("lower case", "RECEIVE"),
        make_scan_event("lower case", "dispatch"),
    ),
    make_scan_event("left only", "DISPATCH"),
    make_scan_event("untyped", None),
)


def test_cycle_spans_first_receipt_to_last_dispatch_per_warehouse(spark):
    result_df = cycles.order_cycles(make_raw_table(spark, SCANS, *VISIT_SCANS))
    assert rows_of(result_df, "order_number", "cycle_minutes") == [
        ("quick", 1),
        ("twice", 120),
        (None, 0),
    ]


def test_cycle_exclusions_assigns_one_outcome_per_order_and_warehouse(spark):
    result_df = cycles.cycle_exclusions(make_raw_table(spark, SCANS, *VISIT_SCANS))
    assert rows_of(result_df) == [
        ("W1", "COMPLETE", 3, 37.5),
        *[
            ("W1", outcome, 1, 12.5)
            for outcome in ("INVERTED", "NEITHER", "NO_DISPATCH", "NO_RECEIVE", "SPLIT")
        ],
        (None, "SPLIT", 1, 100.0),
    ]


def test_split_inverted_and_untyped_orders_do_not_count_as_incomplete(spark):
    assert rows_of(
        check_incomplete_orders(make_raw_table(spark, SCANS, *VISIT_SCANS)),
        "status",
        "actual",
    ) == [("WARNING", 2)]


def test_open_order_interval_includes_receipt_and_excludes_dispatch(spark):
    assert rows_of(
        cycles.open_orders(
            cycles.order_cycles(make_raw_table(spark, SCANS, *VISIT_SCANS))
        )
    ) == [
        ("W1", datetime(2026, 1, 5, 9), 1, 0),
        ("W1", datetime(2026, 1, 5, 10), 1, 3600),
    ]


def test_median_is_interpolated_for_even_row_count(spark):
    cycles_df = make_df(
        spark,
        "warehouse_code string, cycle_minutes long",
        [("W9", minutes) for minutes in (1, 2, 3, 10)],
    )
    assert rows_of(
        cycles.cycle_summary(cycles_df, make_raw_table(spark, WAREHOUSES))
    ) == [("W9", None, 4, 2.5, 4.0)]


def test_missing_stage_is_reported_and_excluded_from_dwell_times(spark):
    scans_df = make_raw_table(
        spark,
        SCANS,
        make_scan_event("N", "RECEIVE"),
        make_scan_event("N", "PICK", "10:05:00"),
        make_scan_event("N", "PACK", "10:05:30"),
    )
    assert rows_of(stages.stage_dwell_times(scans_df)) == [
        ("W1", "PICK", "PACK", 1, 30.0, 30.0, 30.0)
    ]
    assert rows_of(stages.missing_scan_rates(scans_df), "stage", "missing_pct") == [
        ("PICK", 0.0),
        ("PUTAWAY", 100.0),
        ("RECEIVE", 0.0),
    ]


def test_order_scan_reconciliation_reports_all_four_mismatch_types(spark):
    changelog_df = make_raw_table(
        spark,
        ORDER_LOG,
        {"order_number": "agreed", "order_status": "DELIVERED"},
        {"order_number": "behind"},
        {"order_number": "deleted", "order_status": "DISPATCHED", "__op": "D"},
        {"order_number": "forgotten", "order_status": "DISPATCHED", "__op": None},
        {"order_number": "paper", "order_status": "DISPATCHED"},
    )
    dispatched_orders = ("agreed", "behind", "deleted", "stray", None)
    scans_df = make_raw_table(
        spark,
        SCANS,
        *[
            make_scan_event(order_number, "DISPATCH")
            for order_number in dispatched_orders
        ],
    )
    assert rows_of(
        fulfilment.order_scan_reconciliation(changelog_df, scans_df).drop(
            "last_scan_ts"
        )
    ) == [
        ("behind", "STATUS_BEHIND", None, 1),
        ("deleted", "DELETED_BUT_SCANNED", None, 1),
        ("paper", "NO_DISPATCH_SCAN", "DISPATCHED", 0),
        ("stray", "NOT_BOOKED", None, 1),
    ]


def test_recall_propagates_through_shared_pallets_and_ignores_null_pallet_ids(spark):
    placements = [
        ("L1", "P1", "bad"),
        ("L2", "P1", "S"),
        ("L2", "P2", "S"),
        ("L3", "P2", "S"),
    ]
    placements += [("L3", None, "S"), ("L4", None, "S")]
    scans_df = make_raw_table(
        spark,
        SCANS,
        *[dict(zip(("batch_id", "pallet_id", "sku_code"), row)) for row in placements],
    )
    products_df = make_raw_table(
        spark, PRODUCT_LOG, {"sku_code": "bad", "status": "RECALLED"}, {"sku_code": "S"}
    )
    assert rows_of(traceability.recall_trace(scans_df, products_df)) == [
        ("L1", 0, 1),
        ("L2", 1, 1),
        ("L3", 2, 1),
    ]
    assert rows_of(traceability.batch_contact_groups(scans_df))[2:] == [
        ("L3", "L1", 3),
        ("L4", "L4", 1),
    ]


def test_approx_cycle_percentiles_return_observed_values_for_small_input(spark):
    result_df = cycles.approx_cycle_percentiles(
        cycles.order_cycles(make_raw_table(spark, SCANS, *VISIT_SCANS))
    )
    assert rows_of(result_df) == [(date(2026, 1, 1), "W1", 3, 1, 120, 120)]


def test_approx_cycle_percentiles_have_expected_rank(spark, large_data):
    exact_sql = f"""
    SELECT date_trunc('month', dispatch_ts)::DATE, warehouse_code, count(*), list(cycle_minutes)
    FROM ({sql.ORDER_CYCLES_SQL}) GROUP BY 1, 2
    """
    approx_rows = rows_of(queries.approx_cycle_percentiles(spark, large_data))
    for approx_row, exact_row in zip(
        approx_rows, rows_of(run_sql(exact_sql, large_data)), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        assert_percentiles(exact_row[3], dict(zip((0.5, 0.9, 0.99), approx_row[3:])))
