from datetime import UTC, date, datetime

from larder.masters import audit, history, orders
from larder.operators.changelog import current_state
from larder.sources.tables import ORDER_LOG, OUTLET_LOG, PRODUCT_LOG
from tests.support import DAY_ONE, rows_of, make_raw_table


def make_cdc_record(key: str, day: int, op: str | None = "U", **columns) -> dict:
    keys = dict.fromkeys(("outlet_code", "sku_code", "order_number"), key)
    return keys | {"__op": op, "__op_ts": f"2026-01-{day:02d}T00:00:00Z"} | columns


def january_timestamp(day: int) -> datetime:
    return datetime(2026, 1, day, tzinfo=UTC)


def test_latest_change_determines_whether_key_is_active(spark):
    cdc_df = make_raw_table(
        spark,
        OUTLET_LOG,
        *(make_cdc_record("deleted", 1, "I"), make_cdc_record("deleted", 2, "D")),
        *(make_cdc_record("unknown", 1, "I"), make_cdc_record("unknown", 2, None)),
        *(
            make_cdc_record("revived", 3, city="back"),
            make_cdc_record("revived", 2, "D"),
        ),
        *(
            make_cdc_record("tied", 1, city="first"),
            make_cdc_record("tied", 1, city=None),
        ),
        make_cdc_record("zoned", 1, city="later"),
        make_cdc_record("zoned", 1, city="earlier")
        | {"__op_ts": "2026-01-01T05:00:00+05:30"},
    )
    result = current_state(cdc_df.union(cdc_df), ["outlet_code"])
    assert rows_of(result, "outlet_code", "city") == [
        ("revived", "back"),
        ("tied", None),
        ("zoned", "later"),
    ]


def test_delete_with_stale_timestamp_applies_only_when_ordered_by_sequence(spark):
    cdc_df = make_raw_table(
        spark,
        ORDER_LOG,
        make_cdc_record("N", 1, "I"),
        make_cdc_record("N", 2, order_status="PICKED"),
        make_cdc_record("N", 1, "D"),
    )
    assert rows_of(current_state(cdc_df, ["order_number"]), "__seq") == [(2,)]
    assert current_state(cdc_df, ["order_number"], by_time=False).isEmpty()
    assert rows_of(orders.find_missed_deletes(cdc_df)) == [
        ("N", 3, DAY_ONE, 2, "PICKED", None)
    ]


def test_delete_leaves_gap_in_version_history(spark):
    cdc_df = make_raw_table(
        spark,
        OUTLET_LOG,
        make_cdc_record("O", 1),
        make_cdc_record("O", 2),
        make_cdc_record("O", 2, "D"),
        make_cdc_record("O", 4),
    )
    assert rows_of(
        history.version_history(cdc_df, "outlet_code"),
        "valid_from",
        "valid_to",
        "is_current",
    ) == [
        (january_timestamp(1), january_timestamp(2), False),
        (january_timestamp(4), None, True),
    ]


def test_price_period_ends_only_on_price_change_or_delete(spark):
    cdc_df = make_raw_table(
        spark,
        PRODUCT_LOG,
        make_cdc_record("S", 1, mrp=5.0),
        make_cdc_record("S", 2, mrp=5.0, brand="renamed"),
        *(
            make_cdc_record("S", 3),
            make_cdc_record("S", 4),
            make_cdc_record("S", 5, "D"),
            make_cdc_record("S", 6),
        ),
    )
    assert rows_of(history.price_history(cdc_df)) == [
        ("S", january_timestamp(1), january_timestamp(3), 5.0, None, 2),
        ("S", january_timestamp(3), january_timestamp(5), None, None, 2),
        ("S", january_timestamp(6), None, None, None, 1),
    ]


def test_status_duration_starts_at_first_record_with_that_status(spark):
    statuses = [
        (1, "CREATED"),
        (2, "CREATED"),
        (2, None),
        (3, "PICKED"),
        (3, "DISPATCHED"),
    ]
    cdc_df = make_raw_table(
        spark,
        ORDER_LOG,
        *[make_cdc_record("N", day, order_status=status) for day, status in statuses],
    )
    assert rows_of(orders.status_durations(cdc_df.union(cdc_df))) == [
        ("CREATED", "PICKED", 1, 172800.0, 172800.0, 172800),
        ("PICKED", "DISPATCHED", 1, 0.0, 0.0, 0),
    ]


def test_audit_counts_ordering_anomalies_and_returns_zeros_for_empty_log(spark):
    cdc_df = make_raw_table(
        spark,
        ORDER_LOG,
        *(
            make_cdc_record("late", 1, "I", extract_date=date(2026, 2, 1)),
            make_cdc_record("late", 2),
        ),
        *(make_cdc_record("backdated", 2), make_cdc_record("backdated", 1)),
        *(
            make_cdc_record("tied", 1, "I"),
            make_cdc_record("tied", 1, "D"),
            make_cdc_record("tied", 1, "D") | {"__seq": 6},
        ),
    )
    assert rows_of(
        audit.change_log_audit(
            {ORDER_LOG: cdc_df, OUTLET_LOG: make_raw_table(spark, OUTLET_LOG)}
        )
    ) == [
        ("outlet_master", 0, 0, 0, 0, 0, 0, 0, 0),
        ("sales_order_header", 7, 6, 3, 1, 1, 1, 2, 1),
    ]
