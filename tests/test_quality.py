from datetime import date

import pytest

from larder.quality import findings, integrity, manifest, profiles
from larder.sales.lines import clean_pos
from larder.sources.tables import (
    ALL_TABLES,
    MANIFEST,
    OUTLET_LOG,
    POS,
    PRODUCT_LOG,
    SCANS,
)
from tests.support import make_df, rows_of, make_raw_table


def build_input_tables(spark, rows_by_table):
    return {
        table: make_raw_table(spark, table, *rows_by_table.get(table, ()))
        for table in ALL_TABLES
    }


def test_row_with_null_key_column_counts_as_duplicate(spark):
    raw_df = make_raw_table(
        spark, POS, {"txn_id": "T"}, {"txn_id": "T"}, {"txn_id": None}
    )
    for clean_df in (None, clean_pos(raw_df)):
        assert rows_of(
            findings.check_duplicate_keys(raw_df, clean_df),
            "status",
            "expected",
            "actual",
        ) == [("WARNING", 0, 2)]


def test_check_passes_on_empty_input(spark):
    finding_df = findings.check_unresolved_uom(make_df(spark, "unresolved_uom int", []))
    assert rows_of(finding_df, "partition_name", "status", "actual") == [
        ("ALL", "PASS", 0)
    ]


def test_partition_row_counts_are_compared_with_summed_manifest_loads(spark):
    feeds = {
        SCANS: make_raw_table(
            spark, SCANS, *[{"dt": date(2026, 1, day)} for day in (1, 1, 2, 3, 3, 5)]
        )
    }
    loads = [(1, 1), (1, 1), (2, 2), (3, 1), (4, 7), (6, 0)]
    manifest_df = make_raw_table(
        spark,
        MANIFEST,
        *[
            {
                "feed": SCANS.name,
                "partition_name": f"dt=2026-01-0{day}",
                "row_count": count,
            }
            for day, count in loads
        ],
    )
    assert rows_of(
        manifest.find_partition_discrepancies(manifest_df, feeds).drop("feed")
    ) == [
        ("dt=2026-01-02", "SHORT", 2, 1),
        ("dt=2026-01-03", "SURPLUS", 1, 2),
        ("dt=2026-01-04", "MISSING", 7, 0),
        ("dt=2026-01-05", "UNLISTED", None, 1),
    ]
    completeness_df = manifest.partition_completeness(
        manifest.check_partition_rows(manifest_df, feeds)
    )
    assert rows_of(completeness_df) == [(SCANS.name, 5, 2, 40.0)]


def test_drift_compares_with_previous_non_empty_partition(spark):
    uom_by_day = {1: None, 4: "", 5: "EA", 9: None}
    raw_df = make_raw_table(
        spark,
        POS,
        *[
            {"ingest_date": date(2026, 1, day), "uom": uom}
            for day, uom in uom_by_day.items()
        ],
    )
    profile_df = profiles.null_profile({POS: raw_df}).where("column_name = 'uom'")
    assert [row[-1] for row in rows_of(profile_df)] == [
        "NONE",
        "APPEARED",
        "NONE",
        "VANISHED",
    ]


def test_late_arrival_profile_uses_local_sale_date_and_skips_null_timestamps(spark):
    timestamps = (
        "2026-01-05T18:30:00Z",
        "2026-01-04T18:30:00Z",
        "2026-01-04T18:29:59Z",
        "2026-01-04T00:00:00Z",
        None,
    )
    raw_df = make_raw_table(spark, POS, *[{"event_ts": ts} for ts in timestamps])
    profile_df = profiles.late_arrival_profile({POS: raw_df})
    assert rows_of(profile_df.drop("feed")) == [
        (-1, 1, 25.0),
        (0, 1, 50.0),
        (1, 2, 100.0),
    ]


def test_orphan_keys_are_classified_as_null_unknown_or_deleted(spark):
    inputs = build_input_tables(
        spark,
        {
            POS: [
                {"outlet_code": code}
                for code in ("open", "closed", "closed", "OPEN", None)
            ],
            OUTLET_LOG: [
                {"outlet_code": "open"},
                {"outlet_code": "closed"},
                {"outlet_code": "closed", "__op": "D"},
            ],
            PRODUCT_LOG: [{"sku_code": "S1"}],
        },
    )
    assert rows_of(
        integrity.find_orphan_keys(inputs), "code", "problem", "row_count"
    ) == [
        ("OPEN", "UNKNOWN", 1),
        ("closed", "DELETED", 2),
        (None, "NULL_KEY", 1),
    ]


def test_malformed_timestamp_error_reports_column_and_sample_value(spark):
    # The invalid timestamp is synthetic test data.
    inputs = build_input_tables(
        spark, {POS: [{"event_ts": None}], SCANS: [{"event_ts": "2026-02-30 10:00:00"}]}
    )
    with pytest.raises(
        integrity.MalformedTimeError,
        match="1 in wms_scan_events.event_ts, such as '2026-02-30",
    ):
        integrity.require_valid_times(inputs)
