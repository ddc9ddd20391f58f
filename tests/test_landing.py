"""Tests for the landing zone and its audit. All corrupt and unexpected files are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from larder.plans import intake
from larder.sales.lines import conform_pos
from larder.sources.csv_files import export_csv, read_lookup_csv
from larder.sources.inventory import audit_files
from larder.sources.landing import LandingZone, read_feed
from larder.sources.publish import publish_table, read_published
from larder.sources.tables import (
    CARRIERS,
    MANIFEST,
    POS,
    SCANS,
    TELEMETRY,
    MissingInputError,
)
from tests.support import (
    assert_results_equal,
    file_states,
    make_df,
    rows_of,
    make_raw_table,
)

OLD_DAY = date(2025, 9, 30)
NEW_DAY = date(2025, 10, 1)


@pytest.fixture
def pos(spark):
    legacy_row = {"ingest_date": OLD_DAY, "qty": 3, "quantity_units": None, "uom": None}
    return make_raw_table(
        spark, POS, legacy_row, {"ingest_date": NEW_DAY, "loyalty_id": "M1"}
    )


@pytest.fixture
def zone(spark, pos, tmp_path) -> LandingZone:
    """Return a valid landing zone with six days of scans, at a path that requires URI escaping."""
    zone = LandingZone(spark, str(tmp_path / "zone é 100%+"))
    scans_df = make_raw_table(
        spark, SCANS, *[{"dt": date(2026, 1, day)} for day in range(1, 7)]
    )
    intake.land_tables(
        zone,
        {POS: pos, TELEMETRY: make_raw_table(spark, TELEMETRY, {}), SCANS: scans_df},
    )
    return zone


def get_single_partition_file(zone: LandingZone, table, day: date) -> Path:
    (file,) = Path(zone.folder(table), f"{table.partition_column}={day}").glob(
        "*.parquet"
    )
    return file


def test_pos_files_use_schema_for_their_date_and_merge_on_read(spark, zone, pos):
    old_columns, new_columns = (
        set(pq.read_schema(get_single_partition_file(zone, POS, day)).names)
        for day in (OLD_DAY, NEW_DAY)
    )
    assert (old_columns - new_columns, new_columns - old_columns) == (
        {"qty"},
        {"quantity_units", "uom", "loyalty_id"},
    )
    assert "ingest_date" not in old_columns | new_columns
    assert (
        pq.read_metadata(get_single_partition_file(zone, POS, NEW_DAY))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )
    assert_results_equal(zone.read(POS), pos)
    assert_results_equal(read_feed(spark, zone.folder(POS)).select(*pos.columns), pos)


def test_read_handles_column_type_drift(zone):
    partition_dir = get_single_partition_file(zone, POS, NEW_DAY).parent
    variants = {
        "inferred [1]*.parquet": {
            "txn_id": ["inferred"],
            "quantity_units": [1.5],
            "uom": pa.nulls(1),
        },
        "as text.parquet": {
            "txn_id": [7, 8],
            "quantity_units": ["2", "n/a"],
            "unit_price": ["0.5", ""],
        },
        "encoded.parquet": {
            "txn_id": pa.array(["encoded"]).dictionary_encode(),
            "extra": pa.array([1], pa.uint8()),
        },
    }
    for name, columns in variants.items():
        pq.write_table(pa.table(columns), partition_dir / name)
    staged_df = conform_pos(zone.read(POS, audit_files(zone.files())))
    assert rows_of(
        staged_df, "txn_id", "quantity", "uom", "unit_price", "ingest_date"
    ) == [
        ("7", 2.0, "EA", 0.5, NEW_DAY),
        ("8", None, "EA", None, NEW_DAY),
        ("T1", 3.0, "EA", 10.0, OLD_DAY),
        ("T2", 1.0, "EA", 10.0, NEW_DAY),
        ("encoded", None, "EA", None, NEW_DAY),
        ("inferred", 1.5, "EA", None, NEW_DAY),
    ]


def test_subsequent_load_appends_files_and_manifest_rows_without_masking_corruption(
    zone, pos
):
    get_single_partition_file(zone, POS, OLD_DAY).write_bytes(b"")
    intake.land_tables(zone, {POS: pos.union(pos).where(pos.ingest_date == NEW_DAY)})
    assert zone.read(POS).where(f"ingest_date = '{NEW_DAY}'").count() == 3
    manifest_df = zone.read(MANIFEST).where(f"feed = '{POS.name}' AND bytes > 0")
    assert rows_of(manifest_df, "partition_name", "file_count", "row_count") == [
        ("ingest_date=2025-09-30", 1, 1),
        ("ingest_date=2025-10-01", 1, 1),
        ("ingest_date=2025-10-01", 1, 2),
    ]


def test_audit_fails_only_invalid_partitions_and_readable_files_still_load(
    spark, zone, tmp_path
):
    files = {
        day: get_single_partition_file(zone, SCANS, date(2026, 1, day))
        for day in range(1, 7)
    }
    valid_bytes = files[1].read_bytes()
    files[2].write_bytes(valid_bytes[: len(valid_bytes) * 72 // 100])
    files[3].parent.rename(tmp_path / "never arrived")
    files[4].with_name("one more.parquet").write_bytes(valid_bytes)
    files[5].with_name("odd name #1+%20.parquet").write_bytes(b"")
    files[5].with_name("garbled.parquet").write_bytes(
        valid_bytes[:-900] + b"\xff" * 892 + valid_bytes[-8:]
    )
    files[6].with_name("notes.txt").write_text("not data")
    files[6].rename(files[6].with_name("_hidden.parquet"))
    zone_snapshot = file_states(zone.root)

    audit = intake.audit_landing_zone(spark, zone.root, str(tmp_path / "out"))
    scan_partitions_df = audit.partitions.where(f"feed = '{SCANS.name}'")
    assert [row[2:] for row in rows_of(scan_partitions_df)] == [
        ("PASS", 1, 1, False, 1, 1, 1),
        ("FAIL", 1, 0, True, 1, 1, 0),
        ("FAIL", 1, 0, False, 1, 0, 0),
        ("FAIL", 1, 2, False, 1, 2, 2),
        ("FAIL", 1, 1, True, 1, 3, 1),
        ("PASS", 1, 1, False, 1, 1, 1),
    ]
    file_findings = rows_of(
        audit.findings.where("check_name LIKE 'parquet%'"),
        "check_name",
        "partition_name",
        "details",
    )
    assert [
        (check, partition[-2:], details.split(":")[0])
        for check, partition, details in file_findings
    ] == [
        ("parquet_readable", "02", files[2].name),
        ("parquet_readable", "05", "garbled.parquet"),
        ("parquet_readable", "05", "odd name #1+%20.parquet"),
    ]
    loaded_df = zone.read(SCANS, audit.inventory)
    assert [day.day for (day,) in rows_of(loaded_df, "dt")] == [1, 4, 4, 5, 6]
    assert file_states(zone.root) == zone_snapshot


def test_loads_readable_files_regardless_of_name(spark, zone, tmp_path):
    first_file, second_file = (
        get_single_partition_file(zone, SCANS, date(2026, 1, day)) for day in (1, 2)
    )
    copies_by_source = {
        first_file: ["_a.parquet", ".b.parquet", "c +%20.parquet"],
        second_file: ["retry/d.parquet", "_temporary/e.parquet"],
    }
    for source_path, copy_names in copies_by_source.items():
        for copy_path in map(source_path.parent.joinpath, copy_names):
            copy_path.parent.mkdir(exist_ok=True)
            copy_path.write_bytes(source_path.read_bytes())
    # Simulate a corrupt, zero-byte file.
    first_file.with_name("_broken.parquet").write_bytes(b"")

    report_df = intake.load_event_feeds(spark, zone.root, str(tmp_path / "out")).where(
        f"feed = '{SCANS.name}'"
    )
    assert rows_of(
        report_df.where("file_name NOT LIKE 'part-%'"),
        "file_name",
        "footer_rows",
        "loaded_rows",
    ) == [
        *((".b.parquet", 1, 1), ("_a.parquet", 1, 1), ("_broken.parquet", None, 0)),
        *(
            ("_temporary/e.parquet", 1, 0),
            ("c +%20.parquet", 1, 1),
            ("retry/d.parquet", 1, 1),
        ),
    ]
    loaded_df = read_published(spark, str(tmp_path / "out"), SCANS.name).drop(
        "relative_path"
    )
    assert [day.day for (day,) in rows_of(loaded_df, "dt")] == [
        1,
        1,
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
    ]
    assert loaded_df.distinct().count() == 6


def test_audit_raises_on_unreadable_feed_or_missing_manifest(spark, zone, tmp_path):
    get_single_partition_file(zone, TELEMETRY, date(2026, 1, 5)).write_bytes(b"PAR1")
    with pytest.raises(MissingInputError, match=TELEMETRY.name):
        intake.audit_landing_zone(spark, zone.root, str(tmp_path / "out"))
    assert (
        read_published(spark, str(tmp_path / "out"), "landing_findings")
        .where("status = 'FAIL'")
        .count()
        == 2
    )

    Path(zone.folder(MANIFEST)).rename(tmp_path / "mislaid")
    with pytest.raises(MissingInputError, match=MANIFEST.name):
        intake.audit_landing_zone(spark, zone.root, str(tmp_path / "out"))


def test_quarantine_finds_nested_files_and_copies_each_once(spark, zone, tmp_path):
    nested_file = Path(zone.folder(SCANS), "dt=2026-01-01", "retry", "part.parquet")
    nested_file.parent.mkdir()
    nested_file.write_bytes(b"half a file")
    zone_snapshot = file_states(zone.root)
    output_dir = tmp_path / "out"

    inventory_df = intake.quarantine_unreadable(
        spark, zone.root, SCANS, str(output_dir)
    )
    assert rows_of(inventory_df.groupBy("readable").count()) == [(False, 1), (True, 6)]
    quarantine_snapshot = file_states(output_dir / "quarantine")
    assert list(quarantine_snapshot) == [
        output_dir / "quarantine" / SCANS.name / "dt=2026-01-01/retry/part.parquet"
    ]
    assert next(iter(quarantine_snapshot)).read_bytes() == b"half a file"

    intake.quarantine_unreadable(spark, zone.root, SCANS, str(output_dir))
    assert (file_states(output_dir / "quarantine"), file_states(zone.root)) == (
        quarantine_snapshot,
        zone_snapshot,
    )


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    names = [
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "  padded ",
        " ",
        "\\",
    ]
    names += ['\\"', "₹ भंडार 😀", "#first", "null", "\ttab", "ends\n", "a,b", None]
    rows = [
        {"carrier_id": name, "carrier_name": name, "rate_per_km": 0.1 + 0.2}
        for name in names
    ] + [{}]
    carriers_df = make_raw_table(spark, CARRIERS, *rows)
    path = export_csv(
        carriers_df.union(make_raw_table(spark, CARRIERS, {"carrier_name": ""})),
        str(tmp_path),
        "carriers",
    )
    assert_results_equal(
        read_lookup_csv(spark, path, CARRIERS),
        make_raw_table(spark, CARRIERS, *rows, {}),
    )


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    file = tmp_path / "manifest.csv"
    file.write_bytes(
        b"\xef\xbb\xbfbytes,remark,row_count,file_count,partition,feed\r\n9,fine,2,1,dt=2026-01-05,f\r\n"
    )
    assert rows_of(read_lookup_csv(spark, str(file), MANIFEST)) == [
        ("f", "dt=2026-01-05", 1, 2, 9)
    ]
    assert dict(read_lookup_csv(spark, str(file)).dtypes)["row_count"] == "int"

    file.write_text("feed,partition\nf,p\n")
    with pytest.raises(ValueError, match="lacks the columns file_count"):
        read_lookup_csv(spark, str(file), MANIFEST)

    file.write_text("feed,partition,file_count,row_count,bytes\nf,p,1,many,9\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        rows_of(read_lookup_csv(spark, str(file), MANIFEST))


def test_publish_removes_stale_partitions(spark, tmp_path):
    for day in (OLD_DAY, NEW_DAY):
        published_df = publish_table(
            make_df(spark, "business_date date, n int", [(day, 1)]),
            "sales_lines",
            str(tmp_path),
        )
    assert rows_of(published_df) == [(NEW_DAY, 1)]


def test_publish_and_export_do_not_overwrite_non_spark_files(spark, tmp_path):
    (tmp_path / "sales_daily").mkdir()
    for name in ("sales_daily/budget.xlsx", "report.csv"):
        (tmp_path / name).write_text("someone's work")
    output_snapshot = file_states(tmp_path)
    with pytest.raises(FileExistsError, match="budget.xlsx"):
        publish_table(spark.range(1), "sales_daily", str(tmp_path))
    with pytest.raises(FileExistsError, match="report.csv"):
        export_csv(spark.range(1), str(tmp_path), "report")
    assert file_states(tmp_path) == output_snapshot
