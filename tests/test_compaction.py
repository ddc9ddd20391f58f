import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from larder.plans import compaction
from larder.plans.compaction import compact_pos
from larder.session import session_settings
from larder.sources.landing import read_feed
from larder.sources.tables import POS
from tests.support import (
    assert_results_equal,
    changed_folders,
    file_states,
    rows_of,
    rows_per_writing_task,
    make_raw_table,
)

QUIET, STEADY, BUSY = (date(2026, 1, day) for day in (1, 2, 3))


@pytest.fixture
def raw(spark):
    """Build skewed POS data in which a third of the ``BUSY`` partition's rows are duplicates of one line."""
    txn_ids = [f"T{number:04d}" for number in range(800)] + ["T0400"] * 400
    random.Random(1).shuffle(txn_ids)
    skewed_rows = [{"txn_id": txn_id, "ingest_date": BUSY} for txn_id in txn_ids]
    return make_raw_table(
        spark,
        POS,
        *skewed_rows,
        *[{"txn_id": None, "ingest_date": QUIET}] * 2,
        {"ingest_date": STEADY},
    )


@pytest.fixture
def source(raw, tmp_path) -> str:
    raw.coalesce(1).write.option("maxRecordsPerFile", 50).partitionBy(
        "ingest_date"
    ).parquet(str(tmp_path / "landed"))
    return str(tmp_path / "landed")


def keys_per_file(partition_dir: Path) -> list[list[str]]:
    return sorted(
        pq.read_table(file, columns=["txn_id"])["txn_id"].to_pylist()
        for file in partition_dir.glob("*.parquet")
    )


def test_compacts_each_small_partition_into_one_sorted_file(
    spark, raw, source, tmp_path
):
    source_before = file_states(source)
    report = compact_pos(spark, source, str(tmp_path / "compact"))
    assert rows_of(report) == [
        (QUIET, 1, 1, 2, 1),
        (STEADY, 1, 1, 1, 1),
        (BUSY, 24, 1, 1200, 800),
    ]
    (keys,) = keys_per_file(tmp_path / "compact" / f"ingest_date={BUSY}")
    assert keys == sorted(keys)
    assert_results_equal(read_feed(spark, str(tmp_path / "compact"), POS.schema), raw)
    assert file_states(source) == source_before


def test_many_small_partitions_respect_rows_per_task_limit(spark, tmp_path):
    days = [
        QUIET + timedelta(days=n)
        for n in range(4 * spark.sparkContext.defaultParallelism)
    ]
    raw = make_raw_table(
        spark, POS, *[{"ingest_date": day} for day in (None, *days)] * 5
    )
    raw.coalesce(1).write.partitionBy("ingest_date").parquet(str(tmp_path / "landed"))
    with session_settings(spark, {"spark.larder.rowsPerTask": "12"}):
        report = compact_pos(spark, str(tmp_path / "landed"), str(tmp_path / "compact"))
    assert max(rows_per_writing_task(tmp_path / "compact")) <= 12
    assert rows_of(report) == [(day, 1, 1, 5, 5) for day in days]
    assert_results_equal(read_feed(spark, str(tmp_path / "compact"), POS.schema), raw)


def test_splits_large_partitions_into_balanced_key_ranges_despite_skew(
    spark, raw, source, tmp_path
):
    compact_pos(
        spark, source, str(tmp_path / "compact"), file_bytes=20_000, wave_bytes=20_000
    )
    file_keys = keys_per_file(tmp_path / "compact" / f"ingest_date={BUSY}")
    keys_in_file_order = [key for keys in file_keys for key in keys]
    assert keys_in_file_order == sorted(keys_in_file_order)
    assert max(map(len, file_keys)) < 400
    assert_results_equal(read_feed(spark, str(tmp_path / "compact"), POS.schema), raw)


def test_rerun_rewrites_only_incomplete_and_appended_partitions(
    spark, raw, source, tmp_path
):
    target = tmp_path / "compact"
    compact_pos(spark, source, str(target))
    before = file_states(target)
    # Simulate a partially written Parquet file.
    next(target.glob(f"ingest_date={QUIET}/*.parquet")).write_bytes(b"PAR1")
    late_df = make_raw_table(spark, POS, {"txn_id": "late", "ingest_date": STEADY})
    late_df.write.mode("append").partitionBy("ingest_date").parquet(source)

    compact_pos(spark, source, str(target))
    assert changed_folders(before, target) == {
        f"ingest_date={QUIET}",
        f"ingest_date={STEADY}",
    }
    assert_results_equal(read_feed(spark, str(target), POS.schema), raw.union(late_df))


def test_missing_rows_fail_verification(spark, source, tmp_path, monkeypatch):
    monkeypatch.setattr(
        compaction, "_clustered", lambda df, *_: [df.where("txn_id != 'T0007'")]
    )
    with pytest.raises(compaction.CompactionError, match=f"{QUIET}, {BUSY}"):
        compact_pos(spark, source, str(tmp_path / "compact"))


def test_rejects_target_inside_source_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="apart"):
        compact_pos(spark, str(tmp_path), f"file://{tmp_path}/inside")
