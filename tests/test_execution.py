"""Tests for execution properties that matter on a large cluster: scans, shuffles, skew and scratch space."""

import re
from contextlib import ExitStack
from datetime import date, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from larder.coldchain.queries import read_trip_outcomes
from larder.operators.combine import join_per_key
from larder.plans.backfill import load_telemetry_partitions
from larder.plans.incremental import refresh_sales
from larder.quality.queries import check_null_temperature
from larder.reporting import analyst
from larder.reporting.queries import sales_trend
from larder.sales.queries import read_lines_in_eaches
from larder.session import materialize, session_settings, shared_root, tasks_sized_for
from larder.sources.landing import LandingZone
from larder.sources.publish import publish_table
from larder.sources.tables import CONVERSIONS, POS, TELEMETRY
from larder.warehouse.queries import read_cycles
from tests.support import (
    assert_results_equal,
    make_df,
    get_physical_plan,
    rows_per_writing_task,
    make_raw_table,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_TASKS = {
    "spark.larder.rowsPerTask": "40",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
}


def test_deduplication_prunes_columns_and_applies_group_limit_before_shuffle(
    spark, tiny_data
):
    plan = get_physical_plan(sales_trend(spark, tiny_data))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert set(re.findall(r"(\w+)#", scanned_columns)) == {
        *("txn_id", "txn_line_no", "ingest_date", "source_file"),
        *("event_ts", "qty", "quantity_units", "unit_price"),
    }
    assert re.search(
        r"Exchange hashpartitioning\(txn_id.*\n.*WindowGroupLimit.*Partial", plan
    )


@pytest.mark.parametrize(
    ("query", "pushed", "shuffles"),
    [
        (read_cycles, "In(event_type, [DISPATCH,RECEIVE])", 1),
        (read_trip_outcomes, "IsNotNull(temp_value)", 1),
        (check_null_temperature, "IsNull(temp_value)", 2),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, tiny_data, query, pushed, shuffles):
    plan = get_physical_plan(query(spark, tiny_data))
    assert f"PushedFilters: [{pushed}]" in plan
    assert plan.count("Exchange") == shuffles


def test_lookup_join_respects_broadcast_threshold(spark, tiny_data):
    assert "BroadcastHashJoin" in get_physical_plan(
        read_lines_in_eaches(spark, tiny_data)
    )
    with session_settings(spark, NO_BROADCAST):
        assert "Broadcast" not in get_physical_plan(
            read_lines_in_eaches(spark, tiny_data)
        )


def test_join_to_per_key_aggregate_splits_skewed_partition(spark):
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    with session_settings(spark, NO_BROADCAST | skew_join_settings):
        df = spark.range(0, 90_000, 1, 8).withColumn(
            "key", when(col("id") % 3 > 0, col("id"))
        )
        joined_df = join_per_key(df, df.groupBy("key").count(), ["key"]).agg(
            F.sum(col("id") * col("count"))
        )
        joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_date_range_filter_prunes_sales_fact_partitions(spark, tmp_path):
    days = [date(2026, 1, day) for day in (1, 2, 3)]
    sales_df = make_df(spark, "business_date date, n int", [(day, 1) for day in days])
    filtered_df = analyst.filter_date_range(
        publish_table(sales_df, "sales_lines", str(tmp_path)),
        "business_date",
        days[1],
        None,
    )
    assert re.search(
        r"PartitionFilters: \[.*>= 2026-01-02", get_physical_plan(filtered_df)
    )


def test_caller_settings_override_recommended_defaults(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"


def test_materialize_writes_to_shared_directory(spark):
    (file,) = materialize(spark.range(0, 1, 1, 1), "example").inputFiles()
    assert shared_root(spark).removeprefix("file:") in file


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert shared_root(configured_session) == "hdfs:///scratch"


@pytest.fixture
def arrival_dates(spark) -> list[date]:
    """Return one arrival date per row, with enough rows for four small tasks per core."""
    return [
        date(2026, 1, 1) + timedelta(days=n)
        for n in range(8 * spark.sparkContext.defaultParallelism)
    ] * 20


def assert_written_by_many_tasks(spark, output_dir, row_count: int) -> None:
    task_row_counts = rows_per_writing_task(output_dir)
    assert sum(task_row_counts) == row_count
    assert len(task_row_counts) > 2 * spark.sparkContext.defaultParallelism


def test_single_table_landing_scales_tasks_with_row_count(
    spark, tmp_path, arrival_dates
):
    raw = make_raw_table(spark, POS, *[{"ingest_date": day} for day in arrival_dates])
    zone = LandingZone(spark, tmp_path)
    with session_settings(spark, SMALL_TASKS):
        zone.land(POS, raw)
    assert_written_by_many_tasks(spark, tmp_path, len(arrival_dates))
    assert_results_equal(zone.read(POS), raw)


def test_incremental_loads_scale_tasks_with_row_count(spark, tmp_path, arrival_dates):
    pos_rows = [
        {"ingest_date": day, "event_ts": f"{day}T06:00:00Z"} for day in arrival_dates
    ]
    readings = [
        {"dt": day, "device_id": f"D{n}"} for n, day in enumerate(arrival_dates)
    ]
    with session_settings(spark, SMALL_TASKS):
        refresh_sales(
            make_raw_table(spark, POS, *pos_rows),
            make_raw_table(spark, CONVERSIONS),
            str(tmp_path / "clean_pos"),
        )
        load_telemetry_partitions(
            make_raw_table(spark, TELEMETRY, *readings),
            str(tmp_path / "clean_telemetry"),
        )
    for name in ("clean_pos", "clean_telemetry"):
        for subdir in (f"_journal/staged/{name}", name):
            assert_written_by_many_tasks(
                spark, tmp_path / name / subdir, len(arrival_dates)
            )


def test_overlapping_jobs_preserve_parallelism_and_restore_settings(spark):
    min_partitions_key = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
    with session_settings(spark, SMALL_TASKS):
        original_settings = spark.conf.getAll
        with ExitStack() as first_job, ExitStack() as second_job:
            first_job.enter_context(tasks_sized_for(spark, 40_000))
            second_job.enter_context(tasks_sized_for(spark, 80_000))
            first_job.close()
            assert spark.conf.get(min_partitions_key, None) == "2000"
        assert spark.conf.getAll == original_settings
