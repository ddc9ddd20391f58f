"""Compact small POS files into larger ones in a separate directory, clustered by business key."""

import logging
from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)

from larder.operators.combine import join_per_key
from larder.sales.lines import BUSINESS_KEY
from larder.session import materialize, compute_task_count, tasks_sized_for
from larder.sources.filesystem import Folder
from larder.sources.inventory import (
    audit_files,
    is_unfinished,
    list_files,
    partition_date,
)
from larder.sources.journal import is_in_dates
from larder.sources.landing import read_audited, read_feed
from larder.sources.publish import COMPRESSION
from larder.sources.tables import POS

log = logging.getLogger(__name__)

FILE_BYTES = 128 * 2**20
# Partitions are committed in batches of about this size, which bounds the work lost if a run is interrupted.
WAVE_BYTES = 2**40

DAY = POS.partition_column
# Feed names of the source and target directories in a file inventory.
LANDED, COMPACTED = POS.name, "compacted"


class CompactionError(RuntimeError):
    """Raised when the row counts of the compacted and source files differ."""


def compact_pos(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    file_bytes: int = FILE_BYTES,
    wave_bytes: int = WAVE_BYTES,
) -> DataFrame:
    """Compact pending partitions, verify all row counts, and return a per-partition report.

    Progress is inferred from the files: a partition is skipped if its compacted files match the source row
    count and are newer than the source files. Any other partition is fully overwritten, so rerunning after an
    interruption neither loses nor duplicates rows. Source files are never modified; unreadable ones are skipped.
    """
    source, target = (
        Folder(spark, path).qualified() + "/" for path in (source_dir, target_dir)
    )
    if source.startswith(target) or target.startswith(source):
        raise ValueError("The compacted folder must lie apart from the landed one")
    Folder(spark, target_dir).require_replaceable(DAY)

    inventory = audit_files(
        list_files(spark, {LANDED: source_dir, COMPACTED: target_dir})
    )
    if unreadable_count := inventory.where(
        (col("feed") == LANDED) & ~col("readable")
    ).count():
        log.warning("Leaving out %d unreadable files", unreadable_count)
    pending = (
        _compare_partitions(inventory)
        .where("NOT (complete AND fresh)")
        .orderBy(DAY)
        .collect()
    )

    Folder(spark, target_dir).create()
    for batch in _packed(pending, "bytes", wave_bytes):
        files = inventory.withColumn(DAY, partition_date(DAY)).where(
            is_in_dates(DAY, [part[DAY] for part in batch])
        )
        for clustered_df in _clustered(
            read_audited(spark, source_dir, POS, files), batch, file_bytes
        ):
            writer = (
                POS.conform(clustered_df)
                .sortWithinPartitions(DAY, *BUSINESS_KEY)
                .write.partitionBy(DAY)
            )
            writer.options(
                partitionOverwriteMode="dynamic", compression=COMPRESSION
            ).parquet(target_dir, "overwrite")
        log.info("Compacted %d partitions, up to %s", len(batch), batch[-1][DAY])
    return _verify_and_report(inventory.where(col("feed") == LANDED), target_dir)


def _verify_and_report(source_files: DataFrame, target_dir: str) -> DataFrame:
    """Verify that source and target footer row counts match; return file, row and distinct line counts by partition."""
    spark = source_files.sparkSession
    partitions = _compare_partitions(
        source_files.unionByName(
            audit_files(list_files(spark, {COMPACTED: target_dir}))
        )
    )
    partition_stats = partitions.select(DAY, "rows", "complete").collect()
    if mismatched_dates := sorted(
        str(partition[DAY]) for partition in partition_stats if not partition.complete
    ):
        raise CompactionError(
            f"Row counts differ after compacting {', '.join(mismatched_dates)}"
        )
    line_counts = (
        read_feed(spark, target_dir, POS.schema)
        .groupBy(DAY, *BUSINESS_KEY)
        .count()
        .groupBy(DAY)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_lines"))
    )
    with tasks_sized_for(spark, sum(partition.rows for partition in partition_stats)):
        line_counts = materialize(line_counts, "compacted-lines")
    return partitions.select(DAY, "files_before", "files_after").join(line_counts, DAY)


def _compare_partitions(inventory: DataFrame) -> DataFrame:
    """Compare each non-empty source partition with its compacted counterpart."""
    files = inventory.where(~is_unfinished()).withColumn(DAY, partition_date(DAY))
    is_source = col("feed") == LANDED
    row_counts_match = F.sum(when(is_source, col("row_count"))) == F.sum(
        when(~is_source, col("row_count"))
    )
    is_fresh = F.max(when(is_source, col("modified_ns"))) <= F.min(
        when(~is_source, col("modified_ns"))
    )
    return (
        files.groupBy(DAY)
        .agg(
            count_if(is_source).alias("files_before"),
            count_if(~is_source).alias("files_after"),
            F.sum(when(is_source, col("bytes"))).alias("bytes"),
            F.sum(when(is_source, col("row_count"))).alias("rows"),
            coalesce(
                row_counts_match & bool_and(is_source | col("readable")), lit(False)
            ).alias("complete"),
            is_fresh.alias("fresh"),
        )
        .where(col("rows") > 0)
    )


def _packed(
    partitions: Sequence[Row], size_field: str, max_size: int
) -> Iterator[list[Row]]:
    """Batch consecutive partitions up to a ``size_field`` total of ``max_size``. Oversized ones get their own batch."""
    batch, batch_size = [], 0
    for partition in partitions:
        if batch and batch_size + partition[size_field] > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(partition)
        batch_size += partition[size_field]
    if batch:
        yield batch


def _bin_pack_partitions(df: DataFrame, partitions: Sequence[Row]) -> DataFrame:
    """Assign each date partition to a single task, combining partitions up to the target row count per task."""
    spark = df.sparkSession
    row_count = sum(partition.rows for partition in partitions)
    bins = list(
        _packed(
            partitions, "rows", ceil(row_count / compute_task_count(spark, row_count))
        )
    )
    task_ids = {
        partition[DAY]: task_id
        for task_id, group in enumerate(bins)
        for partition in group
    }
    lookup = pa.table(
        {
            DAY: pa.array(task_ids.keys(), pa.date32()),
            "_task": pa.array(task_ids.values(), pa.int32()),
        }
    )
    assigned_df = join_per_key(
        df.where(is_in_dates(DAY, task_ids)),
        broadcast(spark.createDataFrame(lookup)),
        [DAY],
    )
    return assigned_df.repartitionById(len(bins), "_task").drop("_task")


def _clustered(
    df: DataFrame, partitions: Sequence[Row], file_bytes: int
) -> Iterator[DataFrame]:
    """Yield the partitions' rows, repartitioned so that each task holds at most about ``file_bytes`` per date."""
    if small_partitions := [
        partition for partition in partitions if partition.bytes <= file_bytes
    ]:
        yield _bin_pack_partitions(df, small_partitions)
    if large_partitions := {
        partition[DAY]: partition.bytes
        for partition in partitions
        if partition.bytes > file_bytes
    }:
        # Range partitioning gives files disjoint key ranges. The source path breaks ties, so a skewed key can be split.
        num_tasks = ceil(sum(large_partitions.values()) / file_bytes)
        yield df.where(is_in_dates(DAY, large_partitions)).repartitionByRange(
            num_tasks, DAY, *BUSINESS_KEY, "relative_path"
        )
