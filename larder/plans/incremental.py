"""Scheduled incremental loads that read only the raw partitions and files that are new since the last run."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    regexp_extract,
    unix_micros,
)
from pyspark.sql.types import StructType

from larder.functions.clock import to_local_date
from larder.masters import maintained as masters
from larder.operators.changelog import CHANGE_TIME, SEQUENCE
from larder.operators.combine import union_all
from larder.sales import maintained as sales
from larder.session import materialize, new_shared_path
from larder.sources.inventory import audit_files, partition_date, read_files
from larder.sources.journal import Journal, is_in_dates, read_maintained
from larder.sources.publish import publish_table, read_published
from larder.sources.tables import CONVERSIONS, CURRENT_TABLES, ORDER_LOG, POS, Table
from larder.sources.upsert import UpsertTable

log = logging.getLogger(__name__)

# A backlog is processed in several runs, each using one of these arrival dates as its exclusive upper bound.
SALES_CUTOFFS = (date(2026, 3, 1), date(2026, 4, 28))
ORDER_CUTOFFS = (date(2026, 1, 1), date(2026, 4, 1))

FILES_READ = "_till_files_read"
ORDER_COLUMNS = (
    "outlet_code",
    "warehouse_code",
    "route_code",
    "order_status",
    "order_value_gross",
    "source_system",
)


def _list_scanned_files(raw: DataFrame, partition_col: str) -> DataFrame:
    """List a scan's input files, each with the partition date parsed from its path, if any."""
    files = raw.sparkSession.createDataFrame(
        pa.table({"path": pa.array(raw.inputFiles(), pa.string())})
    )
    return files.withColumn(
        "day", regexp_extract("path", f"/{partition_col}=([^/]+)/", 1).try_cast("date")
    )


def _filter_unprocessed_rows(
    journal: Journal,
    raw: DataFrame,
    listing: DataFrame,
    partition_col: str,
    loaded_dates: set[date],
) -> DataFrame:
    """Return rows from new partitions, and from files added or rewritten in loaded partitions since the last run.

    Spark prunes files with these filters at planning time, so the other files are never opened.
    """
    new_files = listing.join(
        journal.spark.read.parquet(_listing_path(journal, journal.last_run)),
        "path",
        "left_anti",
    )
    late_paths = [
        file.path.replace(":///", ":/", 1)
        for file in new_files.where(is_in_dates("day", loaded_dates | {None})).collect()
    ]
    is_modified = _file_modified_micros() > journal.state["modified"]
    with_mtime = raw.withColumn("_modified", _file_modified_micros())
    late_rows = with_mtime.where(
        col("_metadata.file_path").isin(late_paths) | is_modified
    ).where(is_in_dates(partition_col, loaded_dates))
    return with_mtime.where(~is_in_dates(partition_col, loaded_dates)).union(late_rows)


def _file_modified_micros() -> Column:
    return unix_micros("_metadata.file_modification_time")


def _read_new_hidden_files(
    journal: Journal, files: DataFrame, schema: StructType, partition_col: str
) -> DataFrame:
    """Read the hidden files whose ``path`` the last run did not record. Unreadable files are logged and skipped."""
    if "modified" in journal.state:
        files = files.join(
            journal.spark.read.parquet(_listing_path(journal, journal.last_run)),
            "path",
            "left_anti",
        )
    inventory = audit_files(files)
    unreadable_count, example_path = (
        inventory.where("NOT readable").agg(count("*"), F.min("relative_path")).first()
    )
    if unreadable_count:
        log.warning(
            "Left out %d unreadable hidden files, such as %s, until they change",
            unreadable_count,
            example_path,
        )
    df = read_files(inventory.where("readable"), schema)
    return df.withColumn(
        partition_col, coalesce(partition_date(partition_col), partition_col)
    ).drop("relative_path")


def load_new_rows(
    journal: Journal,
    raw: DataFrame,
    partition_col: str,
    transform: Callable[[DataFrame], DataFrame],
    target: UpsertTable,
    hidden_files: DataFrame | None = None,
) -> list[date]:
    """Upsert unprocessed raw rows, including late arrivals in old partitions, and return their partition dates.

    Each run records its partitions and files in the journal. ``raw`` may omit later dates but must include all
    dates already loaded. Input that is not file-backed is upserted in full, which is a no-op for loaded rows.
    ``hidden_files`` lists the files that the scan of ``raw`` skips; each version of those is also read once.
    """
    loaded_dates = set(map(date.fromisoformat, journal.state.get("loaded", ())))
    listing = _list_scanned_files(raw, partition_col)
    if listing.isEmpty():
        new_rows = raw.withColumn("_modified", lit(0))
    elif "modified" in journal.state:
        new_rows = _filter_unprocessed_rows(
            journal, raw, listing, partition_col, loaded_dates
        )
    else:
        new_rows = raw.withColumn("_modified", _file_modified_micros())
    if hidden_files is not None:
        versioned_path = concat_ws("@", "relative_path", "bytes", "modified_ns")
        files = materialize(
            hidden_files.withColumn("path", versioned_path), "hidden-files"
        )
        if not files.isEmpty():
            hidden_file_rows = _read_new_hidden_files(
                journal, files, raw.schema, partition_col
            )
            new_rows = new_rows.unionByName(
                hidden_file_rows.withColumn("_modified", lit(0))
            )
            listing = union_all([listing, files.select("path")])

    mtime_by_partition = dict(
        new_rows.groupBy(partition_col).agg(F.max("_modified")).collect()
    )
    pending_dates = mtime_by_partition.keys() - {None}
    if mtime_by_partition or not journal.has(target.name):
        affected_partitions = target.stage(
            journal, transform(new_rows.drop("_modified"))
        )
        _commit_load_state(
            journal,
            listing,
            loaded_dates | pending_dates,
            max([journal.state.get("modified", 0), *mtime_by_partition.values()]),
        )
        log.info(
            "Loaded rows of %d raw partitions into %d of %s",
            len(mtime_by_partition),
            len(affected_partitions),
            target.name,
        )
    return sorted(pending_dates)


def _commit_load_state(
    journal: Journal, listing: DataFrame, loaded_dates: Iterable[date], watermark: int
) -> None:
    listing.write.mode("overwrite").parquet(
        _listing_path(journal, journal.last_run + 1)
    )
    journal.commit(
        {"loaded": sorted(map(date.isoformat, loaded_dates)), "modified": watermark}
    )


def _listing_path(journal: Journal, run_no: int) -> str:
    """Return a run's file listing path. Two directories alternate so a failed run leaves the prior listing intact."""
    return f"{journal.output_dir}/_journal/listing-{run_no % 2}"


def record_files_read(raw: DataFrame, start_time: float, output_dir: str) -> None:
    """Record a full refresh's POS input files and start time for :func:`bootstrap_from_refresh`."""
    files = _list_scanned_files(raw, POS.partition_column).withColumn(
        "started", lit(int(start_time * 10**6))
    )
    publish_table(files, FILES_READ, output_dir)


def bootstrap_from_refresh(
    published_dir: str, conversions: DataFrame, output_dir: str
) -> None:
    """Seed the incremental sales tables from a full refresh so that its input files are not reprocessed.

    This is a no-op if ``output_dir`` already has a committed run.
    """
    spark = conversions.sparkSession
    journal = Journal(spark, output_dir)
    if journal.last_run:
        return
    clean, files = (
        read_published(spark, published_dir, name) for name in ("clean_pos", FILES_READ)
    )
    sales.sales_tables(conversions).stage(
        journal, clean.withColumn("business_date", to_local_date("event_ts_utc"))
    )
    loaded_dates = clean.agg(collect_set(POS.partition_column)).first()[0]
    _commit_load_state(
        journal,
        files.drop("started"),
        loaded_dates,
        files.agg(F.max("started")).first()[0] or 0,
    )


def refresh_sales(
    raw: DataFrame,
    conversions: DataFrame,
    output_dir: str,
    hidden_files: DataFrame | None = None,
) -> list[date]:
    """Incrementally update ``clean_pos`` and ``sales_daily`` from the POS feed; return the ingest dates loaded."""
    journal = Journal(raw.sparkSession, output_dir)
    target = sales.sales_tables(conversions)
    return load_new_rows(
        journal, raw, POS.partition_column, sales.as_updates, target, hidden_files
    )


def merge_extracts(
    changes: DataFrame,
    table: Table,
    output_dir: str,
    run_label: int | None = None,
    hidden_files: DataFrame | None = None,
) -> list[date]:
    """Merge a change log's new extracts into its current-state table; return the extract dates applied.

    ``applied_in_run`` holds the label of the run that applied each record's change. Runs are
    numbered sequentially from 1 unless the scheduler supplies ``run_label``.
    """
    journal = Journal(changes.sparkSession, output_dir)
    label = journal.last_run + 1 if run_label is None else run_label

    def prepare_upserts(extracts: DataFrame) -> DataFrame:
        return masters.to_upsert_rows(extracts).withColumn("applied_in_run", lit(label))

    return load_new_rows(
        journal,
        changes,
        table.partition_column,
        prepare_upserts,
        masters.current_state_tables(table),
        hidden_files,
    )


def _pending_backfill_steps(
    raw: DataFrame, table: Table, cutoffs: Sequence[date], output_dir: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield numbered backfill steps: the rows before each cutoff not yet reached, then the full table."""
    latest_loaded_date = max(
        Journal(raw.sparkSession, output_dir).state.get("loaded", ()), default=""
    )
    for run_no, cutoff in enumerate(cutoffs, start=1):
        if latest_loaded_date < cutoff.isoformat():
            yield run_no, raw.where(col(table.partition_column) < cutoff)
    yield len(cutoffs) + 1, raw


def incremental_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = SALES_CUTOFFS,
) -> DataFrame:
    """Backfill the POS feed in several incremental runs and return a snapshot of the mart after each."""
    output_dir = output_dir or new_shared_path(spark, "incremental-sales")
    history_table = f"{sales.DAILY_MART}_history"
    for run_no, raw in _pending_backfill_steps(
        POS.read(spark, data_dir), POS, cutoffs, output_dir
    ):
        refresh_sales(raw, CONVERSIONS.read(spark, data_dir), output_dir)
        publish_table(
            read_maintained(spark, output_dir, sales.DAILY_MART),
            f"{history_table}/run_no={run_no}",
            output_dir,
        )
    snapshots = read_published(spark, output_dir, history_table)
    return snapshots.select("run_no", *snapshots.drop("run_no").columns)


def incremental_order_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = ORDER_CUTOFFS,
) -> DataFrame:
    """Backfill the order log in several merges and return the current orders with the run that last changed each."""
    output_dir = output_dir or new_shared_path(spark, "incremental-orders")
    for run_no, changes in _pending_backfill_steps(
        ORDER_LOG.read(spark, data_dir), ORDER_LOG, cutoffs, output_dir
    ):
        merge_extracts(changes, ORDER_LOG, output_dir, run_no)
    orders = read_maintained(spark, output_dir, CURRENT_TABLES[ORDER_LOG])
    return orders.select(
        ORDER_LOG.key, CHANGE_TIME, SEQUENCE, *ORDER_COLUMNS, "applied_in_run"
    )
