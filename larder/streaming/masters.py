"""Maintain current-state tables from out-of-order CDC streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.masters.maintained import to_upsert_rows, current_state_tables
from larder.operators.changelog import OPERATION
from larder.sources.journal import read_maintained
from larder.sources.tables import CURRENT_TABLES, Table
from larder.streaming.runner import start_upserts


def start_current_table(
    changes: DataFrame, log: Table, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Apply a change log's inserts, updates and deletes to its current-state table."""
    return start_upserts(
        to_upsert_rows(changes), current_state_tables(log), output_dir, interval
    )


def read_current_table(spark: SparkSession, output_dir: str, log: Table) -> DataFrame:
    """Read the current non-deleted records, each with the timestamp and sequence number of its latest change."""
    return read_maintained(spark, output_dir, CURRENT_TABLES[log]).drop(
        OPERATION, log.partition_column, "change_date"
    )
