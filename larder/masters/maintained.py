"""Current-state tables maintained by incremental upserts."""

from pyspark.sql import DataFrame

from larder.functions.clock import to_local_date
from larder.operators.changelog import changed_at, is_live, latest_changes
from larder.sources.tables import CURRENT_TABLES, Table
from larder.sources.upsert import UpsertTable


def to_upsert_rows(changes: DataFrame) -> DataFrame:
    """Add the UTC ``change_date`` partition column, which co-locates recently changed records."""
    return changes.withColumn("change_date", to_local_date(changed_at(), "UTC"))


def current_state_tables(log: Table) -> UpsertTable:
    """Define an upsert table of the latest change per key, and a derived current-state table without deletes.

    The upsert table keeps deletes as tombstones, so a late-arriving older change cannot restore a deleted record.
    """
    return UpsertTable(
        f"{log.name}_last_changes",
        "change_date",
        lambda changes: latest_changes(changes, [log.key]),
        moving_key=[log.key],
        derived={
            CURRENT_TABLES[log]: lambda last_changes: last_changes.where(is_live())
        },
    )
