"""Data quality audits and daily extract summaries for the change logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    struct,
)

from larder.functions.measures import sum_or_zero
from larder.operators.changelog import (
    DELETE,
    INSERT,
    OPERATION,
    SEQUENCE,
    UPDATE,
    changed_at,
    is_live,
)
from larder.operators.combine import union_all
from larder.sources.tables import Inputs, Table


def change_log_audit(logs: Inputs) -> DataFrame:
    """Report duplicates, timestamp ties and out-of-order changes for each log.

    Includes counts of keys whose latest change would be wrong if chosen by arrival order or sequence number alone.
    """
    return union_all(_audit_change_log(table, log) for table, log in logs.items())


def _audit_change_log(table: Table, log: DataFrame) -> DataFrame:
    changes = log.groupBy(
        table.key, changed_at().alias("changed_at"), SEQUENCE, OPERATION, "extract_date"
    ).count()
    timestamp_stats = changes.groupBy(table.key, "changed_at").agg(
        F.sum("count").alias("raw_rows"),
        count("*").alias("changes"),
        count_if(col(OPERATION) == INSERT).alias("inserts"),
        F.max(SEQUENCE).alias("last_seq"),
        max_by(is_live(), SEQUENCE).alias("live"),
        F.max(struct("extract_date", SEQUENCE)).alias("last_arrival"),
    )
    key_stats = timestamp_stats.groupBy(table.key).agg(
        *[F.sum(name).alias(name) for name in ("raw_rows", "changes", "inserts")],
        (F.max("changes") > 1).alias("tied"),
        max_by("last_seq", "changed_at").alias("winner"),
        max_by("live", "changed_at").alias("live"),
        F.max("last_arrival")[SEQUENCE].alias("by_arrival"),
        F.max("last_seq").alias("by_sequence"),
    )
    return key_stats.agg(
        lit(table.name).alias("entity"),
        sum_or_zero("raw_rows").alias("raw_rows"),
        sum_or_zero("changes").alias("changes"),
        count("*").alias("key_count"),
        count_if("tied").alias("tied_keys"),
        count_if(col("inserts") == 0).alias("keys_without_insert"),
        count_if(~col("live")).alias("dead_keys"),
        count_if(col("by_arrival") != col("winner")).alias("wrong_by_arrival"),
        count_if(col("by_sequence") != col("winner")).alias("wrong_by_sequence"),
    )


def summarise_daily_extracts(logs: Inputs) -> DataFrame:
    """Return change statistics per log and extract date, including replayed rows."""
    changes = union_all(
        log.select(
            "extract_date",
            OPERATION,
            SEQUENCE,
            log[table.key].alias("key"),
            lit(table.name).alias("entity"),
        )
        for table, log in logs.items()
    )
    return changes.groupBy("entity", "extract_date").agg(
        count("*").alias("changes"),
        count_if(col(OPERATION) == INSERT).alias("inserts"),
        count_if(col(OPERATION) == UPDATE).alias("updates"),
        count_if(col(OPERATION) == DELETE).alias("deletes"),
        count_distinct("key").alias("distinct_keys"),
        F.max(SEQUENCE).alias("max_seq"),
    )
