"""Global row numbers and running totals, without moving a whole table or group into a single task.

Rows are range-partitioned, sorted and written to shared storage. This fixes the partition boundaries, so
per-partition totals stay valid when tasks are retried after executor loss. Only those totals are exchanged.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from larder.llm.columns import long_array, unique_column_name
from larder.session import materialize, shuffle_partitions

# ``monotonically_increasing_id`` stores the row index in these low bits and the partition id in the upper bits.
INDEX_BITS = 33


def sort_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort. Ties are split by input partition id, so a skewed key can span partitions."""
    partition_col = unique_column_name(df, "origin")
    partitioned = df.withColumn(partition_col, spark_partition_id()).repartitionByRange(
        *order_by, partition_col
    )
    return partitioned.sortWithinPartitions(*order_by).drop(partition_col)


def _materialise_sorted(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Sort and materialize the rows, adding an ``id_col`` that increases in ``order_by`` order."""
    return materialize(
        sort_by_range(df, order_by).withColumn(id_col, monotonically_increasing_id()),
        "sorted",
    )


def _range_partition_id(id_col: str) -> Column:
    return shiftright(id_col, INDEX_BITS).cast("int")


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add zero-based row numbers in ``order_by`` order as ``output_col``; return the result and its row count."""
    id_col = unique_column_name(df, "place")
    sorted_df = _materialise_sorted(df, order_by, id_col)
    sizes = dict(sorted_df.groupBy(_range_partition_id(id_col)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    row_number = (
        get(long_array(offsets), _range_partition_id(id_col))
        + col(id_col) % 2**INDEX_BITS
    )
    return sorted_df.withColumn(output_col, row_number).drop(id_col), offsets[-1]


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total for each of ``amounts``, in ``order_by`` order within each ``by`` group."""
    id_col, range_col, offset_col = (
        unique_column_name(df, base_name) for base_name in ("place", "range", "carry")
    )
    sorted_df = _materialise_sorted(df, [*by, *order_by], id_col).withColumn(
        range_col, _range_partition_id(id_col)
    )

    subtotals = sorted_df.groupBy(range_col, *by).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    preceding = (
        Window.partitionBy(*by)
        .orderBy(range_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.withColumns(
        {name: F.sum(name).over(preceding) for name in amounts}
    )
    # Groups are contiguous, so at most one crosses each partition boundary: at most one row per partition is broadcast.
    offsets = broadcast(
        offsets.dropna("all", subset=list(amounts)).select(
            struct("*").alias(offset_col)
        )
    )

    conditions = [col(key).eqNullSafe(col(offset_col)[key]) for key in (range_col, *by)]
    joined = sorted_df.repartitionById(
        shuffle_partitions(df.sparkSession), range_col
    ).join(offsets, conditions, "left")
    window = (
        Window.partitionBy(range_col, *by)
        .orderBy(id_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(window) + coalesce(col(offset_col)[name], lit(0))
        for name, amount in amounts.items()
    }
    return joined.withColumns(totals).drop(id_col, range_col, offset_col)
