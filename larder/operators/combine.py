"""DataFrame union, join and row replication helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence

REPEATS_PER_SLICE = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_by_key(dfs: Iterable[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that each have at most one row per key into one wide row per key.

    Equivalent to a null-safe full outer join of any number of DataFrames, in a single aggregation.
    Without keys, it merges single-row summaries.
    """
    unioned = union_all(dfs)
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in keys]
    )


def join_per_key(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle,
    which a summary just grouped on the join key normally does not. Null-safe equality partitions
    differently from grouping, which forces that shuffle and enables the skew join optimisation.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(summary.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def repeat_rows(
    df: DataFrame, count_col: str, slice_size: int = REPEATS_PER_SLICE
) -> DataFrame:
    """Repeat each row ``count_col`` times, distributing large counts across tasks."""
    count = col(count_col)
    slices = df.where(count > 0).withColumn(
        "_first", explode(sequence(lit(1), count, lit(slice_size)))
    )
    slice_end = least(col("_first") + (slice_size - 1), count)
    copies = slices.repartition(*slices.columns).withColumn(
        "_copy", explode(sequence("_first", slice_end))
    )
    return copies.drop(count_col, "_first", "_copy")
