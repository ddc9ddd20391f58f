"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, row_number


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key. Null key values compare as equal.

    Spark plans this as a window group limit on both sides of the shuffle. Each map task emits at most one
    row per key, so a key with millions of duplicates sends its reducer only one row per map task.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[desc_nulls_last(column) for column in order_by]
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .where("_place = 1")
        .drop("_place")
    )
