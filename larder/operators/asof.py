"""As-of (point-in-time) join of facts to versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, last, lit, max_by, struct

from larder.functions.clock import DAY, time_bucket
from larder.operators.combine import join_per_key, union_all
from larder.operators.sequences import cumulative_frame, to_epoch_seconds
from larder.session import materialize


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    fact_time_col: str,
    version_time_col: str = "valid_from",
    block_seconds: int = 7 * DAY,
) -> DataFrame:
    """Left join each fact to the latest version of its key at or before the fact's timestamp.

    ``versions`` must have at most one row per key and timestamp, and share only the key columns with
    ``facts``. Each fact is returned exactly once.

    Distinct fact timestamps are merged with the versions in time order within each time bucket. The
    bucket width therefore bounds the work per task, regardless of key skew or history length.
    """
    payload_cols = [name for name in versions.columns if name not in keys]
    version_structs = versions.dropna(subset=[*keys, version_time_col]).select(
        *keys,
        col(version_time_col).alias("_from"),
        struct(*payload_cols).alias("_version")
    )
    facts = materialize(facts, "facts")
    lookups = facts.select(*keys, col(fact_time_col).alias("_from"))
    resolved = _resolve_versions(
        lookups, materialize(version_structs, "versions"), keys, block_seconds
    )
    joined = join_per_key(
        facts,
        resolved.withColumnRenamed("_from", fact_time_col),
        [*keys, fact_time_col],
        "left",
    )
    return joined.select(*facts.columns, "_version.*")


def _resolve_versions(
    lookups: DataFrame, versions: DataFrame, keys: Sequence[str], block_seconds: int
) -> DataFrame:
    """Return the effective version, if any, for each distinct key and ``_from`` timestamp in ``lookups``."""
    bucket = time_bucket(to_epoch_seconds(versions, "_from"), block_seconds)
    lookups = lookups.withColumns({"_block": bucket, "_is_moment": lit(True)})
    versions = versions.withColumn("_block", bucket)
    last_version = last("_version", ignorenulls=True)
    is_resolved = col("_is_moment") & col("_version").isNotNull()

    # Seed each bucket that has lookups with the latest version from earlier buckets. This window holds
    # at most two rows per bucket, with the lookup row sorted first.
    closing_versions = versions.groupBy(*keys, "_block").agg(
        max_by("_version", "_from").alias("_version")
    )
    cross_bucket_window = Window.partitionBy(*keys).orderBy(
        "_block", asc_nulls_last("_is_moment")
    )
    opening_versions = (
        union_all([closing_versions, lookups.drop("_from").distinct()])
        .withColumn(
            "_version", last_version.over(cumulative_frame(cross_bucket_window))
        )
        .where(is_resolved)
        .drop("_is_moment")
    )

    # Nulls sort first, so the opening version starts its bucket and versions precede lookups on timestamp ties.
    bucket_window = Window.partitionBy(*keys, "_block").orderBy("_from", "_is_moment")
    return (
        union_all([lookups.distinct(), versions, opening_versions])
        .withColumn("_version", last_version.over(cumulative_frame(bucket_window)))
        .where(is_resolved)
        .select(*keys, "_from", "_version")
    )
