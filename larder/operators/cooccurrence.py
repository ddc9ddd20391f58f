"""Exact co-occurrence counts for item pairs within groups."""

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    least,
    lit,
    size,
    sort_array,
    when,
)

from larder.operators.batches import coalesce_batches
from larder.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

PAIR = ("item_a", "item_b")

LARGE_GROUP_THRESHOLD = 256
PRODUCTS_PER_STRIPE = 4_000_000


def frequent_pairs(
    memberships: DataFrame,
    min_groups: int,
    min_share: Fraction = Fraction(0),
    large_group: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_groups`` groups and ``min_share`` of all groups.

    ``memberships`` has two columns, a group and a string item; nulls and duplicates are ignored. The result
    has ``item_a`` < ``item_b``, the pair count ``groups_both``, the item counts ``groups_a`` and
    ``groups_b``, and the total number of ``groups``.

    Items below minimum support cannot form a frequent pair and are pruned first, leaving at most
    ``rows / min_support`` items per group. Groups are never exploded into pairs: each task multiplies its slice
    of the sparse group-by-item matrix with its transpose, and Spark sums the partial products. Groups with more
    than ``large_group`` items would make the product dense, so they are mainly used to verify candidate pairs.
    """
    memberships = materialize(
        memberships.toDF("group", "item").dropna().distinct(), "members"
    )
    num_groups = memberships.select("group").distinct().count()
    min_support = max(min_groups, ceil(num_groups * min_share))
    frequent_items = materialize(
        memberships.groupBy("item").count().where(col("count") >= min_support),
        "frequent-items",
    )

    item_lists = _collect_item_lists(
        memberships.join(frequent_items, "item", "left_semi")
    )
    return (
        _pair_counts(item_lists, min_support, large_group)
        .where(col("groups_both") >= min_support)
        .join(frequent_items.toDF("item_a", "groups_a"), "item_a")
        .join(frequent_items.toDF("item_b", "groups_b"), "item_b")
        .select(
            *PAIR,
            "groups_both",
            "groups_a",
            "groups_b",
            lit(num_groups).cast("long").alias("groups"),
        )
    )


def _collect_item_lists(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("group")
        .agg(sort_array(collect_list("item")).alias("items"))
        .where(size("items") > 1)
    )


def _sum_pair_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*PAIR).agg(F.sum("groups_both").alias("groups_both"))


def _count_pairs_by_matmul(item_lists: DataFrame) -> DataFrame:
    schema = "item_a string, item_b string, groups_both long"
    return _sum_pair_counts(
        item_lists.select("items").mapInArrow(_partial_products, schema)
    )


def _pair_counts(
    item_lists: DataFrame, min_support: int, large_group: int
) -> DataFrame:
    """Count item pairs. Counts are exact for every pair that can reach ``min_support``.

    Large groups alone can make a pair frequent only if both items occur in at least ``min_support`` of them,
    so they contribute only those items to the matrix product. Any other frequent pair also occurs in a
    small group, and is then looked up in the few large groups that contain its rarer item.
    """
    item_lists = materialize(item_lists, "item-lists")
    is_large = size("items") > large_group
    large_groups = materialize(
        item_lists.where(is_large).select("group", explode("items").alias("item")),
        "large-groups",
    )
    large_group_support = materialize(
        large_groups.groupBy("item").count(), "large-group-items"
    )
    frequent_in_large = large_groups.join(
        large_group_support.where(col("count") >= min_support), "item", "left_semi"
    )
    counts = materialize(
        _count_pairs_by_matmul(
            item_lists.where(~is_large).union(_collect_item_lists(frequent_in_large))
        ),
        "pair-counts",
    )

    max_extra_count = least("reach_a", "reach_b")
    a_is_rarer = col("reach_a") <= col("reach_b")
    extra_counts = (
        counts.join(large_group_support.toDF("item_a", "reach_a"), "item_a")
        .join(large_group_support.toDF("item_b", "reach_b"), "item_b")
        .where(
            (max_extra_count < min_support)
            & (col("groups_both") + max_extra_count >= min_support)
        )
        .withColumn("rarer", when(a_is_rarer, col("item_a")).otherwise(col("item_b")))
        .withColumn("other", when(a_is_rarer, col("item_b")).otherwise(col("item_a")))
        .join(large_groups.toDF("group", "rarer"), "rarer")
        .join(large_groups.toDF("group", "other"), ["group", "other"], "left_semi")
        .select(*PAIR, lit(1).alias("groups_both"))
    )
    return _sum_pair_counts(counts.union(extra_counts))


def _partial_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in coalesce_batches(batches):
        yield from iter_cooccurrence_counts(chunk.column(0))


def iter_cooccurrence_counts(
    groups: pa.ListArray, stripe_size: int = PRODUCTS_PER_STRIPE
) -> Iterator[pa.RecordBatch]:
    """Yield non-zero co-occurrence counts for sorted item lists, one stripe of matrix rows at a time."""
    encoded = groups.flatten().dictionary_encode()
    items = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)
    group_sizes = groups.value_lengths().to_numpy()
    pairs_per_entry = (
        np.repeat(np.cumsum(group_sizes), group_sizes) - np.arange(len(codes)) - 1
    )

    item_order = np.argsort(codes, kind="stable")
    stripe_ids = np.cumsum(pairs_per_entry[item_order]) // stripe_size
    for left_idx in np.split(item_order, np.flatnonzero(np.diff(stripe_ids)) + 1):
        repeats = pairs_per_entry[left_idx]
        right_idx = np.arange(repeats.sum()) + np.repeat(
            left_idx + 1 - (np.cumsum(repeats) - repeats), repeats
        )
        pair_codes, counts = np.unique(
            np.repeat(codes[left_idx], repeats) * len(items) + codes[right_idx],
            return_counts=True,
        )
        rows, columns = np.divmod(pair_codes, len(items))
        yield pa.record_batch(
            {
                "item_a": items.take(rows),
                "item_b": items.take(columns),
                "groups_both": counts,
            }
        )
