"""Verification of the candidate pairs left unresolved by pivot comparison, in tiles of bounded size.

The sets that share a signature with a pivot form its star. Sets already in the same equivalence class need no
comparison, so a star's largest class is compared only with the rest. Both are partitioned into blocks, and each
task compares one pair of blocks (a tile) and emits only the matching pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from larder.llm.prefixes import SimilarityConfig
from larder.operators.combine import join_per_key
from larder.operators.graph import find_component_roots
from larder.session import register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_TOKENS = 200_000
# Fixed overhead added to each set's token count, which limits a block of short sets to about a thousand sets.
TOKENS_PER_SET = 200
TOKENS_PER_PRODUCT = 4096


def links_within_stars(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return edges between classes that contain matching sets, with ``node`` > ``parent``.

    ``members`` has columns ``pivot``, ``set_id``, ``size`` and ``class_id``; ``sets`` has each set's ``tokens``.
    With ``spanning``, each tile emits only a spanning forest with the same connected components.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        left, right = (
            tile.filter(blocks == tile[side][0].as_py()) for side in ("low", "high")
        )
        overlap = _count_shared_tokens(
            left["tokens"].combine_chunks(), right["tokens"].combine_chunks()
        )
        rows, columns = np.nonzero(
            similarity.links(
                overlap, left["size"].to_numpy()[:, None], right["size"].to_numpy()
            )
        )
        src = left["class_id"].to_numpy()[rows]
        dst = right["class_id"].to_numpy()[columns]
        if spanning:
            class_ids = np.unique(tile["class_id"].to_numpy())
            roots = find_component_roots(
                len(class_ids), class_ids.searchsorted(src), class_ids.searchsorted(dst)
            )
            src, dst = class_ids, class_ids[roots]
        return pa.table(
            {"node": np.maximum(src, dst), "parent": np.minimum(src, dst)}
        ).filter(src != dst)

    block_members = _assign_blocks(members).join(
        sets.select("set_id", "tokens"), "set_id"
    )
    tiled = block_members.withColumn(
        "other", explode(sequence(lit(0), col("blocks_to_meet") - 1))
    )
    tiled = tiled.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    return tiled.groupBy("pivot", "low", "high").applyInArrow(
        find_tile_edges, "node long, parent long"
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each star with more than one class into blocks, numbering those of its largest class last."""
    class_loads = members.groupBy("pivot", "class_id").agg(
        F.sum(col("size") + TOKENS_PER_SET).alias("load")
    )
    stars = class_loads.groupBy("pivot").agg(
        F.max(struct("load", "class_id"))["class_id"].alias("largest"),
        ceil(F.max("load") / BLOCK_TOKENS).alias("inner"),
        ceil((F.sum("load") - F.max("load")) / BLOCK_TOKENS).alias("outer"),
    )
    in_largest_class = col("class_id") == col("largest")
    set_hash = xxhash64("set_id")
    n_largest_blocks = col("inner")
    n_other_blocks = col("outer")
    return join_per_key(members, stars.where(n_other_blocks > 0), ["pivot"]).select(
        *members.columns,
        when(in_largest_class, n_other_blocks + pmod(set_hash, n_largest_blocks))
        .otherwise(pmod(set_hash, n_other_blocks))
        .alias("block"),
        when(in_largest_class, n_other_blocks)
        .otherwise(n_other_blocks + n_largest_blocks)
        .alias("blocks_to_meet"),
    )


def _count_shared_tokens(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the tokens shared by each pair of left and right sets by multiplying their incidence matrices."""
    sides = [
        (side.value_parent_indices().to_numpy(), side.flatten().to_numpy(), len(side))
        for side in (left, right)
    ]
    shared_tokens = np.intersect1d(sides[0][1], sides[1][1])

    def build_incidence_matrix(
        vocabulary: np.ndarray, set_indices: np.ndarray, tokens: np.ndarray, n_sets: int
    ) -> np.ndarray:
        in_range = np.flatnonzero(
            (tokens >= vocabulary[0]) & (tokens <= vocabulary[-1])
        )
        column_indices = vocabulary.searchsorted(tokens[in_range])
        is_match = vocabulary[column_indices] == tokens[in_range]
        matrix = np.zeros((n_sets, len(vocabulary)), np.float32)
        matrix[set_indices[in_range[is_match]], column_indices[is_match]] = 1
        return matrix

    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared_tokens), TOKENS_PER_PRODUCT):
        left_matrix, right_matrix = (
            build_incidence_matrix(
                shared_tokens[start : start + TOKENS_PER_PRODUCT], *side
            )
            for side in sides
        )
        overlap += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlap
