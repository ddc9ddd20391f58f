"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering based on it.

1. Self-join all shingles once to count those unique to each document. Unique shingles sort first in the prefix
   order, and a document whose prefix contains only those cannot match another. This prunes most documents.
2. Deduplicate identical sets and compute prefix signatures for the remaining ones (see ``prefixes``).
3. Choose each signature's most typical set as its pivot and verify the others against it. This connects a
   cluster of near-duplicates with a few comparisons per member.
4. Verify candidates that are still in different clusters against each other (see ``tiles``).

A document's set contains its distinct word shingles, with A-Z lowercased; a text with fewer words than a
shingle is treated as a single shingle. Shingles are compared by 64-bit hashes.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from larder.llm.arrays import apply_in_chunks
from larder.llm.columns import unique_column_name, with_struct_fields
from larder.llm.postings import (
    PostingJoin,
    bucket_count,
    document_key,
    select_keyed_texts,
    run_posting_join,
)
from larder.llm.prefixes import SimilarityConfig
from larder.llm.tiles import links_within_stars
from larder.operators.combine import join_per_key
from larder.operators.graph import contract_to_stars
from larder.session import materialize, register_pickle_by_value, working_tables

register_pickle_by_value(__name__)

DIGEST_COLUMNS = ("digest_a", "digest_b")


def near_duplicate_clusters(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    ``rank`` and ``text_hash`` identify the row, and ``is_first`` marks the first document of each component.
    Null, empty and blank texts have no shingles and never match; long texts are not truncated. The similarity
    threshold is inclusive. Duplicate rows match like any identical texts, while different texts with the same
    id are separate documents. Null ids sort last, so ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored, and empty input produces no rows.
    """
    with working_tables(documents.sparkSession, "jaccard") as store:
        tables = _CandidateTables(documents, similarity, store)
        pivot_clusters = contract_to_stars(tables.links_to_pivots())
        members = store(_with_cluster_id(tables.stars, "set_id", pivot_clusters))
        merged = contract_to_stars(
            store(
                links_within_stars(members, tables.indexed, similarity, spanning=True)
            )
        )
        sets = store(
            _with_cluster_id(
                _with_cluster_id(tables.sets.drop("tokens"), "set_id", pivot_clusters),
                "class_id",
                merged,
            )
        )
        representatives = sets.groupBy("class_id").agg(F.min("first").alias("leader"))
        clusters = tables.documents_with_leaders(
            join_per_key(sets, representatives, ["class_id"])
        ).select(
            "doc_id",
            col("size").alias("n_shingles"),
            col("leader.doc_id").alias("component_id"),
            "rank",
            "text_hash",
            (col("leader") == _document_key_struct()).alias("is_first"),
        )
        return materialize(clusters, "classes")


def similarity_join(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, collapsing identical sets. Edge cases are handled as in ``near_duplicate_clusters``.

    The first table maps each row's ``doc_id`` to a ``representative_id``, the minimum id with the same set. The
    second has ``left_id`` and ``right_id`` for all matching pairs of representatives. The number of pairs is
    quadratic in the size of a near-duplicate cluster, so prefer clusters unless the pairs are needed.
    """
    with working_tables(documents.sparkSession, "jaccard") as store:
        tables = _CandidateTables(documents, similarity, store)
        members = tables.stars.withColumn("class_id", col("set_id"))
        edges = tables.links_to_pivots().union(
            links_within_stars(members, tables.indexed, similarity, spanning=False)
        )
        ids = tables.sets.select("set_id", "first.doc_id")
        doc_edges = (
            edges.distinct()
            .join(ids.toDF("node", "one"), "node")
            .join(ids.toDF("parent", "other"), "parent")
        )
        pairs = doc_edges.select(
            least("one", "other").alias("left_id"),
            greatest("one", "other").alias("right_id"),
        )
        membership = tables.documents_with_leaders(
            tables.sets.withColumnRenamed("first", "leader")
        )
        membership = membership.select(
            "doc_id", col("leader.doc_id").alias("representative_id")
        )
        return materialize(membership, "membership"), materialize(pairs, "links")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first document of each cluster with all its columns, deduplicating rows by id and text."""
    key = unique_column_name(documents, "key")
    row_num = unique_column_name(documents, "copy")
    first_keys = (
        near_duplicate_clusters(documents, similarity)
        .where("is_first")
        .select(array("rank", "text_hash"))
    )
    keyed = documents.withColumn(key, array(*document_key().values()))
    deduped = keyed.withColumn(
        row_num, row_number().over(Window.partitionBy(key).orderBy(key))
    ).where(col(row_num) == 1)
    return deduped.join(first_keys.toDF(key), key, "left_semi").drop(key, row_num)


def _document_key_struct() -> Column:
    return struct("rank", "text_hash", "doc_id")


def _with_cluster_id(df: DataFrame, node_col: str, stars: DataFrame) -> DataFrame:
    """Set ``class_id`` to the root of the star containing the node in ``node_col``."""
    joined = join_per_key(df, stars.toDF(node_col, "centre"), [node_col], "left")
    return joined.withColumn("class_id", coalesce("centre", node_col)).drop("centre")


def _count_shared_per_text(matches: pa.Table) -> pa.Table:
    totals = matches.group_by("text_hash", use_threads=False).aggregate(
        [("count_all", "sum")]
    )
    return totals.rename_columns({"count_all_sum": "n_shared"})


class _CandidateTables:
    """Materialized tables for candidate filtering: documents, distinct shingle sets, signatures and pivot stars."""

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig,
        store: Callable[[DataFrame], DataFrame],
    ):
        self.similarity = similarity
        texts = select_keyed_texts(documents)
        self.documents = store(self._measured(texts, store(self._shared_counts(texts))))
        self.sets = store(self._distinct_sets())
        self.indexed = store(self._with_signatures())
        self.stars = store(self._stars())

    def _shared_counts(self, texts: DataFrame) -> DataFrame:
        """Count the tokens each text shares with other rows. Collisions and duplicates can only inflate the count."""
        location_dtypes = {"text_hash": np.int64}
        schema = "text_hash long, n_shared long"
        join = PostingJoin(
            self.similarity.post,
            np.uint32,
            location_dtypes,
            _count_shared_per_text,
            schema,
        )
        return run_posting_join(join, texts, bucket_count(texts))

    def _measured(self, texts: DataFrame, shared_counts: DataFrame) -> DataFrame:
        shingles = apply_in_chunks(
            self.similarity.measure, "size long, tokens array<long>", "text", "n_shared"
        )
        shingled = with_struct_fields(
            texts.join(shared_counts, "text_hash", "left"), shingles
        ).drop("text", "n_shared")
        digests = {name: xxhash64(lit(name), "tokens") for name in DIGEST_COLUMNS}
        sorted_sets = shingled.withColumn("tokens", sort_array("tokens"))
        return sorted_sets.withColumns(digests | {"may_link": size("tokens") > 0})

    def _distinct_sets(self) -> DataFrame:
        by_digest = self.documents.where("may_link").groupBy(*DIGEST_COLUMNS, "size")
        sets = by_digest.agg(
            F.min(_document_key_struct()).alias("first"),
            first("tokens").alias("tokens"),
        )
        return sets.withColumn("set_id", monotonically_increasing_id())

    def _with_signatures(self) -> DataFrame:
        """Compute signatures for sets that can still match, keeping only tokens shared with another set."""
        postings = self.sets.select("set_id", "size", explode("tokens").alias("token"))
        frequencies = postings.groupBy("token").count().where("count > 1")
        by_set = join_per_key(postings, frequencies, ["token"]).groupBy(
            "set_id", "size"
        )
        sets = by_set.agg(
            collect_list(struct("token", "count")).alias("known"),
            count("*").alias("n_shared"),
            F.sum("count").alias("company"),
        )
        signatures = apply_in_chunks(
            self.similarity.signatures,
            "array<long>",
            "known.token",
            "known.count",
            "size",
        )
        return sets.where(self.similarity.reaches(col("n_shared"), col("size"))).select(
            "set_id",
            "size",
            "n_shared",
            col("known.token").alias("tokens"),
            signatures.alias("signatures"),
            ((col("company") + F.hash("set_id") / 2**32) / col("size")).alias(
                "typicality"
            ),
        )

    def _stars(self) -> DataFrame:
        """Pair each set with the pivots of its signatures. Any two matching sets share at least one pivot's star.

        A set is pruned if it has too few shared tokens to match even the signature's smallest set. This
        avoids comparing pages that share a template but have too much unique text.
        """
        postings = self.indexed.withColumn("signature", explode("signatures"))
        pivots = postings.groupBy("signature").agg(
            F.max(struct("typicality", "set_id"))["set_id"].alias("pivot"),
            F.min("size").alias("least_size"),
        )
        can_match = self.similarity.links(
            col("n_shared"), col("size"), col("least_size")
        )
        stars = (
            join_per_key(postings, pivots, ["signature"])
            .where(can_match)
            .where("set_id != pivot")
        )
        return stars.select("pivot", "set_id", "size").distinct()

    def links_to_pivots(self) -> DataFrame:
        """Return the verified edges between pivots and the sets in their stars, with ``node`` > ``parent``."""
        pivots = self.indexed.selectExpr(
            "set_id AS pivot", "size AS pivot_size", "tokens AS pivot_tokens"
        )
        pairs = self.stars.join(self.indexed.select("set_id", "tokens"), "set_id").join(
            pivots, "pivot"
        )
        overlap = size(array_intersect("tokens", "pivot_tokens")).cast("long")
        verified = pairs.where(
            self.similarity.links(overlap, col("size"), col("pivot_size"))
        )
        return verified.select(
            greatest("set_id", "pivot").alias("node"),
            least("set_id", "pivot").alias("parent"),
        )

    def documents_with_leaders(self, sets: DataFrame) -> DataFrame:
        """Add each document's set representative as ``leader``. A document that cannot match represents itself."""
        documents = self.documents.drop("tokens")
        candidates = documents.where("may_link").join(
            sets.select(*DIGEST_COLUMNS, "leader"), list(DIGEST_COLUMNS)
        )
        return candidates.unionByName(
            documents.where("NOT may_link").withColumn("leader", _document_key_struct())
        )
