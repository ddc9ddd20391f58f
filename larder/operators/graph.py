"""Connectivity on bipartite graphs of members linked by shared hubs, such as lots on the same pallet.

The input is always a membership list, so a hub with ``n`` members takes ``n`` rows rather than ``n``
squared. Each iteration is written to shared storage to truncate lineage and survive executor loss.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from larder.operators.batches import coalesce_batches
from larder.operators.combine import join_per_key
from larder.session import (
    materialize,
    create_scratch_folder,
    register_pickle_by_value,
    shuffle_partitions,
    working_tables,
)

register_pickle_by_value(__name__)

LINKS_PER_SLICE = 100_000
# Number of hash bands that links are sorted into. Each hop prunes the bands with no frontier nodes.
BANDS = 256


def connected_components(
    memberships: DataFrame, member_col: str, hub_col: str
) -> DataFrame:
    """Label each distinct non-null member with ``group_id``, the smallest member in its connected component.

    Null hubs do not create edges.
    """
    links = materialize(
        memberships.select(member_col, hub_col).dropna(subset=member_col).distinct(),
        "memberships",
    )
    non_null_links = links.dropna()
    min_members = non_null_links.groupBy(hub_col).agg(F.min(member_col).alias("parent"))
    edges = join_per_key(non_null_links, min_members, [hub_col]).select(
        col(member_col).alias("node"), "parent"
    )
    stars = contract_to_stars(edges.where("node > parent").distinct()).toDF(
        member_col, "group_id"
    )
    members = links.select(member_col).distinct()
    return members.join(stars, member_col, "left").withColumn(
        "group_id", coalesce("group_id", member_col)
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract edges with ``node`` > ``parent`` until each node points only to its component's smallest node.

    Iterations alternate large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), so the iteration count is logarithmic in path length. Between iterations, each task
    contracts its local edges and leaves are pruned, which shrinks the graph quickly. Pruned leaves
    inherit their parents' labels at the end.
    """
    pruned_leaves = []
    with working_tables(edges.sparkSession, "edges") as checkpoint:
        while True:
            leaves, core = _split_off_leaves(
                checkpoint(edges.mapInArrow(_contract_locally, edges.schema)),
                checkpoint,
            )
            if core.isEmpty():
                break
            pruned_leaves.append(leaves)
            edges = _small_star(_large_star(core))

        stars = leaves
        for leaves in reversed(pruned_leaves):
            resolved = checkpoint(stars)
            stars = resolved.union(_pointer_jump(leaves, resolved))
        return materialize(stars, "stars")


def _split_off_leaves(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split edges into leaf edges, whose ``node`` has degree 1, and the remaining edges."""
    degrees = (
        edges.select(explode(array("node", "parent")).alias("node"))
        .groupBy("node")
        .count()
    )
    with_degree = checkpoint(
        join_per_key(edges, degrees.where(col("count") > 1), ["node"], "left")
    )
    is_leaf = col("count").isNull()
    return with_degree.where(is_leaf).drop("count"), with_degree.where(~is_leaf).drop(
        "count"
    )


def _pointer_jump(edges: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each node's parent with that parent's target in ``pointers``, if it has one."""
    joined = join_per_key(edges, pointers.toDF("parent", "beyond"), ["parent"], "left")
    return joined.select("node", coalesce("beyond", "parent").alias("parent"))


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every node to its parent's smallest parent."""
    return _pointer_jump(edges, _smallest_parents(edges)).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and point its other parents to that parent."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    joined = join_per_key(edges, _smallest_parents(edges), ["node"])
    return joined.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node below ``num_nodes`` to its component's smallest node, given edges ``left[i]``-``right[i]``."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in coalesce_batches(batches):
        nodes = pa.concat_arrays(chunk.columns).unique().sort()
        root = find_component_roots(
            len(nodes),
            *(pc.index_in(column, nodes).to_numpy() for column in chunk.columns),
        )
        children = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )


def shortest_hop_counts(
    sources: DataFrame,
    memberships: DataFrame,
    member_col: str,
    hub_col: str,
    links_per_slice: int = LINKS_PER_SLICE,
) -> DataFrame:
    """Return each member reachable from ``sources``, with the minimum number of hubs traversed as ``hops``.

    Runs a breadth-first search with no depth limit. Single-member hubs are dropped, and the remaining links are
    partitioned and sorted once per direction, so each hop shuffles only its frontier and scans only the
    frontier's hash bands. The graph is undirected, so a level can revisit only itself or the previous level,
    and no hop needs to scan the full visited set.
    """
    spark = sources.sparkSession
    levels_dir = create_scratch_folder(spark, "levels")
    with working_tables(spark, "links") as checkpoint, ExitStack() as stack:
        links = checkpoint(
            memberships.select(
                col(member_col).alias("member"), col(hub_col).alias("hub")
            )
            .dropna()
            .distinct()
        )
        num_slices = ceil(F.count("*") / links_per_slice)
        members = checkpoint(
            links.groupBy("member").agg(num_slices.alias("member_slices"))
        )
        hubs = (
            links.groupBy("hub")
            .agg(num_slices.alias("hub_slices"), F.count("*").alias("size"))
            .where("size > 1")
        )
        links = checkpoint(
            join_per_key(join_per_key(links, hubs, ["hub"]), members, ["member"])
        )
        expand_to_hubs = stack.enter_context(_frontier_expander(links, "member", "hub"))
        expand_to_members = stack.enter_context(
            _frontier_expander(links, "hub", "member")
        )

        source_members = sources.select(
            col(member_col).cast(links.schema["member"].dataType).alias("member")
        )
        next_frontier = (
            source_members.dropna().distinct().join(members, "member", "left")
        )
        schema = next_frontier.schema.toDDL()
        prev_frontier = next_frontier.limit(0)
        for hops in count():
            next_frontier.write.parquet(f"{levels_dir}/hops={hops}")
            frontier = spark.read.schema(schema).parquet(f"{levels_dir}/hops={hops}")
            if frontier.isEmpty():
                break
            next_frontier = expand_to_members(
                checkpoint(expand_to_hubs(frontier))
            ).join(frontier.union(prev_frontier), "member", "left_anti")
            prev_frontier = frontier
    return (
        spark.read.schema(f"{schema}, hops int")
        .parquet(levels_dir)
        .select(col("member").alias(member_col), "hops")
    )


def _band_predicate(bands: list[int]) -> str:
    """Build a range predicate for ``bands``, since cached batch statistics do not prune on a long IN list."""
    runs = [
        [band for _, band in run]
        for _, run in groupby(enumerate(sorted(bands)), lambda pair: pair[1] - pair[0])
    ]
    return (
        " OR ".join(f"band BETWEEN {run[0]} AND {run[-1]}" for run in runs) or "false"
    )


@contextmanager
def _frontier_expander(
    links: DataFrame, start: str, end: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function mapping materialized ``start`` nodes to their ``end`` neighbours. High-degree nodes are salted.

    The cache is derived from a materialized table, so partitions lost with an executor can be recomputed.
    """
    join_keys = ["band", start, "slice"]
    num_slices = col(f"{start}_slices")
    band = pmod(xxhash64(start), lit(BANDS)).alias("band")
    salted = links.select(
        band,
        start,
        pmod(xxhash64(end), num_slices).alias("slice"),
        end,
        f"{end}_slices",
    )
    cached = (
        salted.repartition(shuffle_partitions(links.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def expand_frontier(nodes: DataFrame) -> DataFrame:
        bands = [row.band for row in nodes.select(band).distinct().collect()]
        salted_nodes = nodes.select(
            band, start, explode(sequence(lit(0), num_slices - 1)).alias("slice")
        )
        return (
            cached.where(_band_predicate(bands))
            .join(salted_nodes, join_keys, "left_semi")
            .drop(*join_keys)
            .distinct()
        )

    try:
        yield expand_frontier
    finally:
        cached.unpersist()
