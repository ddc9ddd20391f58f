"""Compare each operator with a brute-force Python implementation on random data with one hot key.

Block, band and stripe sizes are set far below their defaults so that most rows fall near a boundary.
"""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from larder.operators.asof import as_of_join
from larder.operators.batches import coalesce_batches
from larder.operators.combine import join_per_key, repeat_rows, merge_by_key
from larder.operators.cooccurrence import frequent_pairs, iter_cooccurrence_counts
from larder.operators.graph import (
    connected_components,
    contract_to_stars,
    shortest_hop_counts,
)
from larder.operators.latest import latest_per_key
from larder.operators.quantiles import exact_percentiles
from larder.operators.ranges import aggregate_forward_window, count_open_intervals
from larder.operators.sequences import (
    consecutive_runs,
    with_adjacent_values,
    with_next_time,
)
from tests.support import assert_results_equal, make_df, rows_of

SKEWED_KEYS = ["busy"] * 5 + ["a", "b", "c", None]
POINTS_SCHEMA = "key string, time timestamp_ntz, value long"

parametrize_seeds = pytest.mark.parametrize("seed", [1, 2])


def at(second: int) -> datetime:
    """Return a timestamp offset from just before the Unix epoch, so tests cover negative and positive block numbers."""
    return datetime(1969, 12, 31, 23, 55) + timedelta(seconds=second)


def generate_points(seed: int, count: int = 300, values=(0, 1, 1, None)) -> list[tuple]:
    """Generate random (key, time, value) rows that are unique on (key, time)."""
    rng = random.Random(seed)
    value_by_key_time = {
        (rng.choice(SKEWED_KEYS), at(rng.randrange(600))): rng.choice(values)
        for _ in range(count)
    }
    return [(*key_time, value) for key_time, value in value_by_key_time.items()]


def group_sorted_points_by_key(points: list[tuple]) -> list[list[tuple]]:
    sorted_points = sorted(points, key=lambda point: (point[0] or "", point[1]))
    return [list(group) for _, group in groupby(sorted_points, itemgetter(0))]


def test_latest_per_key_matches_null_keys_and_sorts_nulls_last(spark):
    df = make_df(
        spark,
        "key string, rank int",
        [(None, 1), (None, 2), ("a", None), ("a", 0), ("a", 0), ("b", None)],
    )
    assert rows_of(latest_per_key(df, ["key"], ["rank"])) == [
        ("a", 0),
        ("b", None),
        (None, 2),
    ]


def test_merge_by_key_and_join_per_key_are_null_safe(spark):
    left = make_df(spark, "key string, a int", [(None, 1), ("", 2)])
    right = make_df(spark, "key string, b int", [(None, 3), ("y", 4)])
    assert rows_of(merge_by_key([left, right], ["key"])) == [
        ("", 2, None),
        ("y", None, 4),
        (None, 1, 3),
    ]
    assert rows_of(join_per_key(left, right, ["key"], "left")) == [
        ("", 2, None),
        (None, 1, 3),
    ]


def test_repeat_rows_across_slices(spark):
    counts = {"none": 0, "one": 1, "exact": 4, "over": 5, "many": 41}
    result = repeat_rows(
        make_df(spark, "name string, times long", counts.items()), "times", slice_size=4
    )
    assert Counter(name for (name,) in rows_of(result)) == +Counter(counts)


@parametrize_seeds
def test_with_next_time(spark, seed):
    points = generate_points(seed)
    expected = [
        (*point, next_point and next_point[1])
        for series in group_sorted_points_by_key(points)
        for point, next_point in pairwise([*series, None])
    ]
    result = with_next_time(
        make_df(spark, POINTS_SCHEMA, points), ["key"], "time", "next", block_seconds=20
    )
    assert_results_equal(
        result, make_df(spark, f"{POINTS_SCHEMA}, next timestamp_ntz", expected)
    )


@pytest.mark.parametrize("block_seconds", [3, 40])
def test_with_adjacent_values(spark, block_seconds):
    def get_value_within_gap(point, other):
        return (
            other[2]
            if other and abs(point[1] - other[1]) <= timedelta(seconds=5)
            else None
        )

    points = generate_points(1, values=range(100))
    expected = [
        (
            *point,
            get_value_within_gap(point, prev_point),
            get_value_within_gap(point, next_point),
        )
        for series in group_sorted_points_by_key(points)
        for prev_point, point, next_point in zip(
            [None, *series], series, [*series[1:], None]
        )
    ]
    result = with_adjacent_values(
        make_df(spark, POINTS_SCHEMA, points),
        ["key"],
        "time",
        "value",
        5,
        block_seconds,
    )
    assert_results_equal(
        result, make_df(spark, f"{POINTS_SCHEMA}, previous long, next long", expected)
    )


@pytest.mark.parametrize(
    ("max_gap", "block_seconds"), [(None, 4), (None, 30), (6, 4), (6, 30)]
)
def test_consecutive_runs(spark, max_gap, block_seconds):
    points = generate_points(block_seconds)
    expected = []
    for series in group_sorted_points_by_key(points):
        runs = [[series[0]]]
        for prev_point, point in pairwise(series):
            if point[2] != prev_point[2] or (
                max_gap and (point[1] - prev_point[1]).seconds > max_gap
            ):
                runs.append([])
            runs[-1].append(point)
        for run, next_run in pairwise([*runs, [(None, None, None)]]):
            expected.append(
                (
                    run[0][0],
                    run[0][2],
                    run[0][1],
                    run[-1][1],
                    len(run),
                    *next_run[0][1:],
                )
            )

    result = consecutive_runs(
        make_df(spark, POINTS_SCHEMA, points),
        ["key"],
        "time",
        col("value"),
        max_gap=max_gap,
        block_seconds=block_seconds,
    )
    assert Counter(rows_of(result)) == Counter(expected)


@parametrize_seeds
@pytest.mark.parametrize("block_seconds", [25, 100_000])
def test_as_of_join(spark, seed, block_seconds):
    versions = generate_points(seed, 60, values=[*range(20), None])
    facts = [point[:2] for point in generate_points(seed + 10) + versions[:9] * 2] + [
        ("busy", None),
        ("new", at(5)),
    ]
    expected = []
    for key, time in facts:
        candidates = [
            version[1:]
            for version in versions
            if key and time and version[0] == key and version[1] <= time
        ]
        expected.append((key, time, *max(candidates, default=(None, None))))

    result = as_of_join(
        make_df(spark, "key string, sold timestamp_ntz", facts),
        make_df(spark, POINTS_SCHEMA, versions),
        ["key"],
        "sold",
        "time",
        block_seconds=block_seconds,
    )
    assert Counter(rows_of(result)) == Counter(expected)


@parametrize_seeds
def test_aggregate_forward_window(spark, seed):
    events = generate_points(seed, values=range(100)) + generate_points(
        seed + 5, values=range(100)
    )
    starts = [point[:2] for point in generate_points(seed + 10)]
    expected = []
    for key, start in starts:
        window_values = [
            value
            for k, time, value in events
            if k == key and start <= time < start + timedelta(seconds=10)
        ]
        expected.append(
            (key, start, len(window_values), max(window_values, default=None))
        )

    starts_df = make_df(spark, "key string, time timestamp_ntz", starts * 2)
    result = aggregate_forward_window(
        starts_df, make_df(spark, POINTS_SCHEMA, events), ["key"], "time", "value", 10
    )
    assert Counter(rows_of(result)) == Counter(expected)


@parametrize_seeds
def test_count_open_intervals(spark, seed):
    points = generate_points(seed, 80, values=[0, 1, 5, 10, 20, 200])
    intervals = [
        (key, start, start + timedelta(seconds=duration))
        for key, start, duration in points
    ]
    expected = []
    for key in set(SKEWED_KEYS):
        for tick in map(at, range(0, 900, 10)):
            if starts := [
                start for k, start, end in intervals if k == key and start <= tick < end
            ]:
                expected.append((key, tick, len(starts), (tick - min(starts)).seconds))

    intervals_df = make_df(
        spark, "key string, opened timestamp_ntz, closed timestamp_ntz", intervals
    )
    assert Counter(
        rows_of(count_open_intervals(intervals_df, ["key"], "opened", "closed", 10))
    ) == Counter(expected)


@parametrize_seeds
def test_exact_percentiles(spark, seed):
    points = [
        *generate_points(seed, values=[*range(-30, 60), None]),
        ("single", at(0), 7),
    ]
    quantiles = {"least": 0, "median": 0.5, "p90": 0.9, "greatest": 1}
    expected = []
    for series in group_sorted_points_by_key(points):
        values = [value for _, _, value in series if value is not None]
        expected.append(
            (
                series[0][0],
                len(values),
                np.mean(values),
                *np.quantile(values, list(quantiles.values())),
            )
        )

    result = exact_percentiles(
        make_df(spark, POINTS_SCHEMA, points), ["key"], "value", quantiles, band_width=8
    )
    schema = "key string, value_count long, mean double, least double, median double, p90 double, greatest double"
    assert_results_equal(result, make_df(spark, schema, expected))


def generate_groups(seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    items = [f"item{i}" for i in range(30)] + ["Zebra", "é", "😀", "ｚ", ""]
    return [sorted(rng.sample(items, rng.choice([1, 2, 3, 8]))) for _ in range(200)] + [
        sorted(items)
    ] * 2


@pytest.mark.parametrize(
    ("support", "large_group"), [(6, 100), (6, 10), (6, 3), (10, 3), (2, 10)]
)
def test_frequent_pairs(spark, support, large_group):
    groups = generate_groups(1)
    item_counts = Counter(item for items in groups for item in items)
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(groups))
        for (a, b), n in pair_counts.items()
        if n >= support
    ]
    baskets_df = make_df(
        spark,
        "basket int, item string",
        [(i, item) for i, items in enumerate(groups) for item in items],
    )
    nulls_df = make_df(
        spark,
        "basket int, item string",
        [(None, "item1"), (None, "item2"), (999, None)],
    )
    result = frequent_pairs(
        baskets_df.union(baskets_df).union(nulls_df), support, large_group=large_group
    )
    assert expected and rows_of(result) == sorted(expected)


def test_pair_counts_do_not_depend_on_chunks_or_stripes():
    groups = generate_groups(2)
    batches = pa.table({"items": groups}).to_batches(max_chunksize=7)
    pair_counts = Counter()
    for chunk in coalesce_batches(iter(batches), chunk_bytes=500):
        for stripe in iter_cooccurrence_counts(chunk.column(0), stripe_size=25):
            for row in stripe.to_pylist():
                pair_counts[row["item_a"], row["item_b"]] += row["groups_both"]
    assert pair_counts == Counter(
        pair for items in groups for pair in combinations(items, 2)
    )


def generate_memberships(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    edges = [(f"m{rng.randrange(150)}", f"h{rng.randrange(150)}") for _ in range(110)]
    skewed_edges = [(f"m{i}", "crowded") for i in range(100, 150)]
    return [
        *edges,
        *edges[:20],
        *skewed_edges,
        (None, "h1"),
        (None, "h2"),
        ("alone", None),
        ("m1", None),
        ("m2", None),
    ]


def compute_hop_distances(
    memberships: list[tuple], sources: set[str]
) -> dict[str, int]:
    hubs_by_member = defaultdict(set)
    for member, hub in memberships:
        if member and hub:
            hubs_by_member[member].add(hub)
    distances, frontier, hops = {}, sources, 0
    while frontier:
        distances |= dict.fromkeys(frontier, hops)
        hubs = {hub for member in frontier for hub in hubs_by_member[member]}
        frontier, hops = {
            member for member in hubs_by_member if hubs_by_member[member] & hubs
        } - distances.keys(), hops + 1
    return distances


def test_connected_components(spark):
    memberships = generate_memberships(1)
    expected = sorted(
        {
            (member, min(compute_hop_distances(memberships, {member})))
            for member, _ in memberships
            if member
        }
    )
    assert (
        rows_of(
            connected_components(
                make_df(spark, "lot string, hub string", memberships), "lot", "hub"
            )
        )
        == expected
    )


def test_long_chain_across_partitions_contracts_to_one_star(spark):
    nodes = random.Random(3).sample(range(500), 500)
    edges_df = make_df(
        spark,
        "node long, parent long",
        [(max(pair), min(pair)) for pair in pairwise(nodes)] + [(901, 900)],
    )
    assert rows_of(contract_to_stars(edges_df.repartition(8))) == [
        (node, 0) for node in range(1, 500)
    ] + [(901, 900)]


@pytest.mark.parametrize("sources", [{"m120", "m3", "alone"}, set()])
def test_shortest_hop_counts(spark, sources):
    memberships = generate_memberships(2)
    sources_df = make_df(
        spark, "lot string", [(source,) for source in (*sources, None)]
    )
    result = shortest_hop_counts(
        sources_df, make_df(spark, "lot string, hub string", memberships), "lot", "hub"
    )
    assert rows_of(result) == sorted(
        compute_hop_distances(memberships, sources).items()
    )


def test_shortest_hop_counts_on_long_chain_with_high_degree_hub_and_member(spark):
    chain_edges = [
        (f"m{step + offset:02d}", f"h{step}") for step in range(12) for offset in (0, 1)
    ]
    hub_edges = [(f"crowd{i}", "h3") for i in range(9)]
    spoke_edges = [
        (member, f"spoke{i}") for i in range(9) for member in ("m06", f"rim{i}")
    ]
    edges_df = make_df(
        spark,
        "member string, hub string",
        [*chain_edges, *hub_edges, *spoke_edges, ("alone", "own"), ("far", "off")],
    )
    sources_df = make_df(spark, "member string", [["m00"], ["alone"], ["unlinked"]])
    expected = {f"m{step:02d}": step for step in range(13)} | {
        "alone": 0,
        "unlinked": 0,
    }
    expected |= {
        f"{prefix}{i}": hops
        for prefix, hops in (("crowd", 4), ("rim", 7))
        for i in range(9)
    }
    assert (
        dict(
            rows_of(
                shortest_hop_counts(
                    sources_df, edges_df, "member", "hub", links_per_slice=2
                )
            )
        )
        == expected
    )
