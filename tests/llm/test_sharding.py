"""Tests for the Feistel permutation, shard assignment and shard output files."""

from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from larder.llm.queries import sharded_documents
from larder.llm.sharding import Permutation, assign_shards, write_shards
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, documents
from tests.support import rows_of


def expected_shard_positions(row_count: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted(
        (position % num_shards, position // num_shards) for position in range(row_count)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1025, 10_101])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=9)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(col("id"))
    )
    ids, positions, restored = zip(
        *rows_of(
            permuted_df.withColumn("undone", permutation.backward(col("position")))
        )
    )
    assert tuple(sorted(positions)) == restored == ids
    if size > 1000:
        assert abs(np.corrcoef(ids, positions)[0, 1]) < 0.1
        assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.1


def test_permutation_supports_sizes_beyond_32_bits(spark):
    permutation = Permutation(10**12 + 7)
    permuted_df = spark.range(10**12 - 500, 10**12 + 7).withColumn(
        "position", permutation.forward(col("id"))
    )
    is_invalid = (permutation.backward(col("position")) != col("id")) | (
        col("position") >= permutation.size
    )
    assert permuted_df.where(is_invalid).isEmpty()


def test_shard_assignment_depends_on_seed_not_row_order_or_partitioning(spark):
    rows = [(n // 3, f"text {n}") for n in range(200)]
    baseline, repartitioned, reseeded = (
        rows_of(
            assign_shards(
                documents(spark, input_rows).repartition(num_partitions), 7, seed
            )
        )
        for input_rows, num_partitions, seed in (
            (rows, 2, 0),
            (rows[::-1], 5, 0),
            (rows, 2, 1),
        )
    )
    assert baseline == repartitioned != reseeded


def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (20, "x" * 3_000_000),
        *[(21, "again")] * 60,
    ]
    sharded_df = assign_shards(
        support.with_clashing_columns(documents(spark, rows), "shard", "position"), 4
    )
    assert rows_of(sharded_df, "shard", "slot") == expected_shard_positions(
        len(rows), 4
    )
    assert rows_of(sharded_df, "doc_id", "text") == rows_of(documents(spark, rows))
    support.assert_columns_untouched(sharded_df)
    assert assign_shards(make_corpus(spark, []), 4).isEmpty()


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(make_corpus(spark, map(str, range(300))), 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(100))


def test_report_on_sample_data(spark, tiny_data):
    report = sharded_documents(spark, tiny_data)
    encoded = {
        doc_id: (text or "").encode()
        for doc_id, text in support.sample_texts(tiny_data).items()
    }
    assert rows_of(report, "doc_id", "size", "text_crc32") == [
        (n, len(b) + 16, crc32(b)) for n, b in encoded.items()
    ]
    assert rows_of(report, "shard", "slot") == expected_shard_positions(
        len(encoded), 40
    )
