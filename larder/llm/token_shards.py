"""Store a tokenized corpus as wavelet matrix shards that support scans, range reads and token lookups.

The corpus is a single sequence of token IDs: documents sorted by ID, each followed by an end-of-document token.
A shard holds consecutive whole documents, stored as a single-row zstd Parquet file with the matrix's bit planes
and the document IDs and lengths. Spark's writer commits the files, so task retries do not create duplicates.

Each shard records its offset within its range partition. Global offsets are derived from a prefix sum of the
partition sizes, so writing needs only one pass.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from larder.llm.arrays import to_binary_array, counts_to_offsets, iter_chunk_slices
from larder.llm.ordering import sort_by_range
from larder.llm.segments import (
    ID_TYPE,
    library_encoder,
    cache_per_worker,
    read_tokenizer,
)
from larder.llm.wavelet import WaveletMatrix
from larder.session import register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_SCHEMA = "part int, begin long, end long, doc_ids array<long>, doc_lengths array<long>, planes binary"
SHARD_TOKENS = 2**22


def write_token_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> "TokenShards":
    """Tokenize ``text`` with the ``tokenizers`` library and write the shards to a new directory at ``path``.

    A shard is closed once it reaches ``shard_tokens`` tokens; documents are never split. Null or empty text
    produces only ``eos_token_id``. Rows are sorted by ``doc_id`` (nulls last), with ties broken by text hash, and
    duplicates are kept. Other columns are ignored, and empty input produces an empty corpus.
    """
    if not 0 <= eos_token_id < 2**32 or shard_tokens < 1:
        raise ValueError(
            "The end id must be an unsigned 32-bit integer, and a shard must hold a token"
        )
    get_encoder = cache_per_worker(
        documents.sparkSession, library_encoder, read_tokenizer(tokenizer_path)
    )

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"])
        ):
            ids, offsets = get_encoder().encode(chunk["text"])
            ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
            yield from zip(
                chunk["doc_id"].to_pylist(),
                np.split(ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1]),
            )

    sorted_docs = sort_by_range(
        documents.select("doc_id", "text"), [asc_nulls_last("doc_id"), xxhash64("text")]
    )
    shards = sorted_docs.mapInArrow(
        lambda batches: _iter_shard_batches(encode_documents(batches), shard_tokens),
        SHARD_SCHEMA,
    )
    shards.write.options(
        maxRecordsPerFile=1, **{"parquet.enable.dictionary": False}
    ).parquet(path, compression="zstd")
    return TokenShards(documents.sparkSession, path)


def _iter_shard_batches(
    documents: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    end = 0
    while True:
        begin, doc_ids, sequences = end, [], []
        for doc_id, ids in documents:
            doc_ids.append(doc_id)
            sequences.append(ids)
            end += len(ids)
            if end - begin >= shard_tokens:
                break
        if not doc_ids:
            return
        yield pa.record_batch(
            {
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "begin": [begin],
                "end": [end],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_lengths": [[len(ids) for ids in sequences]],
                "planes": [
                    WaveletMatrix.build(np.concatenate(sequences)).planes.tobytes()
                ],
            }
        )


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix


class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = spark.read.schema(SHARD_SCHEMA).parquet(path)
        part_sizes = dict(self._files.groupBy("part").agg(F.max("end")).collect())
        part_ids = range(max(part_sizes, default=0) + 1)
        *self._part_starts, self.n_tokens = accumulate(
            (part_sizes.get(part, 0) for part in part_ids), initial=0
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and binary ``token_ids``, including EOS."""

        def decode_documents(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "token_ids": to_binary_array(
                    shard.matrix.ids().astype(ID_TYPE), shard.doc_offsets
                ),
            }

        return self._ask(
            decode_documents, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for ``[start, stop)``, reading only overlapping shards' bit planes."""

        def read_range(shard: _Shard) -> dict:
            positions = np.arange(
                max(start - shard.start, 0),
                min(stop - shard.start, shard.matrix.length),
            )
            return {
                "position": shard.start + positions,
                "token_id": shard.matrix.access(positions),
            }

        part = col("part")
        first, last = (
            max(bisect_right(self._part_starts, position) - 1, 0)
            for position in (start, stop)
        )
        ends_after_start = (part > first) | (
            (part == first) & (col("end") > start - self._part_starts[first])
        )
        begins_before_stop = (part < last) | (
            (part == last) & (col("begin") < stop - self._part_starts[last])
        )
        return self._ask(
            read_range,
            "position long, token_id long",
            ends_after_start & begins_before_stop,
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each given ``token_id`` using rank queries, without decoding the shards."""
        query_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: _Shard) -> dict:
            return {
                "token_id": query_ids,
                "found": shard.matrix.rank(
                    query_ids, np.full_like(query_ids, shard.matrix.length)
                ),
            }

        shard_counts = self._ask(count_tokens, "token_id long, found long")
        return shard_counts.groupBy("token_id").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Find each ``position`` of a token, with its ``doc_id`` and in-document ``offset``, using select queries."""

        def locate_token(shard: _Shard) -> dict:
            (count,) = shard.matrix.rank(
                np.array([token_id]), np.array([shard.matrix.length])
            )
            positions = shard.matrix.select(token_id, np.arange(count))
            doc_indices = shard.doc_offsets.searchsorted(positions, "right") - 1
            offsets = positions - shard.doc_offsets[doc_indices]
            return {
                "position": shard.start + positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._ask(locate_token, "position long, doc_id long, offset long")

    def _ask(
        self,
        query_fn: Callable[[_Shard], dict],
        schema: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        part_starts = self._part_starts

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                start = part_starts[row["part"].as_py()] + row["begin"].as_py()
                offsets = counts_to_offsets(row["doc_lengths"].values.to_numpy())
                matrix = WaveletMatrix.from_bytes(
                    row["planes"].as_buffer(), int(offsets[-1])
                )
                yield pa.record_batch(
                    query_fn(_Shard(start, row["doc_ids"].values, offsets, matrix))
                )

        return (
            self._files if predicate is None else self._files.where(predicate)
        ).mapInArrow(query_shards, schema)
