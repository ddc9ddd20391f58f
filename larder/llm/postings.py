"""Self-join documents on hashed fragments, for workloads with about one posting per word.

One row per posting would take several times the size of the corpus. Each task therefore packs its postings
into one row of binary columns per hash bucket before the shuffle. The bucket count scales with the corpus,
so a bucket always fits in a task. Matches are shuffled back to their documents in the same way. More buckets
mean fewer postings per packed row, falling to about one at a few terabytes of text.

The join never generates pairs; it only flags postings that have a match. Matches within a chunk are resolved
map-side and sent to arbitrary buckets, so a hot fragment reaches its hash bucket only once per chunk.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from larder.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    counts_to_offsets,
    duplicate_masks,
    iter_chunk_slices,
    splitmix64,
)
from larder.session import register_pickle_by_value, shuffle_partitions

register_pickle_by_value(__name__)

# A word and its separator take at least two bytes, so this is under 4.2 million postings.
TEXT_BYTES_PER_BUCKET = 8 * 2**20
RESOLVED_PER_BUCKET = 64
NULL_ID_RANK = 2**63 - 1

Fields = dict[str, np.ndarray]


def document_key() -> dict[str, Column]:
    """Return the columns that identify and order documents: the id, nulls last, with a text hash as tiebreaker."""
    return {
        "rank": coalesce(col("doc_id").cast("long"), lit(NULL_ID_RANK)),
        "text_hash": xxhash64("text"),
    }


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the ``document_key`` columns."""
    return documents.select("doc_id", "text").withColumns(document_key())


def bucket_count(documents: DataFrame) -> int:
    """Return a bucket count sized for one posting per word, as a multiple of the shuffle partition count."""
    num_partitions = shuffle_partitions(documents.sparkSession)
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    return num_partitions * (1 + text_bytes // (TEXT_BYTES_PER_BUCKET * num_partitions))


def _packed(fields: Fields, bucket_ids: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack fields into binary columns, with one row per distinct value of ``bucket_ids`` modulo ``num_buckets``."""
    bucket_ids = (bucket_ids % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    unique_ids, sizes = np.unique(bucket_ids[order], return_counts=True)
    columns = {
        name: to_binary_array(values[order], counts_to_offsets(sizes))
        for name, values in fields.items()
    }
    return pa.record_batch({"bucket": unique_ids.astype(np.int32)} | columns)


def _packed_schema(dtypes: dict[str, type]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in dtypes)])


def _apply_per_bucket(
    packed: DataFrame,
    dtypes: dict[str, type],
    func: Callable[[Fields], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle packed rows by bucket and apply ``func`` to each complete bucket's unpacked fields."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        return func(
            {
                name: flatten_to_bytes(bucket[name].combine_chunks())[0].view(dtype)
                for name, dtype in dtypes.items()
            }
        )

    partitioned = packed.repartitionById(
        shuffle_partitions(packed.sparkSession), "bucket"
    )
    return partitioned.groupBy("bucket").applyInArrow(process_bucket, schema)


@dataclass(frozen=True)
class PostingJoin:
    """Specification of a posting join. It is serialized to executors, so it must not depend on a SparkSession.

    ``post`` maps a chunk of rows to a 64-bit hash per fragment, whose upper 32 bits select the bucket, and to
    fields: a ``key`` that distinguishes fragments within a bucket, then the location fields in ``places``. A
    posting matches if another has the same key; with ``later_only``, the other must have an earlier location.
    ``report`` receives all matched locations for a subset of documents, each with its match count in ``count_all``.
    """

    post: Callable[[pa.RecordBatch], tuple[np.ndarray, Fields]]
    key_type: type
    places: dict[str, type]
    report: Callable[[pa.Table], pa.Table]
    report_schema: str
    later_only: bool = False

    def send(
        self, dtypes: dict, num_buckets: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Generate each chunk's postings, resolve matches within the chunk, and pack the postings by bucket."""
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"])
        ):
            hashes, fields = self.post(chunk)
            fields["matched"], redundant = self._match(fields | {"key": hashes})
            fields["key"] = np.where(redundant, 0, fields["key"])
            bucket_ids = hashes >> 32
            bucket_ids[redundant] = (
                rng.integers(num_buckets)
                + np.arange(redundant.sum()) // RESOLVED_PER_BUCKET
            )
            emit_mask = fields["matched"] | ~redundant
            output_fields = {
                name: fields[name][emit_mask].astype(dtype)
                for name, dtype in dtypes.items()
            }
            yield _packed(output_fields, bucket_ids[emit_mask], num_buckets)

    def _match(self, fields: Fields) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the matched postings and of those that are redundant for matching across chunks."""
        matched, redundant = duplicate_masks(fields["key"])
        if not self.later_only or not matched.any():
            return matched, redundant
        order = np.flatnonzero(matched)
        order = order[
            np.lexsort(
                [fields[name][order] for name in reversed(["key", *self.places])]
            )
        ]
        keys = fields["key"][order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        earliest = order[is_group_start][is_group_start.cumsum() - 1]
        redundant[order] = ~is_group_start
        matched[order] = np.any(
            [fields[name][order] != fields[name][earliest] for name in self.places],
            axis=0,
        )
        return matched, redundant

    def resolve(self, num_buckets: int, fields: Fields) -> pa.Table:
        """Count a bucket's matches by location and re-bucket the counts by document."""
        matched = fields["matched"] | self._match(fields)[0]
        locations = pa.table({name: fields[name][matched] for name in self.places})
        count_table = locations.group_by(
            list(self.places), use_threads=False
        ).aggregate([([], "count_all")])
        counts = {
            name: count_table[name].to_numpy() for name in count_table.column_names
        }
        doc_hashes = splitmix64(counts["text_hash"] + counts.get("rank", 0))
        return pa.table(_packed(counts, doc_hashes, num_buckets))


def run_posting_join(
    join: PostingJoin, texts: DataFrame, num_buckets: int
) -> DataFrame:
    """Run the join on rows from ``select_keyed_texts`` and return the reports for all documents with a match."""
    posting_dtypes = {"key": join.key_type, **join.places, "matched": bool}
    match_dtypes = {**join.places, "count_all": np.int64}
    # Sort so that a retried task produces the same chunks and sends every posting to the same bucket.
    sorted_df = texts.sortWithinPartitions("rank", "text_hash")
    postings = sorted_df.mapInArrow(
        lambda batches: join.send(posting_dtypes, num_buckets, batches),
        _packed_schema(posting_dtypes),
    )
    matches = _apply_per_bucket(
        postings,
        posting_dtypes,
        partial(join.resolve, num_buckets),
        _packed_schema(match_dtypes),
    )
    return _apply_per_bucket(
        matches,
        match_dtypes,
        lambda fields: join.report(pa.table(fields)),
        join.report_schema,
    )
