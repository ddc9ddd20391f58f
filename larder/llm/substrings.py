"""Exact substring deduplication: remove passages that occur earlier in the corpus, using seed-and-extend.

1. Seed. Winnowing (Schleimer, Wilkerson and Aiken, 2003) gives every window of the threshold length one
   anchor: its word n-gram with the smallest hash. Identical windows have identical anchors, and about one word
   in seven starts one. Documents are joined on their anchors, and an anchor that occurs more than once is a seed.
2. Extend. Each seed is extended to every window of the threshold length that has it as its anchor. All
   occurrences of a seed are extended together and compared by hash rather than pairwise, so a passage in a
   million documents costs a million comparisons and no match is missed.
3. Extensions that match an earlier one are merged into maximal duplicate spans, which are removed.

Duplicates shorter than the threshold are kept. Extensions are compared by a 64-bit hash within a bucket
chosen by an independent hash, so the probability of a false match is below 1e-12 at any corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    counts_to_offsets,
    apply_in_chunks,
    hash_spans,
    to_struct_array,
)
from larder.llm.columns import join_lookup, unique_column_name, with_struct_fields
from larder.llm.postings import (
    Fields,
    PostingJoin,
    bucket_count,
    document_key,
    select_keyed_texts,
    run_posting_join,
)
from larder.session import materialize, register_pickle_by_value, working_tables

register_pickle_by_value(__name__)

POSITION_FIELDS = {"rank": np.int64, "text_hash": np.int64, "start": np.int32}
POSITIONS_SCHEMA = "rank long, text_hash long, starts array<int>"
DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, length: long>>"


def remove_duplicate_substrings(
    documents: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` consecutive words that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a lower position in the same one;
    windows are matched against the original input. ``text`` is replaced by the remaining text, with its whitespace
    preserved. Adds the original ``n_words``, ``n_removed``, and ``removed_spans``: the maximal duplicate spans,
    each as a zero-based word index and a length.

    Null texts stay null and have no words; empty and short ones are unchanged, and long ones are not truncated.
    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text
    count as one document, and each gets its result. Empty input gives empty output, and existing columns with
    the same names as the added ones are overwritten.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("An anchor must have at least one word and fit in a window")
    matcher = _SubstringMatcher(min_words, anchor_words)
    seed_join = PostingJoin(
        matcher.anchors,
        np.uint32,
        POSITION_FIELDS,
        _collect_match_positions,
        POSITIONS_SCHEMA,
    )
    extend_join = PostingJoin(
        matcher.extensions,
        np.uint64,
        POSITION_FIELDS,
        _collect_match_positions,
        POSITIONS_SCHEMA,
        later_only=True,
    )

    texts = select_keyed_texts(documents)
    n_buckets = bucket_count(documents)
    with working_tables(documents.sparkSession, "seeds") as store:
        seeds = store(run_posting_join(seed_join, texts, n_buckets))
        duplicates = materialize(
            run_posting_join(
                extend_join, texts.join(seeds, ["rank", "text_hash"]), n_buckets
            ),
            "repeats",
        )

    starts_col = unique_column_name(documents, "starts")
    joined = join_lookup(
        documents, document_key(), duplicates.withColumnRenamed("starts", starts_col)
    )
    return with_struct_fields(
        joined, apply_in_chunks(matcher.cut, DEDUP_RESULT_SCHEMA, "text", starts_col)
    ).drop(starts_col)


def _collect_match_positions(matches: pa.Table) -> pa.Table:
    positions = matches.group_by(["rank", "text_hash"], use_threads=False).aggregate(
        [("start", "list")]
    )
    return positions.rename_columns({"start_list": "starts"})


def _to_chunk_word_indices(words: TokenizedTexts, starts: pa.ListArray) -> np.ndarray:
    """Convert per-text word positions to word indices within the chunk."""
    return starts.flatten().to_numpy() + np.repeat(
        words.firsts[:-1], starts.value_lengths().fill_null(0).to_numpy()
    )


def _build_position_fields(
    chunk: pa.RecordBatch, words: TokenizedTexts, word_indices: np.ndarray
) -> Fields:
    text_indices = words.owners[word_indices]
    fields = {
        name: chunk[name].to_numpy()[text_indices] for name in ("rank", "text_hash")
    }
    return fields | {"start": word_indices - words.firsts[text_indices]}


@dataclass(frozen=True)
class _SubstringMatcher:
    """The executor-side steps of substring deduplication, each applied to a chunk of documents."""

    min_words: int
    anchor_words: int

    def winnow(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every window and of its anchor. Ties go to the leftmost anchor."""
        ngram_starts = np.arange(max(len(words) - self.anchor_words + 1, 0))
        rolling_min = hash_spans(
            hashes, ngram_starts, ngram_starts + self.anchor_words
        ) << 32 | ngram_starts.astype(np.uint64)
        width = 1
        ngrams_per_window = self.min_words - self.anchor_words + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_starts = words.windows(self.min_words)
        return window_starts, (rolling_min[window_starts] & 0xFFFFFFFF).astype(np.int64)

    def anchors(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, Fields]:
        """Emit one posting per anchor, keyed by a second hash because the winnowing hash is biased towards small values."""
        words = TokenizedTexts(chunk["text"])
        hashes = words.hashes()
        _, window_anchors = self.winnow(words, hashes)
        anchors = window_anchors[np.diff(window_anchors, prepend=-1) != 0]
        keys = hash_spans(hashes, anchors, anchors + self.anchor_words, variant=1)
        return keys, {"key": keys} | _build_position_fields(chunk, words, anchors)

    def extensions(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, Fields]:
        """Emit a posting for every window whose anchor is a seed."""
        words = TokenizedTexts(chunk["text"])
        hashes = words.hashes()
        window_starts, window_anchors = self.winnow(words, hashes)
        is_seed = words.covered_by(_to_chunk_word_indices(words, chunk["starts"]), 1)
        starts = window_starts[is_seed[window_anchors]]
        bucket_hashes, keys = (
            hash_spans(hashes, starts, starts + self.min_words, variant)
            for variant in (0, 1)
        )
        return bucket_hashes, {"key": keys} | _build_position_fields(
            chunk, words, starts
        )

    def cut(self, texts: pa.Array, starts: pa.ListArray) -> pa.StructArray:
        """Merge matched windows into maximal spans, and remove each span along with its trailing whitespace."""
        words = TokenizedTexts(texts)
        is_removed = words.covered_by(
            _to_chunk_word_indices(words, starts), self.min_words
        )
        continues_span = np.zeros(len(words) + 1, bool)
        continues_span[1:-1] = is_removed[:-1] & is_removed[1:]
        continues_span[words.firsts] = False
        span_starts = np.flatnonzero(is_removed & ~continues_span[:-1])
        span_ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
        text_indices = words.owners[span_starts]
        span_offsets = np.searchsorted(span_starts, words.firsts)

        byte_starts = words.starts[span_starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[span_ends],
            words.offsets[text_indices + 1],
        )
        run_lengths = np.diff(
            np.column_stack([byte_starts, byte_ends]).ravel(),
            prepend=0,
            append=len(words.data),
        )
        retained_bytes = words.data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        deduplicated = to_binary_array(
            retained_bytes,
            words.offsets - counts_to_offsets(byte_ends - byte_starts)[span_offsets],
        ).view(pa.string())

        spans = to_struct_array(
            start=span_starts - words.firsts[text_indices],
            length=span_ends - span_starts,
        )
        return to_struct_array(
            text=pc.if_else(texts.is_valid(), deduplicated, None),
            n_words=words.counts,
            n_removed=words.per_text(is_removed),
            removed_spans=pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans
            ),
        )
