"""Process text as flat NumPy arrays within a task, in chunks of a few megabytes, with word and n-gram hashing."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

from larder.session import register_pickle_by_value

register_pickle_by_value(__name__)

CHUNK_BYTES = 4 * 2**20
# Odd multipliers for two independent polynomial hashes of word spans.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return row slices that split a string, binary or list-of-longs array into chunks of about ``chunk_bytes``."""
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64) * 8
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(values)])


def apply_in_chunks(
    function: Callable[..., pa.Array], schema: str, *columns: Column | str
) -> Column:
    """Apply ``function`` as an Arrow UDF, chunking each batch by the byte size of the first column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for row_slice in iter_chunk_slices(arrays[0]):
                yield function(*(array[row_slice] for array in arrays))

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every filter on its result.
    return arrow_udf(process_batches, schema).asNondeterministic()(struct(*columns))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into a struct array, for UDFs that return multiple fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects all output bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated keys, and all but one occurrence of each."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    match_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[match_indices + 1]] = True
    is_duplicated = is_redundant.copy()
    is_duplicated[order[match_indices]] = True
    return is_duplicated, is_redundant


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` has ``counts[t]``
    words, starting at word index ``firsts[t]`` and byte offset ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_to_bytes(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.firsts)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.diff(counts_to_offsets(word_values)[self.firsts])

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        return np.flatnonzero(
            np.arange(length, len(self) + length)
            <= np.repeat(self.firsts[1:], self.counts)
        )

    def covered_by(self, window_starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words covered by any of the given windows."""
        window_ends = np.zeros(len(self), np.int64)
        window_ends[window_starts] = window_starts + length
        return np.maximum.accumulate(window_ends) > np.arange(len(self))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        block_offsets = 8 * (
            np.arange(1, len(word_indices) + 1)
            - np.repeat(counts_to_offsets(extra_block_counts)[:-1], extra_block_counts)
        )
        blocks = (
            uint64_view[self.starts[word_indices] + block_offsets]
            & BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
        )
        np.add.at(hashes, word_indices, splitmix64(blocks ^ splitmix64(block_offsets)))
        return splitmix64(hashes + lengths.astype(np.uint64))


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, variant: int = 0
) -> np.ndarray:
    """Compute a polynomial hash of each span ``hashes[starts[i]:ends[i]]``, independent of the span's position."""
    multiplier = MULTIPLIERS[variant]
    powers, inverses = (
        np.full(len(hashes), pow(multiplier, sign, 2**64), np.uint64).cumprod()
        for sign in (1, -1)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), (hashes * powers).cumsum()])
    return splitmix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])
