"""Helpers shared by both tokenization operators: per-worker tokenizers and a cache to avoid re-encoding words.

Token ids are stored in binary columns as little-endian unsigned 32-bit integers, the format a data loader reads.
"""

import codecs
import os
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from larder.llm.arrays import to_binary_array, flatten_to_bytes, apply_in_chunks
from larder.session import register_pickle_by_value

register_pickle_by_value(__name__)

ID_TYPE = np.dtype("<u4")
CACHED_SEGMENTS = 1_000_000
# Segments whose character count plus token count exceeds this rarely recur, so they are encoded but not cached.
LONGEST_CACHED = 32
MAX_TOKENIZER_BYTES = 128 * 2**20
# Possible first bytes of a whitespace character in UTF-8.
WHITESPACE_LEAD_BYTES = [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
# Byte-level vocabularies map these bytes to themselves, and the others to consecutive code points from U+0100.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
SYMBOL_TO_BYTE = {chr(byte): byte for byte in VISIBLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(VISIBLE_BYTES)))
}
BYTE_TO_SYMBOL = "".join(sorted(SYMBOL_TO_BYTE, key=SYMBOL_TO_BYTE.get))
# The byte-level pre-tokenizer never splits a space and the Latin-1 letters that follow it.
SINGLE_PRETOKEN_PATTERN = re.compile(" [A-Za-zÀ-ÖØ-öø-ÿ]+")
WORD_TERMINATORS = b".,\n"
PROBE_TEXT = (
    "It's 12,5°C  in\n\n New York's 'café', e.g. one.\nOr two ... of\t the 漢字   "
)

Built = TypeVar("Built")
SegmentEncoder = Callable[[Sequence[str]], Iterable[Sequence[int]]]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read the JSON of a ``tokenizers`` file, rejecting tokenizers that do not start a new token at every word."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to send to every worker")
    definition = Path(path).read_text(encoding="utf-8")
    find_safe_terminators(build_plain_tokenizer(definition))
    return definition


def find_safe_terminators(tokenizer: Tokenizer) -> bytes:
    """Return the characters, other than space, that can be split from the preceding word without changing token ids."""

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe = PROBE_TEXT + "".join(
        f"a  {token.content}  b"
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    for terminators in (WORD_TERMINATORS, b""):
        segmented_ids, _ = SegmentCache(
            lambda segments: map(encode_text, segments), terminators
        ).encode(pa.array([probe]))
        if segmented_ids.tolist() == encode_text(probe):
            return terminators
    raise ValueError(
        "The tokenizer does not encode words independently of their neighbours"
    )


def build_plain_tokenizer(definition: str) -> Tokenizer:
    """Build a ``Tokenizer`` from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cache_per_worker(
    spark: SparkSession, factory: Callable[[str], Built], definition: str
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``factory(definition)`` on each worker and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["definition"])
        return cache["built"]

    return get_or_create


def _find_segment_boundaries(
    data: np.ndarray, offsets: np.ndarray, terminators: bytes
) -> np.ndarray:
    """Return the byte offsets at which to split texts: before a word's leading space and before its terminator."""
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = np.isin(data[spaces + 1], WHITESPACE_LEAD_BYTES, invert=True)
    is_boundary[offsets - 1] = False
    for terminator in terminators:
        positions = np.flatnonzero(data == terminator)
        is_boundary[positions] = (data[positions - 1] >= ord("a")) & (
            data[positions - 1] <= ord("z")
        )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class SegmentCache:
    """Encodes texts by splitting them at boundaries no token can span, and caching each segment's token ids.

    A full cache evicts its newest entries (LIFO), because the segments seen first tend to be the most frequent.
    """

    def __init__(
        self,
        encode: SegmentEncoder,
        terminators: bytes = b"",
        capacity: int = CACHED_SEGMENTS,
    ):
        self._encode = encode
        self._closers = terminators
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. Nulls are treated as empty."""
        data, offsets = flatten_to_bytes(texts)
        boundaries = _find_segment_boundaries(data, offsets, self._closers)
        segments = (
            to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        )
        distinct_encodings = self._packed_ids(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        packed, packed_offsets = flatten_to_bytes(
            pa.array(distinct_encodings, pa.large_binary()).take(segments.indices)
        )
        return (
            packed.view(ID_TYPE),
            packed_offsets[boundaries.searchsorted(offsets)] // ID_TYPE.itemsize,
        )

    def _packed_ids(self, segments: list[str]) -> list[bytes]:
        encodings = list(map(self._known.get, segments))
        cache_misses = [
            index for index, packed in enumerate(encodings) if packed is None
        ]
        while self._known and len(self._known) + len(cache_misses) > self._capacity:
            self._known.popitem()
        for index, ids in zip(
            cache_misses, self._encode([segments[index] for index in cache_misses])
        ):
            encodings[index] = struct.pack(f"<{len(ids)}I", *ids)
            if len(segments[index]) + len(ids) <= LONGEST_CACHED:
                self._known[segments[index]] = encodings[index]
        return encodings


def library_encoder(definition: str) -> SegmentCache:
    """Build a ``SegmentCache`` backed by the ``tokenizers`` library.

    Pre-tokenization costs more than encoding, so a word known to be a single pre-token is passed directly to the model.
    """
    tokenizer = build_plain_tokenizer(definition)
    tokenize_pretoken = tokenizer.model.tokenize
    supports_fast_path = (
        tokenizer.normalizer is None
        and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
        and not any(
            token.content.strip().isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )

    def encode_segment(segment: str) -> list[int]:
        if supports_fast_path and SINGLE_PRETOKEN_PATTERN.fullmatch(segment):
            pretoken, _ = codecs.charmap_decode(
                segment.encode(), "strict", BYTE_TO_SYMBOL
            )
            return [token.id for token in tokenize_pretoken(pretoken)]
        return tokenizer.encode(segment, add_special_tokens=False).ids

    return SegmentCache(
        lambda segments: map(encode_segment, segments), find_safe_terminators(tokenizer)
    )


def unpack_token_ids(token_ids: Column | str) -> Column:
    """Convert a binary column of token ids to ``array<int>``. Nulls become empty arrays."""

    def unpack(packed: pa.Array) -> pa.ListArray:
        data, offsets = flatten_to_bytes(packed)
        return pa.ListArray.from_arrays(
            (offsets // ID_TYPE.itemsize).astype(np.int32), data.view("<i4")
        )

    return apply_in_chunks(unpack, "array<int>", token_ids)
