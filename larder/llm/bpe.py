"""Linear-time byte-pair encoding (BPE) using dynamic programming over prefixes, and the matching decoder.

Two tokens are compatible if encoding their concatenated text yields the same two tokens. A token sequence is
the encoding of its text if and only if all adjacent pairs are compatible (van Antwerpen and Neubeck, 2024). Each
prefix therefore has a unique last token: the suffix compatible with the last token of the remaining prefix.
An Aho-Corasick automaton finds the suffixes that are tokens, and backtracking through the stored last tokens
recovers the encoding without applying any merges.

Normalization and pre-tokenization are delegated to the components defined in the tokenizer file.
"""

import json
import re
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from larder.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    counts_to_offsets,
    apply_in_chunks,
    to_struct_array,
)
from larder.llm.columns import with_struct_fields
from larder.llm.segments import (
    SYMBOL_TO_BYTE,
    ID_TYPE,
    SegmentCache,
    cache_per_worker,
    build_plain_tokenizer,
    read_tokenizer,
    find_safe_terminators,
)
from larder.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sentinel for the end-of-word suffix in the automaton; it cannot collide with a byte-level symbol.
WORD_END = " "
# These cache limits keep memory to about 350 MB per worker, including the automaton.
CACHED_PAIRS = 2**18
CACHED_SEGMENTS = 500_000


def encode_documents(
    documents: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching the ``tokenizers`` library without inserting special tokens.

    ``with_decoded`` also adds ``decoded`` (see ``decode_documents``) in the same pass. Special token strings in
    the text are encoded as those tokens. Null and empty texts produce no IDs, and long texts are never truncated.
    Rows are encoded independently without a shuffle, so duplicates and nulls do not affect other rows and empty
    input gives empty output. Existing columns with the same names as the output columns are overwritten.
    """
    get_codec = _worker_codec_factory(documents, tokenizer_path)

    def encode_chunk(texts: pa.Array) -> pa.StructArray:
        ids, offsets = get_codec().encode(texts)
        extra_fields = (
            {"decoded": get_codec().decode(ids, offsets)} if with_decoded else {}
        )
        return to_struct_array(
            token_ids=to_binary_array(ids, offsets),
            n_tokens=np.diff(offsets),
            **extra_fields,
        )

    schema = "token_ids binary, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )
    return with_struct_fields(documents, apply_in_chunks(encode_chunk, schema, "text"))


def decode_documents(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, matching the ``tokenizers`` library with special tokens kept.

    Nulls are treated as empty, unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    get_codec = _worker_codec_factory(df, tokenizer_path)

    def decode_chunk(token_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_to_bytes(token_ids)
        return get_codec().decode(data.view(ID_TYPE), offsets // ID_TYPE.itemsize)

    return df.withColumn(
        "decoded", apply_in_chunks(decode_chunk, "string", "token_ids")
    )


def _worker_codec_factory(df: DataFrame, tokenizer_path: str) -> Callable[[], "Codec"]:
    definition = read_tokenizer(tokenizer_path)
    config = json.loads(definition)
    model = config["model"]
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
        or any(
            token["single_word"] or token["normalized"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(f"{tokenizer_path} is no plain byte-level BPE tokenizer")
    return cache_per_worker(df.sparkSession, Codec, definition)


class PrefixEncoder:
    """BPE encoder for one byte-level pre-token. Every merge must create a new token from previously defined ones."""

    def __init__(
        self,
        vocabulary: dict[str, int],
        merges: Sequence[Sequence[str]],
        word_end_suffix: str = "",
    ):
        self._word_end = WORD_END if word_end_suffix else ""
        token_strings = {vocabulary[symbol]: symbol for symbol in SYMBOL_TO_BYTE}
        token_strings |= {
            vocabulary[symbol + word_end_suffix]: symbol + self._word_end
            for symbol in SYMBOL_TO_BYTE
        }
        self._rank_of_token = dict.fromkeys(token_strings, -1)
        self._rank_of_pair, self._halves = {}, {}
        reachable = set(token_strings)
        for rank, (left, right) in enumerate(merges):
            token = vocabulary[left + right]
            pair = (vocabulary[left], vocabulary[right])
            if token in token_strings or not token_strings.keys() >= set(pair):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} is repeated or out of order"
                )
            if reachable.issuperset(pair) and self._never_merge(*pair):
                reachable.add(token)
            token_strings[token] = token_strings[pair[0]] + token_strings[pair[1]]
            (
                self._rank_of_token[token],
                self._rank_of_pair[pair],
                self._halves[token],
            ) = (rank, rank, pair)

        self._compatible = lru_cache(CACHED_PAIRS)(self._never_merge)
        self._suffixes = ahocorasick.Automaton()
        for token in reachable:
            self._suffixes.add_word(
                token_strings[token], (token, len(token_strings[token]))
            )
        self._suffixes.make_automaton()

    def _never_merge(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary takes priority, undoing both tokens' merges in reverse order.

        Equal-rank merges apply left to right, so a cross-boundary merge wins a tie only against the right token.
        """
        rank_limit = inf
        while self._rank_of_pair.get((left, right), inf) >= rank_limit:
            left_rank = self._rank_of_token[left]
            right_rank = self._rank_of_token[right]
            if left_rank > right_rank:
                rank_limit = left_rank
                left = self._halves[left][1]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode(self, pretoken: str) -> list[int]:
        """Encode a pre-token by finding the last token of every prefix, then backtracking from the end."""
        pretoken += self._word_end
        is_compatible = self._compatible
        last_tokens = [None] * len(pretoken)
        for end, match in self._suffixes.iter(pretoken):
            if last_tokens[end] is None:
                token, length = match
                if length > end or is_compatible(last_tokens[end - length][0], token):
                    last_tokens[end] = match
        ids, end = [], len(pretoken) - 1
        while end >= 0:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]


class Codec:
    """Batch encoder and decoder built from a tokenizer's JSON definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = build_plain_tokenizer(definition)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pieces = PrefixEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_token_pattern or '(?!)'})").split
        self._cache = SegmentCache(
            partial(map, self._encode_segment),
            find_safe_terminators(tokenizer),
            CACHED_SEGMENTS,
        )

        # Without a decoder, the tokenizers library joins token strings with spaces.
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        self._spellings = pa.array(
            [
                to_bytes(id_to_token[token_id]) if token_id in id_to_token else None
                for token_id in range(max(id_to_token) + 2)
            ]
        )
        self._is_known = self._spellings.is_valid().to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token IDs and per-text offsets."""
        return self._cache.encode(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token IDs delimited by ``offsets`` into a string."""
        is_known = self._is_known.take(ids, mode="clip")
        if not is_known.all():
            ids = ids[is_known]
            offsets = counts_to_offsets(is_known)[offsets]
        joined = pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, self._spellings.take(ids)),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_segment(self, segment: str) -> list[int]:
        ids = []
        for part in self._around_added(segment):
            if part in self._added:
                ids.append(self._added[part])
            else:
                for pretoken, _ in self._split(self._normalize(part)):
                    ids += self._pieces.encode(pretoken)
        return ids


def _token_to_bytes(name: str) -> bytes:
    return (
        bytes(map(SYMBOL_TO_BYTE.get, name))
        if SYMBOL_TO_BYTE.keys() >= set(name)
        else name.encode()
    )
