"""Compact document fingerprints for estimating the Jaccard similarity of word shingles.

One-permutation MinHash (Li, Owen and Zhang, 2012) hashes each shingle once and keeps the minimum hash
in each bin. Empty bins are filled by optimal densification (Shrivastava, 2017), and only a few low-order
bits of each bin are stored (Li and König, 2010). It runs as one column expression, with no shuffle or Python UDF.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    bit_count,
    coalesce,
    col,
    concat,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from larder.llm.columns import bind_once, long_array, split_words

HASH_BITS = 63
DIRECT_PROBES = 8


@dataclass(frozen=True)
class MinHash:
    """A MinHash fingerprint format. The default uses 128 bytes and has a standard error of at most 0.034."""

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "Bins and bits must be powers of two that fill at least 64 bits, at most 32 per bin"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute a text's fingerprint as ``array<bigint>``, normalising case and whitespace."""
        return bind_once(
            bind_once(self._bin_minima(self._shingle_hashes(text)), self._densified),
            self._packed,
        )

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, from 0 to 1, correcting for bins that match by chance."""
        low_bit_mask = (
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        )

        def count_mismatches(x: Column, y: Column) -> Column:
            shifted_diffs = [
                shiftrightunsigned(x.bitwiseXOR(y), shift) for shift in range(self.bits)
            ]
            return bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), shifted_diffs).bitwiseAND(
                    lit(low_bit_mask)
                )
            )

        match_rate = (
            1
            - aggregate(
                zip_with(left, right, count_mismatches), lit(0), lambda a, b: a + b
            )
            / self.bins
        )
        collision_prob = 0.5**self.bits
        return when(match_rate < collision_prob, 0.0).otherwise(
            (match_rate - collision_prob) / (1 - collision_prob)
        )

    @property
    def _bin_width(self) -> int:
        return 2**HASH_BITS // self.bins

    def _bin_of(self, value: Column) -> Column:
        return shiftright(value, self._bin_width.bit_length() - 1)

    def _shingle_hashes(self, text: Column) -> Column:
        def hash_shingles(words: Column) -> Column:
            def hash_shingle(start: Column) -> Column:
                return shiftrightunsigned(
                    xxhash64(lit(self.seed), F.slice(words, start, self.shingle_words)),
                    1,
                )

            last_start = greatest(size(words) - (self.shingle_words - 1), lit(1))
            return transform(sequence(lit(1), last_start), hash_shingle)

        return bind_once(
            transform(split_words(lower(text)), lambda word: xxhash64(word)),
            hash_shingles,
        )

    def _bin_minima(self, hashes: Column) -> Column:
        """Return each bin's minimum hash, or null. Bin upper bounds are added as sentinels to preserve empty bins."""
        max_offset = self._bin_width - 1
        sentinels = long_array(range(max_offset, 2**HASH_BITS, self._bin_width))

        def select_minima(sorted_hashes: Column) -> Column:
            def is_first_in_bin(value: Column, index: Column) -> Column:
                return (index == 0) | (
                    value.bitwiseXOR(get(sorted_hashes, index - 1)) > max_offset
                )

            return F.filter(sorted_hashes, is_first_in_bin)

        minima = bind_once(sort_array(concat(hashes, sentinels)), select_minima)
        return transform(
            minima,
            lambda value: when(value.bitwiseAND(lit(max_offset)) != max_offset, value),
        )

    def _densified(self, minima: Column) -> Column:
        """Fill each empty bin from the first non-empty bin in its own pseudorandom probe sequence.

        The sequence starts with a few hashed probes, then falls back to all bins in hash order. The
        fallback ranks only the non-empty bins, which are typically few if the direct probes all miss.
        """

        def densify(non_empty: Column) -> Column:
            def fill_bin(bin_min: Column, index: Column) -> Column:
                def hash_probe(probe_id: Column) -> Column:
                    return F.hash(lit(self.seed), index, probe_id)

                probes = [
                    get(minima, pmod(hash_probe(lit(-1 - i)), self.bins))
                    for i in range(DIRECT_PROBES)
                ]
                ranked = transform(
                    non_empty,
                    lambda x: array(hash_probe(self._bin_of(x)).cast("long"), x),
                )
                return coalesce(bin_min, *probes, get(array_min(ranked), 1))

            return transform(minima, fill_bin)

        return bind_once(F.filter(minima, lambda value: value.isNotNull()), densify)

    def _packed(self, values: Column) -> Column:
        """Pack each bin's low-order bits. Salting by bin index avoids correlated collisions among copied values."""
        bins_per_long = 64 // self.bits

        def append_bin(acc: Column, index: Column) -> Column:
            low_bits = xxhash64(get(values, index), index).bitwiseAND(
                lit(2**self.bits - 1)
            )
            return shiftleft(acc, self.bits).bitwiseOR(low_bits)

        def pack_long(start: Column) -> Column:
            return aggregate(
                sequence(start, start + (bins_per_long - 1)),
                lit(0).cast("long"),
                append_bin,
            )

        return transform(
            sequence(lit(0), lit(self.bins - 1), lit(bins_per_long)), pack_long
        )


def with_fingerprints(documents: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column, replacing any existing column of that name.

    Texts are never truncated. A text with fewer words than a shingle is treated as a single shingle, as are
    null, empty and blank texts, which all share one fingerprint. Rows are processed independently, so
    duplicate rows get identical fingerprints and empty input produces empty output.
    """
    return documents.withColumn("fingerprint", minhash.fingerprint(col("text")))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a fixed-length lowercase hexadecimal string."""
    return lower(
        array_join(transform(fingerprint, lambda part: lpad(F.hex(part), 16, "0")), "")
    )
