"""Shingling and multi-token prefix signatures for the prefix filter of the Jaccard similarity join.

Shingles, here called tokens, are sorted by ascending document frequency. A rare token is a signature by itself.
A frequent one would produce too many candidates, so it is combined with the next one or two in that order (after
Wang et al., "Local Similarity Search for Unstructured Text", 2016). Combining only adjacent tokens keeps the
number of signatures linear in a document's length.

The filter has no false negatives. Give a signature of k tokens the weight 1/k. A token of x that is missing from
y invalidates signatures of weight at most 1, and a token of y that is missing from x less than t, the threshold.
If x and y are similar, the total is at most (1 - t)|x|. So a prefix that is extended until its weight exceeds
that bound contains the first signature that the two have in common.
"""

from dataclasses import dataclass
from fractions import Fraction
from math import factorial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from larder.llm.arrays import (
    TokenizedTexts,
    counts_to_offsets,
    duplicate_masks,
    hash_spans,
    splitmix64,
    to_struct_array,
)
from larder.llm.postings import Fields
from larder.session import register_pickle_by_value

register_pickle_by_value(__name__)

Counts = int | np.ndarray | Column


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: documents match if their word shingles have Jaccard similarity >= ``threshold``.

    Tokens whose document frequency exceeds the first of ``class_limits`` are indexed in pairs, and those above
    the second in triples. The limits change the number of candidates, never the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def reaches(self, count: Counts, total: Counts) -> Counts:
        """Check whether ``count / total`` is at least the threshold, using integer arithmetic."""
        numerator, denominator = self._ratio
        return count * denominator >= total * numerator

    def links(self, overlap: Counts, left_size: Counts, right_size: Counts) -> Counts:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        numerator, denominator = self._ratio
        return (
            overlap * (numerator + denominator) >= (left_size + right_size) * numerator
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated in text order, and the text index of each."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        starts = words.covered_by(words.windows(self.shingle_words), 1)
        starts[words.firsts[:-1][words.counts > 0]] = True
        starts = np.flatnonzero(starts)
        text_indices = words.owners[starts]
        tokens = hash_spans(
            words.hashes(),
            starts,
            starts + np.minimum(words.counts, self.shingle_words)[text_indices],
        )
        is_first = ~duplicate_masks(tokens + text_indices.astype(np.uint64))[1]
        return tokens[is_first], text_indices[is_first]

    def post(self, chunk: pa.RecordBatch) -> tuple[np.ndarray, Fields]:
        """Emit a posting for every token of every text."""
        tokens, text_indices = self.shingles(chunk["text"])
        return tokens, {
            "key": tokens,
            "text_hash": chunk["text_hash"].to_numpy()[text_indices],
        }

    def measure(self, texts: pa.Array, n_shared: pa.Array) -> pa.StructArray:
        """Return each text's set size and tokens. Tokens are omitted if too few occur in other rows to allow a match."""
        tokens, text_indices = self.shingles(texts)
        sizes = np.bincount(text_indices, minlength=len(texts))
        is_candidate = self.reaches(n_shared.fill_null(0).to_numpy(), sizes)
        offsets = counts_to_offsets(sizes * is_candidate).astype(np.int32)
        return to_struct_array(
            size=sizes,
            tokens=pa.ListArray.from_arrays(
                offsets, tokens[is_candidate[text_indices]].view(np.int64)
            ),
        )

    def signatures(
        self, tokens: pa.ListArray, frequencies: pa.ListArray, sizes: pa.Array
    ) -> pa.ListArray:
        """Return the signatures in each set's extended prefix.

        Tokens unique to one set are absent from ``tokens`` but included in ``sizes``.
        """
        n_shared = tokens.value_lengths().to_numpy()
        sizes = sizes.to_numpy()
        offsets = counts_to_offsets(n_shared)
        set_indices = np.repeat(np.arange(len(n_shared)), n_shared)
        tokens = tokens.flatten().to_numpy().view(np.uint64)
        frequencies = frequencies.flatten().to_numpy()
        order = np.lexsort([tokens, frequencies, set_indices])

        limits = [
            limit
            for k, limit in enumerate(sorted(self.class_limits), 2)
            if not self.reaches(k - 1, k)
        ]
        tokens = tokens[order]
        widths = 1 + np.searchsorted(limits, frequencies[order])
        weight_scale = factorial(len(limits) + 1)
        cum_weights = counts_to_offsets(weight_scale // widths)
        remaining = (n_shared * np.int64(weight_scale) + cum_weights[offsets[:-1]])[
            set_indices
        ] - cum_weights[:-1]
        prefix = np.flatnonzero(
            self.reaches(remaining, sizes[set_indices] * weight_scale)
        )

        signatures = splitmix64(tokens[prefix])
        for step in range(1, len(limits) + 1):
            should_extend = (widths[prefix] > step) & (
                prefix + step < offsets[set_indices[prefix] + 1]
            )
            signatures[should_extend] = splitmix64(
                signatures[should_extend] + tokens[prefix[should_extend] + step]
            )
        return pa.ListArray.from_arrays(
            np.searchsorted(prefix, offsets).astype(np.int32), signatures.view(np.int64)
        )
