"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  leading and trailing  ",
    "no\u00a0break \u00a0 em\u2003space \u3000 \x85 next\x1cfile \x00 nul",
    "İstanbul ΟΔΟΣ Straße ﬁn e\u0301 \u0301 \U0001f600\U0001f1ee\U0001f1f3 漢字かな Привет мир",
    "it's THEY'RE 'll 1234,5 ½ <|endoftext|><|startoftext|>x <|ENDOFTEXT|> </w>",
    "line\n\n\n line \n line\nline\r\nline",
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "rank text_hash size key count row address token starts _starts _found _fields _key _copy _turn _place"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts)).repartition(num_partitions)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in (*INTERNAL_COLUMN_NAMES.split(), "odd.name", *extra_names)
        }
    )


def assert_columns_untouched(result: DataFrame) -> None:
    passthrough = result.toArrow().select([*INTERNAL_COLUMN_NAMES.split(), "odd.name"])
    assert {value for row in passthrough.to_pylist() for value in row.values()} == {
        "mine"
    }


def sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def sample_texts(data_dir: str) -> dict[int, str | None]:
    return dict(sorted((row["doc_id"], row["text"]) for row in sample_rows(data_dir)))


def numbered_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(count))


def prose(seed: int, sentences: int = 10) -> str:
    """Generate sentences of twelve random words each."""
    rng = random.Random(seed)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))

    return " ".join(
        " ".join(random_word() for _ in range(12)).capitalize() + "."
        for _ in range(sentences)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: Sequence, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def packed(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def shingles(text: str | None, length: int = 5) -> set[tuple]:
    words = split_words((text or "").translate(ASCII_LOWER))
    return set(windows(words, min(length, len(words)))) if words else set()


def brute_force_similar_pairs(
    texts: dict[int, str | None], threshold: float = 0.75, length: int = 5
) -> set[tuple[int, int]]:
    shingle_sets = [
        (doc_id, ngrams)
        for doc_id, text in sorted(texts.items())
        if (ngrams := shingles(text, length))
    ]
    min_jaccard = Fraction(str(threshold))
    return {
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x & y and len(x & y) >= min_jaccard * len(x | y)
    }


def connected_components(
    doc_ids: Iterable[int], edges: set[tuple[int, int]]
) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in doc_ids}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def expected_remaining_words(
    texts: dict[int, str | None], length: int = 20
) -> dict[int, list[str]]:
    seen, remaining = set(), {}
    for doc_id, text in sorted(texts.items()):
        removed_indices = set()
        for start, window in enumerate(windows(split_words(text), length)):
            if window in seen:
                removed_indices.update(range(start, start + length))
            seen.add(window)
        remaining[doc_id] = [
            word
            for index, word in enumerate(split_words(text))
            if index not in removed_indices
        ]
    return remaining


def base_counts(text: str | None) -> tuple[int, ...]:
    """Count words, code points in words, symbols, duplicate lines, and words in repeated trigrams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(windows(words, 3))
    covered_indices = {
        start + offset
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(covered_indices),
    )
