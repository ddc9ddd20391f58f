"""Tests for the Jaccard similarity join, prefix filtering and near-duplicate clustering."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from larder.llm import tiles
from larder.llm.jaccard import (
    _CandidateTables,
    drop_near_duplicates,
    near_duplicate_clusters,
    similarity_join,
)
from larder.llm.prefixes import SimilarityConfig
from larder.llm.queries import near_duplicate_components
from larder.session import working_tables
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_similar_pairs,
    connected_components,
    make_corpus,
    documents,
    numbered_words,
    shingles,
)
from tests.support import rows_of


def make_near_duplicates(seed: int, count: int) -> dict[int, str | None]:
    """Repeatedly mutate a few base texts, so that many pairs fall near any threshold and matches form chains."""
    rng = random.Random(seed)
    texts = [
        numbered_words(prefix, length).split()
        for prefix, length in (("a", 12), ("b", 45), ("c", 80))
    ]
    while len(texts) < count:
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(variant) + 1)
            variant[index : index + rng.randrange(2)] = rng.choices(
                ["x", "Y", "y"], k=rng.randrange(3)
            )
        texts.append(variant)
    return dict(
        enumerate(
            rng.sample(
                [*map(" ".join, texts), *EDGE_CASE_TEXTS], count + len(EDGE_CASE_TEXTS)
            )
        )
    )


def expected_clusters(
    texts: dict[int, str | None], threshold: float = 0.75, length: int = 5
) -> list[tuple]:
    labels = connected_components(
        texts, brute_force_similar_pairs(texts, threshold, length)
    )
    return [
        (doc_id, len(shingles(text, length)), labels[doc_id])
        for doc_id, text in texts.items()
    ]


def compute_signatures(
    token_sets: list[set[int]], config: SimilarityConfig
) -> list[set[int]]:
    doc_freq = Counter(token for tokens in token_sets for token in tokens)
    shared = [
        [token for token in tokens if doc_freq[token] > 1] for tokens in token_sets
    ]
    arrays = (
        pa.array(values, pa.list_(pa.int64()))
        for values in (shared, [[doc_freq[t] for t in s] for s in shared])
    )
    return [
        set(sigs)
        for sigs in config.signatures(
            *arrays, pa.array([len(tokens) for tokens in token_sets])
        ).to_pylist()
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.6, 0.75, 0.9, 1.0])
@pytest.mark.parametrize("class_limits", [(), (1,), (1, 1), (40, 70), (1, 30, 60, 90)])
def test_similar_sets_always_share_a_signature(threshold, class_limits):
    rng = random.Random(7)
    config = SimilarityConfig(threshold, class_limits=class_limits)
    token_sets = [
        {token for token in range(18) if rng.random() < (token / 17) ** 2} | {17}
        for _ in range(150)
    ]
    token_sets += [
        tokens | {100 + index} for index, tokens in enumerate(token_sets[:40])
    ]
    for (x, x_sigs), (y, y_sigs) in combinations(
        zip(token_sets, compute_signatures(token_sets, config)), 2
    ):
        assert x_sigs & y_sigs or not config.links(len(x & y), len(x), len(y))


def test_multi_token_signatures_yield_fewer_candidates_than_single_tokens():
    rng = random.Random(3)
    token_sets = [set(rng.sample(range(400), 20)) for _ in range(300)]
    single_token_candidates, multi_token_candidates = (
        sum(
            bool(x & y)
            for x, y in combinations(
                compute_signatures(token_sets, SimilarityConfig(class_limits=limits)), 2
            )
        )
        for limits in ((), (2, 4))
    )
    assert multi_token_candidates * 20 < single_token_candidates


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(0.85, 2, (3, 20))]
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(tiles, "BLOCK_TOKENS", 5000)
    texts = make_near_duplicates(1, 300)
    result = rows_of(
        near_duplicate_clusters(make_corpus(spark, texts.values()), similarity)
    )
    assert [row[:3] for row in result] == expected_clusters(
        texts, similarity.threshold, similarity.shingle_words
    )


def test_join_returns_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_TOKENS", 5000)
    texts = make_near_duplicates(2, 200)
    membership, edges = similarity_join(make_corpus(spark, texts.values()))
    canonical_ids = connected_components(texts, brute_force_similar_pairs(texts, 1.0))
    assert dict(rows_of(membership)) == canonical_ids
    assert rows_of(edges) == sorted(
        brute_force_similar_pairs(
            {doc_id: texts[doc_id] for doc_id in canonical_ids.values()}
        )
    )


def test_clusters_handle_threshold_casing_text_length_and_edge_case_rows(spark):
    long_text = numbered_words("long", 100_000)
    rows = [
        (1, numbered_words("a", 12), 8, 1),
        (2, numbered_words("A", 10), 6, 1),
        (3, numbered_words("b", 13), 9, 3),
        (4, numbered_words("b", 10), 6, 4),
        (5, "Two words", 1, 5),
        (6, "two\nWORDS", 1, 5),
        (6, "two\nWORDS", 1, 5),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, None, 0, 8),
        (9, None, 0, 9),
        (10, " ", 0, 10),
        (11, long_text, 99_996, 11),
        (12, f"new {long_text}", 99_997, 11),
        (None, "two words", 1, 5),
        (None, "alone", 1, None),
    ]
    df = support.with_clashing_columns(documents(spark, rows), "component_id")
    result = rows_of(
        near_duplicate_clusters(df), "doc_id", "n_shingles", "component_id"
    )
    assert result == [
        (doc_id, n_shingles, component_id)
        for doc_id, _, n_shingles, component_id in rows
    ]


def test_dedup_keeps_one_row_of_large_cluster_and_preserves_columns(spark):
    base = numbered_words("w", 60)
    rows = [
        (3, base),
        (3, base),
        (1, ""),
        (2, ""),
        *((n, f"{base} {n if n % 2 else ''}") for n in range(4, 900)),
    ]
    deduplicated = drop_near_duplicates(
        support.with_clashing_columns(documents(spark, rows))
    )
    assert rows_of(deduplicated, "doc_id", "text") == [(1, ""), (2, ""), (3, base)]
    support.assert_columns_untouched(deduplicated)


def test_pages_sharing_only_boilerplate_are_not_candidates(spark):
    pages = [
        f"{numbered_words('template', 84)} {numbered_words(f'own{page}x', 20)}"
        for page in range(50)
    ]
    with working_tables(spark, "candidates") as store:
        candidates = _CandidateTables(
            make_corpus(spark, pages), SimilarityConfig(), store
        )
        assert (candidates.indexed.count(), candidates.stars.count()) == (50, 0)


def test_empty_table(spark):
    assert near_duplicate_clusters(make_corpus(spark, [])).isEmpty()


def test_near_duplicate_components_on_sample_data(spark, tiny_data):
    assert rows_of(near_duplicate_components(spark, tiny_data)) == expected_clusters(
        support.sample_texts(tiny_data)
    )
