"""Tests comparing one-permutation MinHash estimates with exact Jaccard similarities."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from larder.llm.fingerprints import MinHash, to_hex, with_fingerprints
from tests.llm import support
from tests.llm.support import make_corpus, documents, numbered_words, shingles
from tests.support import make_df, rows_of


def estimate_similarities(
    spark, pairs: list[tuple[str, str]], minhash: MinHash
) -> np.ndarray:
    df = make_df(spark, "one string, other string", pairs)
    similarity = minhash.similarity(
        minhash.fingerprint(col("one")), minhash.fingerprint(col("other"))
    )
    return np.array(rows_of(df.select(similarity))).ravel()


@pytest.mark.parametrize(("length", "shift"), [(6, 1), (12, 2), (60, 30), (1500, 150)])
@pytest.mark.parametrize("minhash", [MinHash(), MinHash(bins=512, bits=1, seed=3)])
def test_estimates_are_unbiased_across_bin_occupancy_levels(
    spark, minhash, length, shift
):
    word_lists = [
        numbered_words(f"w{trial}x", length + shift).split() for trial in range(120)
    ]
    pairs = [
        (" ".join(words[:length]), " ".join(words[shift:])) for words in word_lists
    ]
    left, right = map(shingles, pairs[0])
    estimates = estimate_similarities(spark, pairs, minhash)
    assert estimates.mean() == pytest.approx(
        len(left & right) / len(left | right), abs=0.015
    )
    assert estimates.std() < 0.06


def test_unrelated_single_shingle_texts_do_not_collide(spark):
    assert (
        estimate_similarities(
            spark, [(f"a{trial}", f"b{trial}") for trial in range(200)], MinHash()
        ).max()
        < 0.08
    )


def test_long_texts_are_not_truncated(spark):
    prefix = numbered_words("s", 100_000)
    pair = (
        f"{prefix} {numbered_words('a', 50_000)}",
        f"{prefix} {numbered_words('b', 50_000)}",
    )
    assert estimate_similarities(spark, [pair], MinHash())[0] == pytest.approx(
        0.5, abs=0.1
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (4, "Two words"),
        (None, "two\t WORDS"),
    ]
    result = with_fingerprints(
        support.with_clashing_columns(documents(spark, rows), "fingerprint")
    )
    fingerprints = [
        fingerprint
        for _, fingerprint in rows_of(
            result.select("doc_id", to_hex(col("fingerprint")))
        )
    ]
    assert fingerprints == [fingerprints[0]] * 3 + [fingerprints[3]] * 3
    assert fingerprints[0] != fingerprints[3]
    assert len(bytes.fromhex(fingerprints[0])) == 128
    support.assert_columns_untouched(result)
    assert with_fingerprints(make_corpus(spark, [])).isEmpty()


def test_rejects_non_power_of_two_bin_count():
    with pytest.raises(ValueError, match="powers of two"):
        MinHash(bins=100)
