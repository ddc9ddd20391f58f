"""Tests for the wavelet matrix and the token shards built on it."""

from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm.queries import BYTE_TOKENIZER, END_ID, stored_tokens
from larder.llm.segments import resolve_tokenizer_path
from larder.llm.token_shards import TokenShards, write_token_shards
from larder.llm.wavelet import WaveletMatrix
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, documents, packed, prose
from tests.support import rows_of


def reference_token_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for text in texts
    ]


def write(df, output_dir, **options) -> TokenShards:
    return write_token_shards(
        df,
        str(output_dir / "shards"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
        **options
    )


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 1000])
@pytest.mark.parametrize(
    "alphabet", [[0], [0, 1], [3, 200, 255, 256], [2, 50256, 70000, 2**32 - 1]]
)
def test_access_rank_and_select_match_brute_force(length, alphabet):
    ids = np.random.default_rng(length).choice(np.array(alphabet, np.uint32), length)
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(ids).planes.tobytes(), length)
    assert (
        matrix.ids().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in (*alphabet, 4, 2**33):
        positions = [pos for pos, value in enumerate(ids.tolist()) if value == token]
        ranks = matrix.rank(np.full(length + 1, token), np.arange(length + 1))
        assert (
            ranks.tolist() == np.searchsorted(positions, np.arange(length + 1)).tolist()
        )
        assert matrix.select(token, np.arange(len(positions))).tolist() == positions


def test_shards_can_be_read_sliced_counted_and_searched(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 4000),
        *(prose(seed, 2) for seed in range(1, 60)),
    ]
    write(make_corpus(spark, texts), tmp_path, shard_tokens=300)
    shards = TokenShards(spark, str(tmp_path / "shards"))
    ids_per_doc = reference_token_ids(texts)
    token_rows = [
        (token, doc_id, offset)
        for doc_id, ids in enumerate(ids_per_doc)
        for offset, token in enumerate(ids)
    ]
    tokens = [token for token, _, _ in token_rows]
    starts = [pos for pos, (_, _, offset) in enumerate(token_rows) if not offset]

    assert len(list((tmp_path / "shards").glob("*.zstd.parquet"))) > 10
    assert shards.n_tokens == len(token_rows)
    assert rows_of(shards.documents()) == [
        (n, starts[n], len(ids), packed(ids)) for n, ids in enumerate(ids_per_doc)
    ]
    for start, stop in ((-5, 70), (len(token_rows) - 3000, len(token_rows) + 5)):
        assert (
            rows_of(shards.between(start, stop))
            == list(enumerate(tokens))[max(start, 0) : stop]
        )
    assert rows_of(shards.counts([13, END_ID, 10**6])) == [
        (token, tokens.count(token)) for token in (END_ID, 13, 10**6)
    ]
    assert rows_of(shards.occurrences(13)) == [
        (pos, *location)
        for pos, (token, *location) in enumerate(token_rows)
        if token == 13
    ]


def test_null_and_duplicate_ids_and_column_name_collisions(spark, tmp_path):
    input_df = support.with_clashing_columns(
        documents(spark, [(None, "a"), (7, "a b"), (7, "a b"), (-1, None)]), "part"
    )
    stored_df = write(input_df, tmp_path).documents()
    assert rows_of(stored_df, "doc_id", "start", "n_tokens") == [
        (-1, 0, 1),
        (7, 1, 3),
        (7, 4, 3),
        (None, 7, 2),
    ]


def test_empty_table(spark, tmp_path):
    shards = write(make_corpus(spark, []), tmp_path)
    assert shards.n_tokens == 0
    assert shards.documents().isEmpty()


def test_report_on_sample_data(spark, tiny_data):
    texts = support.sample_texts(tiny_data)
    expected = []
    start = 0
    for doc_id, ids in zip(texts, reference_token_ids(texts.values())):
        expected.append((doc_id, start, len(ids), crc32(packed(ids))))
        start += len(ids)
    assert rows_of(stored_tokens(spark, tiny_data)) == expected
