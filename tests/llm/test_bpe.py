"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import json
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from larder.llm.bpe import PrefixEncoder, decode_documents, encode_documents
from larder.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, encoded_documents
from larder.llm.segments import (
    SYMBOL_TO_BYTE,
    SegmentCache,
    unpack_token_ids,
    library_encoder,
    resolve_tokenizer_path,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, documents, packed
from tests.support import make_df, rows_of

FRAGMENTS = [*"aeinrst'1.  \n\u00a0\u2003é\u0301İΣ漢", "  ", "'s", "<|endoftext|>"]


def random_texts(count: int) -> list[str]:
    """Generate random strings from tokenizer edge-case fragments and from arbitrary code points, ``count`` of each."""
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]
    return texts + [
        "".join(rng.choice([" ", chr(rng.randrange(0xD000))]) for _ in range(20))
        for _ in range(count)
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_token_ids_and_decoded_text_match_reference(spark, name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(1500),
        "a" * 100_001,
        "=-" * 20_000,
        support.prose(1, 5000),
    ]
    encoded = encode_documents(
        make_corpus(spark, texts, 2), resolve_tokenizer_path(name), with_decoded=True
    )
    for row in encoded.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens) == (packed(ids), len(ids)), row.text
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_cached_library_encoder_matches_reference(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(3)
    latin_texts = [
        " ".join(
            "".join(map(chr, rng.choices(range(0x41, 0x100), k=2)))
            for _ in range(20_000)
        )
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts(1500), *latin_texts]
    ids, offsets = library_encoder(tokenizer.to_str()).encode(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == tokenizer.encode(text or "", add_special_tokens=False).ids
        )


def test_prefix_encoder_matches_reference_with_random_merges():
    for seed in range(40):
        rng, tokens, merges = random.Random(seed), ["a", "b"], []
        while len(merges) < 9:
            if "".join(pair := tuple(rng.choices(tokens, k=2))) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        vocabulary = {
            token: token_id
            for token_id, token in enumerate([*SYMBOL_TO_BYTE, *tokens[2:]])
        }
        encoder, reference_model = PrefixEncoder(vocabulary, merges), models.BPE(
            vocabulary, merges
        )
        for text in (
            "".join(letters)
            for length in range(1, 9)
            for letters in product("ab", repeat=length)
        ):
            assert encoder.encode(text) == [
                token.id for token in reference_model.tokenize(text)
            ]


def test_decode_handles_null_unknown_and_partial_ids(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    sequences = [
        tokenizer.encode("a 漢字").ids,
        tokenizer.encode("漢").ids[:-1],
        [64, 10**6, 50256],
    ]
    df = make_df(
        spark,
        "number long, token_ids binary",
        enumerate([*map(packed, sequences), None]),
    ).coalesce(1)
    result = decode_documents(df, path).select(
        "number", unpack_token_ids("token_ids"), "decoded"
    )
    expected = [
        (n, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for n, ids in enumerate([*sequences, []])
    ]
    assert rows_of(result) == expected


def test_cache_eviction_does_not_change_results():
    cache = SegmentCache(
        lambda segments: [list(segment.encode()) for segment in segments], capacity=8
    )
    for seed in range(6):
        text = support.prose(seed % 3, 2)
        ids, offsets = cache.encode(pa.array([None, text, ""]))
        assert (bytes(ids.tolist()).decode(), offsets.tolist()) == (
            text,
            [0, 0, len(text), len(text)],
        )


def test_encode_handles_duplicates_nulls_column_collisions_and_empty_input(spark):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    df = support.with_clashing_columns(
        documents(spark, [(1, "a cat"), (1, "a cat"), (None, None)]), "n_tokens"
    )
    result = encode_documents(df.coalesce(1), path)
    assert rows_of(result, "doc_id", "n_tokens") == [(1, 2), (1, 2), (None, 0)]
    support.assert_columns_untouched(result)
    assert encode_documents(make_corpus(spark, []), path).isEmpty()


@pytest.mark.parametrize(
    ("part", "setting"),
    [("model", "ignore_merges"), ("pre_tokenizer", "add_prefix_space")],
)
def test_non_default_tokenizer_settings_are_applied_or_rejected(
    spark, tmp_path, part, setting
):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text())
    config[part][setting] = True
    (path := tmp_path / "changed.json").write_text(json.dumps(config))
    if part == "model":
        with pytest.raises(ValueError, match="plain byte-level"):
            encode_documents(make_corpus(spark, []), str(path))
    else:
        tokenizer = Tokenizer.from_file(str(path))
        for row in encode_documents(
            make_corpus(spark, random_texts(100), 1), str(path)
        ).collect():
            assert row.token_ids == packed(tokenizer.encode(row.text).ids)


def test_encoded_documents_on_sample_data(spark, tiny_data):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text in support.sample_texts(tiny_data).items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed(ids)).hexdigest(),
                sha256(decoded.encode()).hexdigest(),
            )
        )
    assert rows_of(encoded_documents(spark, tiny_data)) == expected
