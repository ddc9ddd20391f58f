"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from larder.llm.queries import WORD_TOKENIZER
from larder.llm.segments import resolve_tokenizer_path
from tests.llm import support
from tests.llm.support import packed, prose
from tests.support import make_df, rows_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EXPECTED_EDGE_CASE_ID_COUNTS = {
    "quality_rules": {3: 2, 4: 1, None: 1},
    "near_duplicates": {1: 1, 2: 1, 3: 1, 4: 1, None: 1},
    "substring_dedup": {1: 1, 2: 1, 3: 2, 4: 1, None: 1},
    "source_mix": {3: 2, 4: 1, None: 1},
    "bpe_encoding": {1: 1, 2: 1, 3: 2, 4: 1, None: 1},
}


def write_corpus_folder(spark, data_dir, rows) -> str:
    make_df(spark, SCHEMA, rows).write.parquet(str(data_dir / "documents.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = prose(9, 5)
    # Synthetic text. Document 0 deliberately fails the quality rules, so deduplication keeps the passage in document 1.
    texts = {
        0: (f"{passage} {prose(0, 30).replace(' ', ' | ')}", "a"),
        1: (f"{prose(1, 5)} {passage}", "b"),
        2: (f"{prose(1, 5)} {passage} Copied.", "b"),
        3: (f"{passage} {prose(3)}", "c"),
        **{doc_id: (prose(doc_id), "a") for doc_id in (4, 5, 6, 7)},
    }
    rows = [
        (doc_id, text, "en", source, len(text))
        for doc_id, (text, source) in texts.items()
    ]
    result = run(spark, write_corpus_folder(spark, tmp_path, rows))

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    intact_tokens, trimmed_tokens = (
        packed(tokenizer.encode(text).ids) for text in (texts[1][0], prose(3))
    )
    *high_weight_rows, (low_weight_doc_id, _) = rows_of(result, "doc_id", "token_ids")
    assert high_weight_rows == [(1, intact_tokens)] * 2 + [(3, trimmed_tokens)] * 3
    assert low_weight_doc_id in (4, 5, 6, 7)


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_and_column_collisions(spark, name, stage):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(3)),
        (3, prose(3)),
        (4, prose(4, 5000)),
        (None, prose(5)),
    ]
    result = stage(
        spark,
        support.with_clashing_columns(make_df(spark, SCHEMA, rows), "kept", "n_tokens"),
        "",
    )
    assert (
        Counter(row.doc_id for row in result.collect())
        == EXPECTED_EDGE_CASE_ID_COUNTS[name]
    )
    assert (
        name == "bpe_encoding"
        or result.dtypes == make_df(spark, SCHEMA, []).select(*DOCUMENT_COLUMNS).dtypes
    )


def test_substring_dedup_updates_n_chars_and_drops_emptied_documents(spark):
    rows = [
        (1, prose(1), "en", "a", 7),
        (2, f"{prose(1)} é b", "en", "a", 7),
        (3, prose(1), "en", "a", 7),
    ]
    result = dict(STAGES)["substring_dedup"](spark, make_df(spark, SCHEMA, rows), "")
    assert rows_of(result, "doc_id", "n_chars") == [(1, 7), (2, 3)]


def test_empty_table(spark, tmp_path):
    assert run(spark, write_corpus_folder(spark, tmp_path, [])).isEmpty()
