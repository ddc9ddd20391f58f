"""Preprocess raw documents into a tokenized training data mix.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its output is
materialized as Parquet on shared storage, so executor loss never requires recomputing more than one stage.
"""

import argparse
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from larder.llm.bpe import encode_documents
from larder.llm.jaccard import drop_near_duplicates
from larder.llm.mixing import mix_documents, rotating_weights
from larder.llm.quality import score_quality
from larder.llm.queries import SOURCE_WEIGHTS, WORD_TOKENIZER, read_table
from larder.llm.segments import resolve_tokenizer_path
from larder.llm.substrings import remove_duplicate_substrings
from larder.session import build_session, materialize, working_tables

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are all kept or all dropped. In this and all later stages, long texts are not truncated, nulls in
    other columns pass through, columns outside ``DOCUMENT_COLUMNS`` are dropped, and empty input yields empty output.
    """
    return (
        score_quality(docs.select(*DOCUMENT_COLUMNS))
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest ID in each cluster.

    Documents with null or empty text are not clustered and are retained.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 20 or more words, keeping the first occurrence, and update ``n_chars``.

    Documents with every word removed are dropped. Null and empty texts are retained; duplicate rows get the same edits.
    """
    deduped = remove_duplicate_substrings(docs.select(*DOCUMENT_COLUMNS)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduped.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times by source weight, using the total word count as the budget.

    Null and empty texts are dropped, a null source is treated as its own source, and duplicates are sampled together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mix_documents(docs, rotating_weights(docs, SOURCE_WEIGHTS)).select(
        *DOCUMENT_COLUMNS
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` in every row, including duplicates. Null and empty texts yield no tokens."""
    encoded = encode_documents(
        docs.select(*DOCUMENT_COLUMNS), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_texts),
]


@contextmanager
def _run_stages(spark: SparkSession, sf_dir: str) -> Iterator[DataFrame]:
    """Run the stages in order and yield the result. Intermediate tables are retained until the context exits."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with working_tables(spark, "stages") as materialize_stage:
        for _, stage in upstream_stages:
            docs = materialize_stage(stage(spark, docs, sf_dir))
        yield final_stage(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory and return the materialized result."""
    with _run_stages(spark, sf_dir) as encoded:
        return materialize(encoded, "training-mix")


def main() -> None:
    """Process the documents in a data directory into a new Parquet table of token IDs."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    with _run_stages(build_session("corpus-pipeline"), args.data_dir) as encoded:
        encoded.write.parquet(args.output_dir, compression="zstd")


if __name__ == "__main__":
    main()
