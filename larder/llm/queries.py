"""Queries that run the operators with their production settings on the full tables in a data directory.

Each query reports on every row, with sizes and digests in place of texts and token ids, so that two runs or two
copies of a corpus can be compared without transferring the data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, length, lit, sha2

from larder.llm import mixing
from larder.llm.bpe import encode_documents
from larder.llm.columns import null_to_empty, normalise_whitespace
from larder.llm.jaccard import near_duplicate_clusters
from larder.llm.quality import score_signals
from larder.llm.segments import resolve_tokenizer_path
from larder.llm.sharding import assign_shards
from larder.llm.signals import with_signals
from larder.llm.substrings import remove_duplicate_substrings
from larder.llm.token_shards import write_token_shards
from larder.llm.urls import RULE_SCHEMA, apply_url_rules
from larder.operators.combine import join_per_key
from larder.session import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``conversations`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 40 shuffled shards of equal row counts, with its stored size and checksum."""
    text_bytes = null_to_empty("text").cast("binary")
    return assign_shards(
        read_table(spark, data_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document in a corpus-sized mix, with its source's size and target."""
    entries = mixing.build_schedule_entries(read_table(spark, data_dir))
    weights = mixing.rotating_weights(entries, SOURCE_WEIGHTS)
    budget = mixing.total_size(entries)
    sampled = (
        mixing.build_mix_schedule(entries, weights, budget)
        .groupBy(*mixing.ENTRY_KEY)
        .agg(F.sum("size").alias("taken"))
    )
    report = join_per_key(entries, sampled, mixing.ENTRY_KEY, "left").fillna(
        {"taken": 0}
    )
    report = join_per_key(
        report, mixing.source_targets(entries, weights, budget), ["source"]
    )
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and by which rule. Pages that match no rule are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop(
        "url"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base signals, whether it is kept, and its probability of being good."""
    scored = score_signals(
        with_signals(read_table(spark, data_dir).select("doc_id", "text")).drop("text")
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *signal_cols, "base_failed", "kept", "quality")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the smallest id in its connected component (Jaccard >= 0.75)."""
    return near_duplicate_clusters(read_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed in duplicate spans of 20 words or more, and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalise_whitespace("text"), 256).alias("kept_sha256"),
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return encode_documents(
        read_table(spark, data_dir), tokenizer_path, with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read back each document's offset, length and checksum."""
    output_path = f"{create_scratch_folder(spark, 'tokens')}/shards"
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    stored = write_token_shards(
        read_table(spark, data_dir), output_path, tokenizer_path, END_ID
    ).documents()
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
