"""Queries that run each corpus operator on a full table, given a session and a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from formbook.llm.decontamination import check_contamination
from formbook.llm.jaccard_join import find_near_duplicate_groups
from formbook.llm.language_id import fit_language_identifier
from formbook.llm.packing import pack_into_batches
from formbook.llm.quality_classifier import fit_quality_classifier
from formbook.llm.quality_rules import apply_quality_rules
from formbook.llm.sharding import shuffle_into_shards
from formbook.llm.source_divergence import audit_sources
from formbook.llm.substring_dedup import remove_repeated_passages
from formbook.llm.suffix_dedup import remove_repeated_bytes
from formbook.llm.token_files import read_token_files, write_token_files
from formbook.llm.tokenizing import Encoding
from formbook.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from formbook.llm.words import split_on_whitespace
from formbook.sources.storage import new_folder_path

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 8
MIN_QUALITY_SCORE = 0.7

# Each rule is (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def load_default_encoding(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Encoding:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Encoding(spark, Path(directory, TOKENIZER_FILE), EOS_TOKEN_ID)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents, and hash the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    deduplicated = remove_repeated_passages(docs)
    digest = sha2(concat_ws(" ", split_on_whitespace(col("text"))), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, a too-short-or-repetitive flag, and whether all rules pass."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    evaluated = apply_quality_rules(docs)
    base_failed = arrays_overlap("failed", lit(["n_words", "repeat_word_ratio"])).alias(
        "base_failed"
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed = concat_ws(",", "failed").alias("failed")
    return evaluated.select("doc_id", *count_cols, base_failed, "kept", failed)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum."""
    output_dir = new_folder_path(spark, "token-files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, output_dir, load_default_encoding(spark))
    return read_token_files(spark, output_dir, with_ids=False)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = _assign_fold(4) == 2
    model = fit_quality_classifier(docs, labels.where(~held_out))
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = _assign_fold(3) == 1
    predictions = fit_language_identifier(docs.where(~held_out)).identify(docs)
    n_spans = size("spans").alias("n_spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict from its matching rule, falling back to that of its aliases."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    verdicts = filter_urls(pages, create_rule_table(spark, URL_RULES))
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "alias_of")


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each token sequence a length bucket, batch and slot."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_into_batches(docs, load_default_encoding(spark))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = find_near_duplicate_groups(docs)
    return groups.select("doc_id", "n_shingles", "component_id")


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its text size and checksum after the shuffle."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(docs, NUM_SHARDS).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a hash of the matched item IDs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    item_ids = concat_ws(",", sort_array(col("item_ids").cast("array<string>")))
    return check_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes removed as duplicates of earlier text, and hash the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    n_spans = size("removed").cast("long").alias("n_spans")
    digest = sha2("kept", 256).alias("kept_sha256")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", n_spans, digest
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources, and its top ten distinctive terms."""
    audit = audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    pairs = audit.pairs.withColumn("part", lit("pair"))
    terms = audit.terms.withColumn("part", lit("term"))
    return pairs.unionByName(terms).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
