"""The operators applied to the tables under a root folder, with production settings.

Each job takes (spark, root) and reads ``documents``, ``pages``, ``labels`` or
``benchmark`` there. Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (collocations, decontamination, html_text, lexical_search, mixing, quality_classifier, quality_rules, sharding, simhash,
                          token_counts, token_store, warc)
from tidemark.llm.common import read
from tidemark.sources.sinks import run_folder


def tokenizer(name: str, path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as WARC, equal payloads once, and list what the archives hold of each."""
    path = run_folder(spark, "warc")
    warc.write_pages(read(spark, root, "pages"), path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    columns = "record_id string, record_type string, payload_digest string, refers_to string, payload_bytes long"
    return warc.read_warc(spark, path, columns) \
        .select(page("record_id").alias("page_id"), "payload_bytes", F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
                "record_type", page("refers_to").alias("refers_to"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix the documents' sources to their target weights and tell how many words of each document are taken."""
    pieces, slots = mixing.mix(read(spark, root, "documents"))
    return mixing.words_taken(pieces, slots).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Give each document its SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(read(spark, root, "documents"), shingle_words=4, max_distance=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """List the documents that hold a copy of a benchmark item, word for word or edited."""
    return decontamination.contaminated(read(spark, root, "documents"), read(spark, root, "benchmark")).withColumnRenamed("id", "doc_id")


def rule_filtered_documents(spark: SparkSession, root: str) -> DataFrame:
    """Judge each document by quality rules that reject few good documents of any language."""
    judged = quality_rules.apply_rules(read(spark, root, "documents"), read(spark, root, "labels"))
    return judged.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_text.extract(read(spark, root, "pages")).select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score how likely each document is fit for training."""
    return quality_classifier.score_quality(read(spark, root, "documents"), read(spark, root, "labels")).withColumnRenamed("id", "doc_id")


def stored_tokens(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write the documents' token ids to ORC and tell where each document lies and what it holds."""
    path = run_folder(spark, "tokens")
    token_store.write_tokens(read(spark, root, "documents"), path, tokenizer("word_bpe_49k.json", tokenizer_path))
    return token_store.summarize(spark, path)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents to 24 shards of near-equal bytes and list what each shard holds."""
    placed = sharding.write_shards(read(spark, root, "documents"), run_folder(spark, "shards"), 24)
    return placed.select("doc_id", *sharding.measures(F.col("text")), F.lit("bytes").alias("law"), F.col("shard_number").alias("shard"), F.col("shard_slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Count each document's tokens and flag those longer than a context of 1024."""
    return token_counts.count_tokens(read(spark, root, "documents"), tokenizer("byte_bpe_50k.json", tokenizer_path)).withColumnRenamed("id", "doc_id")


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """List each language's phrases whose words stand together most beyond chance."""
    return collocations.collocations(read(spark, root, "documents"))


def documents_like_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Find the ten documents that match each benchmark item best by its words."""
    found = lexical_search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
