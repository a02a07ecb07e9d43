"""From raw documents to a tokenized training mix, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns the documents it leaves, with the columns
that came in; the last returns where each document lies in the token files. ``run``
writes each result to the shared folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import decontamination, mixing, quality_classifier, simhash, token_store
from tidemark.llm.common import read, stored
from tidemark.llm.jobs import tokenizer
from tidemark.sources.sinks import run_folder


def fit_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier finds fit for training."""
    rows = docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("row"))
    judged = quality_classifier.score_quality(rows, read(spark, sf_dir, "labels"), carry=("row",))
    return judged.where("kept").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, null ids last.

    Different texts that share an id are different documents. Of rows equal in id and text one stays.
    """
    own = docs.withColumn("_own", F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text")))
    groups = simhash.near_duplicates(own, id_col="_own", shingle_words=4, max_distance=4)
    found = own.join(groups.where("id = component").select(F.col("id").alias("_own")).distinct(), "_own", "left_semi")
    copy = F.row_number().over(Window.partitionBy("_own").orderBy("_own"))
    return found.withColumn("_copy", copy).where("_copy = 1").select(*docs.columns)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item. A hash of id and text names a document, so one without an id can go too."""
    own = docs.withColumn("_own", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))
    found = decontamination.contaminated(own, read(spark, sf_dir, "benchmark"), id_col="_own")
    leaks = stored(found.select(F.col("id").alias("_own")).distinct(), "leaks")
    return own.join(leaks, "_own", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that make up the mix of sources; a document may come twice, or in part."""
    pieces, slots = mixing.mix(docs)
    texts = mixing.mixed_texts(docs, pieces, slots)
    return texts.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece lies in the token files, and what it holds."""
    path = run_folder(spark, "corpus-tokens")
    token_store.write_tokens(docs, path, tokenizer("word_bpe_49k.json"))
    return token_store.summarize(spark, path)


STAGES = [
    ("quality classifier", fit_documents),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", decontaminated),
    ("source mix", mixed),
    ("token files", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
