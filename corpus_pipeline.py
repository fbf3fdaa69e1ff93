"""From raw documents to packed training sequences: five stages, each over all that the one before kept.

A stage takes the session, the documents so far and the folder of the source tables. All but the last
return the columns of ``documents``; every result is written as Parquet and read again by the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontamination import contaminated
from ledgerloom.llm.files import saved
from ledgerloom.llm.packing import pack
from ledgerloom.llm.repeats import remove_repeats
from ledgerloom.llm.similar import similar_groups
from ledgerloom.llm.toxicity import toxicity, train


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels does not take for toxic."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity(docs, model).where("score < 0.5").drop("score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones, once; documents without an id stay."""
    first = similar_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id").select(docs.columns).dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; one that loses all of its words goes, others keep their text."""
    marked = remove_repeats(docs).where("n_words = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    n_chars = F.when(F.col("n_removed") > 0, F.char_length("kept_text")).otherwise(F.col("n_chars"))
    return marked.withColumns({"text": text, "n_chars": n_chars.cast("long")}).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; each is searched by its own text, with an id or without."""
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = contaminated(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="row_key")
    return keyed.join(found.select("row_key").distinct(), "row_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of at most 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline")
    return docs
