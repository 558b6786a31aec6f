"""From raw documents to training tokens: five stages, each written as Parquet and read again.

Run ``run(spark, base_dir)`` on a folder with ``documents.parquet`` (doc_id, text, lang, source,
n_chars). The stages drop texts of poor quality, keep one of each group of near duplicates, cut
out passages that stand earlier in the corpus, mix the sources to their target weights and encode
what is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, mixing, quality_rules, simhash, suffix_dedup
from tidemark.llm.common import read_bytes, read_table, shared_folder
from tidemark.llm.token_counts import tokenizer_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return quality_rules.keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return suffix_dedup.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixing.mix_texts(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return bpe.encode_texts(docs, read_bytes(spark, tokenizer_path("byte_bpe_50k.json")))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over all documents; the result has each taken document with its token ids."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, base_dir, "documents")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
