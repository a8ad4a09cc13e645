"""Preparing a corpus for training: from raw documents to token ids.

Every stage takes ``(spark, docs, sf_dir)`` and returns what goes on to the next;
:func:`run` writes each stage's result as Parquet to the shared folder and reads
it back, so that a lost executor never repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.byte_pairs import encode_texts, read_ranks
from stockroom.llm.decontamination import find_benchmark_items
from stockroom.llm.language import UNKNOWN, fit, held_out, identify
from stockroom.llm.near_duplicates import near_duplicates
from stockroom.llm.personal_data import find_personal_data, redact
from stockroom.session import work_dir
from stockroom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any recognisable language: no text or not one letter.

    If no document is labelled, there is no language to tell, and letters alone decide.
    """
    model = fit(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify(docs, model).where(F.col("lang_pred") != UNKNOWN)
    return known.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the smallest id.

    If that id repeats within the group, one of its rows stays.  A document
    without an id stays only if no other of its group has one, and then alone.
    """
    key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.xxhash64("text").alias("hash"))
    keyed = docs.withColumn("row key", key)
    groups = near_duplicates(keyed, id_col="row key", shingle_words=3, max_bits=3)
    kept = groups.where(F.col("row key") == F.col("component_id")).select("row key").distinct()
    return keyed.join(kept, "row key", "left_semi").dropDuplicates(["row key"]).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, whatever their ids: the text alone decides."""
    keyed = docs.withColumn("text key", F.xxhash64("text"))
    leaks = find_benchmark_items(keyed, read_table(spark, sf_dir, "benchmark"), id_col="text key")
    return keyed.join(leaks.select("text key").distinct(), "text key", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and correct their length."""
    clean = redact(find_personal_data(docs, out="found spans"), spans_col="found spans")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, by the ranks in the folder that TOKENIZER_DIR names."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_texts(docs, ranks).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
