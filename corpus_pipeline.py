"""Prepares a corpus for training: five stages, each written before the next one reads it.

Every stage takes (spark, documents, folder of tables) and returns documents;
the last adds their tokens. Rows that share a ``doc_id`` are judged one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.llm import bpe, decontamination, language, overlap, pii
from carlake.session import new_run_folder, shared_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents in a language that the corpus' own labels teach; texts without a letter go.

    Without any label no language can be told, and every text with a letter stays.
    """
    names, cosines = language.fit_language_profiles(docs)
    if not len(names):
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_language(docs, names, cosines).where(F.col("lang_pred") != language.UNDETERMINED)
    return found.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates: five-word shingles that overlap by 80 % or more.

    Documents without words or without an id are kept. Rows with the same id are
    judged by their own texts; of those with the same id and text one stays.
    """
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    groups = overlap.overlap_components(keyed.select("_text", "text").dropDuplicates(["_text"]), key="_text", size=5, percent=80, recall=0.999) \
        .where("n_shingles > 0").select("_text", "component_id")
    firsts = keyed.where("doc_id is not null").select("doc_id", "_text").join(groups, "_text").groupBy("component_id").agg(
        F.min(F.struct("doc_id", "_text")).alias("_first"), F.max(F.struct("doc_id", "_text")).alias("_last")).where("_first != _last")
    judged = keyed.join(groups.join(firsts, "component_id").select("_text", "_first"), "_text", "left")
    kept = judged.where(F.col("_first").isNull() | F.col("doc_id").isNull() | (F.struct("doc_id", "_text") == F.col("_first")))
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "_text"]).unionByName(kept.where("doc_id is null")).select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of ten words or more of the benchmark; rows with the same id go by their own texts."""
    found = decontamination.find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaks = found.where(F.size("places") > 0).select(F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_text")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text")), "left_anti")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets; ``n_chars`` follows the text."""
    shared_folder(spark)
    redacted = pii.find_personal_data(docs, pii.fit_span_model(docs)).withColumn("text", pii.redact(F.col("text"), F.col("spans")))
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def with_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``token_ids``, encoded with the vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.encode_documents(docs, bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored in the shared folder."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
