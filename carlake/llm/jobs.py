"""Corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars) and, where
a job needs them, ``labels``, ``benchmark`` and ``pages``, as Parquet.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carlake.llm import (
    alignment, bpe, classmodel, decontamination, fingerprints, language, manifest, overlap, pages, passages, pii, quality, toxicity,
)
from carlake.llm.native import lower_ascii
from carlake.session import new_run_folder, shared_folder
from carlake.sources.store import Warehouse


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that its id's CRC-32 picks; rows without an id do not."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside the held-out fifth."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, _table(spark, folder, "labels").where(~_in_fold(5, 0)))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", _in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents outside the held-out third."""
    described = quality.with_statistics(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    shared_folder(spark)
    described = described.checkpoint()
    model = quality.fit_quality(described, _table(spark, folder, "labels").where(~_in_fold(3, 1)))
    return quality.score_quality(described, model).select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out third."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    names, cosines = language.fit_language_profiles(documents.where(~_in_fold(3, 1)))
    return language.identify_language(documents.drop("lang"), names, cosines).select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and SHA-256 of every document's tokens, and SHA-256 of the text decoded from them.

    The vocabulary is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default
    the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = bpe.read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")

    @F.pandas_udf("string")
    def digest(ids: pd.Series) -> pd.Series:
        return pd.Series([hashlib.sha256(np.asarray(value, "<u4").tobytes()).hexdigest() for value in ids], dtype=object)

    return bpe.decode_documents(encoded, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), digest("token_ids").alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles overlap by at least nine tenths."""
    return overlap.overlap_components(_table(spark, folder, "documents"), size=3, percent=90)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of ten words of the benchmark, in how many words and from which items."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["start"], p["start"] + F.size(p["passage"]) - 1)))
    items = F.array_sort(F.array_distinct(F.flatten("places.items")))
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of the same text with its last quarter taken from the next document."""
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = documents.withColumn("print", fingerprints.winnow(F.col("text")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    following = fingerprints.with_next(marked, "doc_id", ["text", "print"], tasks)
    n, cut = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    return (
        following.select("doc_id", n.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
        .withColumn("edited_print", fingerprints.winnow(F.col("edited")))
        .select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                fingerprints.as_text(F.col("print")).alias("fingerprint"),
                fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
                fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of what the rules find, and all spans."""
    shared_folder(spark)
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    found = pii.find_personal_data(documents, pii.fit_span_model(documents))
    names = F.array(*[F.lit(kind) for kind in pii.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(order: int) -> Column:
        return F.size(F.filter("rule_spans", lambda s: s["kind"] == order)).cast("long")

    return found.select(
        "doc_id", *[count(order).alias(f"n_{kind}") for order, kind in enumerate(pii.KINDS)],
        F.sha2(listed(F.col("rule_spans")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents repeat, as whole paragraphs or inside them, with the occurrence to keep."""
    return passages.repeated_paragraphs(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def token_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies cover each other in every document, and how usual those links are.

    The vocabularies are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names. The
    alignments are stored once, since the links are read twice: to be counted,
    and to look up the counts.
    """
    vocabularies = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(
        _table(spark, folder, "documents").select("doc_id", "text"),
        alignment.read_byte_tokenizer(os.path.join(vocabularies, "byte_bpe_50k.json")),
        alignment.read_piece_tokenizer(os.path.join(vocabularies, "piece_bpe_32k.model")))
    store = Warehouse(spark, new_run_folder(spark, "token_alignments"))
    digest = F.when(F.col("aligned.groups") > 0, F.sha2(F.col("aligned.alignment").cast("binary"), 256)).otherwise("")
    stored = store.write(aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", digest.alias("groups_sha256"), F.col("aligned").dropFields("alignment").alias("aligned")), "aligned")
    counts = store.write(alignment.count_links(stored), "link_counts")
    support = alignment.link_support(stored, counts, "row", counts.count())
    return stored.join(support, "row", "left").select(
        "doc_id", F.col("aligned.left_tokens").alias("n_a"), F.col("aligned.right_tokens").alias("n_b"), F.col("aligned.groups").alias("n_groups"),
        *[F.coalesce(name, F.lit(0)).cast("long").alias(alias) for name, alias in
          (("links", "n_links"), ("best_links", "n_best"), ("support", "count_sum"))], "groups_sha256")


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle tree over the documents, one subtree for each language, and whether each row still proves to belong to it.

    Rows are checked as a receiver would hold them, in which every third text has lost its capital letters.
    """
    def leaf(text: Column) -> Column:
        return manifest.row_digest("doc_id", "source", "lang", "n_chars", text)

    received = F.when(_in_fold(3, 0), leaf(lower_ascii(F.col("text")))).otherwise(F.col("leaf"))
    store = Warehouse(spark, new_run_folder(spark, "dataset_manifest"))
    rows = _table(spark, folder, "documents").withColumn("leaf", leaf(F.col("text"))).select("doc_id", "lang", "leaf", received.alias("received"))
    proven = manifest.merkle_manifest(store.write(rows, "rows"), store, "lang", "doc_id", "leaf")
    return proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.digest(manifest.proof_text(F.col("proof"))).alias("proof_sha256"),
        manifest.folded(F.col("received"), F.col("proof")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """log10 of every document's probability, learned from the documents outside the held-out fifth."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    store = Warehouse(spark, new_run_folder(spark, "text_likelihoods"))
    model, rare = classmodel.fit_class_model(documents.where(~_in_fold(5, 1)), store)
    return classmodel.score_texts(documents, model, rare, store).select(
        "doc_id", _in_fold(5, 1).alias("held_out"), F.col("tokens").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score")
