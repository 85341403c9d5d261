"""Benchmark passages in documents, found by a prefix-filtered join.

A passage is a run of ``size`` words of a benchmark item, or the whole item if
it is shorter. A document that holds it holds every word of it, so it is enough
to look for one: the word that is rarest in the corpus. Word counts order the
words of each passage; the rarest is its prefix and the only one that is
joined. A match fixes where the passage would have to start, which must lie
within the document. The places left are compared word for word, over the
passage's whole length.
Passages with a word that no document has are dropped at once.

Everything runs in Spark's own expressions. Documents are read three times
rather than stored with their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlake.llm.native import let, lower_ascii, split_words
from carlake.operators.joins import join_on_counted_side

BROADCAST_PASSAGES = 500_000  # rows of ten words and their items, far wider than a key
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII other than digits and small letters


def benchmark_passages(benchmark: DataFrame, key: str = "item_id", text: str = "text", size: int = 10) -> DataFrame:
    """(passage, items): each distinct run of words and the items that have it."""
    words = benchmark.where(F.col(key).isNotNull()).select(
        F.col(key).cast("string").alias("item"), split_words(lower_ascii(F.col(text)), SEPARATORS).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - size + 1))
    return (
        words.where(F.size("words") > 0)
        .select("item", F.explode(F.transform(starts, lambda s: F.slice("words", s, size))).alias("passage"))
        .groupBy("passage").agg(F.collect_set("item").alias("items"))
    )


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                            item_key: str = "item_id", item_text: str = "text", size: int = 10) -> DataFrame:
    """(key, text, words, places) for every row of ``documents``.

    ``places`` lists where passages occur: the number of the first word, from
    1, the passage and its items. It is empty for a clean, null or empty text.
    Rows that share a key are each searched on their own.
    """
    passages = benchmark_passages(benchmark, item_key, item_text, size).withColumn("length", F.size("passage"))
    vocabulary = passages.select(F.explode("passage").alias("word")).distinct()
    distinct_words = vocabulary.count()
    words = split_words(lower_ascii(F.col(text)), SEPARATORS)
    every = documents.select(F.explode(words).alias("word"))
    counts = join_on_counted_side(every, vocabulary, "word", "inner", distinct_words).groupBy("word").agg(F.count("*").alias("n"))

    ranked = (
        passages.select("*", F.posexplode("passage").alias("offset", "word")).join(counts, "word", "left")
        .groupBy("passage").agg(
            F.min(F.struct("n", "word", "offset")).alias("rarest"), F.count("n").alias("known"),
            F.first("length").alias("length"), F.first("items").alias("items"))
        .where(F.col("known") == F.col("length"))
    )
    prefixes = ranked.select(F.col("rarest.word").alias("word"), F.col("rarest.offset").alias("offset"), "passage", "items")
    # Every passage has at most one prefix, so counting passages needs no further look at the documents.
    places = documents.select(F.col(key).alias("_key"), F.posexplode(words).alias("at", "word"))
    candidates = (
        join_on_counted_side(places, prefixes, "word", "inner", passages.count(), BROADCAST_PASSAGES)
        .withColumn("start", F.col("at") - F.col("offset") + 1)
        .where(F.col("start") >= 1)
        .groupBy("_key").agg(F.collect_set(F.struct("start", "passage", "items")).alias("_candidates"))
    )

    def found(words: Column) -> Column:
        # The words are bound first: otherwise they would be split again for every candidate.
        none = F.array().cast("array<struct<start:int,passage:array<string>,items:array<string>>>")
        real = F.filter("_candidates", lambda c: F.slice(words, c["start"], F.size(c["passage"])) == c["passage"])
        return F.struct(words.alias("words"), F.coalesce(real, none).alias("places"))

    return (
        documents.select(F.col(key).alias("_own"), F.col(text).alias("_text"))
        .join(candidates, F.col("_own").eqNullSafe(F.col("_key")), "left")
        .withColumn("_found", let(split_words(lower_ascii(F.col("_text")), SEPARATORS), found))
        .select(F.col("_own").alias(key), F.col("_text").alias(text), "_found.words", "_found.places")
    )
