"""Passages that repeat across a corpus: whole paragraphs, exactly or nearly, and runs of words anywhere.

A paragraph is a line of at least ``min_words`` words. Its MinHash signature is
cut into bands; the number of bands follows from the recall wanted at the
similarity threshold. Paragraphs that agree in a band, directly or through
others, are searched for pairs whose exact Jaccard similarity over five-word
shingles reaches the threshold. Those links form components, and a component
keeps its first occurrence.

A passage can also repeat inside paragraphs that differ, or be broken into
lines elsewhere. So every text is cut where the hash of two words is lower than
all around it. Those cuts depend on the nearby words alone and come about every
nine words; a passage has the same ones wherever it stands. Two neighbouring
segments form a run, and equal runs are repeats. Runs that overlap are put
together again into one passage.

Equal paragraphs count as one until the end, so thousands of copies cost one
comparison, and no band ever gives all pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlake.llm.overlap import HASHES, bands_for, candidate_groups, links_in_groups
from carlake.llm.words import gram_hashes, mix, word_hashes, word_places
from carlake.operators.graph import connected_components
from carlake.session import new_run_folder

ROWS_PER_BAND = 2
LINE = re.compile(r"[^\n]+")


def paragraph_number(shingles: np.ndarray) -> int:
    """A 64-bit number that stands for a paragraph's shingles, repeats included."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def describe_paragraphs(text: str, words: np.ndarray, places: tuple[np.ndarray, np.ndarray], size: int, min_words: int,
                        bands: int) -> list[tuple[int, int, int, int, np.ndarray]]:
    """(start, end, n_words, node, band keys) of every paragraph, with one pass of each hash over the whole text."""
    edges = np.array([line.span() for line in LINE.finditer(text)], np.int64).reshape(-1, 2)
    counts = np.diff(np.searchsorted(places[0], edges), axis=1)[:, 0]
    long = np.flatnonzero(counts >= min_words)
    if not len(long):
        return []
    lines = np.column_stack([edges, counts]).tolist()
    grams = gram_hashes(words, size)
    starts = (np.cumsum(counts) - counts)[long]
    edges = np.column_stack([starts, starts + counts[long] - size + 1]).ravel()
    padded = np.append(grams, np.uint64(0))  # the last edge may lie one past the end
    nodes = mix(np.add.reduceat(mix(padded), edges)[::2]).view(np.int64)
    smallest = np.array([np.minimum.reduceat(mix(padded ^ seed), edges)[::2] for seed in HASHES[: bands * ROWS_PER_BAND]])
    keys = mix(smallest[::2] + smallest[1::2] * np.uint64(31) + np.arange(bands, dtype=np.uint64)[:, None]).view(np.int64)
    return [(*lines[i], int(node), key) for i, node, key in zip(long, nodes, keys.T, strict=True)]


def describe_runs(words: np.ndarray, places: tuple[np.ndarray, np.ndarray], size: int, min_words: int) -> np.ndarray:
    """Rows of (start, end, first word, n_words, node), one for every run of two neighbouring segments."""
    marks, reach = gram_hashes(words, 2), -(-max(min_words, size) // 2) - 1
    if len(marks) <= 2 * reach:
        return np.zeros((0, 5), np.int64)
    centre = marks[reach : len(marks) - reach]
    lowest = np.ones(len(centre), bool)
    for k in range(2 * reach + 1):
        if k != reach:
            lowest &= centre < marks[k : k + len(centre)]
    cuts = np.flatnonzero(lowest) + reach
    at, after = cuts[:-2], cuts[2:]
    if not len(at):
        return np.zeros((0, 5), np.int64)
    edges = np.column_stack([at, after - size + 1]).ravel()
    padded = np.append(gram_hashes(words, size), np.uint64(0))
    nodes = mix(np.add.reduceat(mix(padded), edges)[::2]).view(np.int64)
    # A segment that follows itself again and again gives equal runs that overlap; every second one stands for them.
    number = np.arange(len(nodes))
    fresh = np.append(True, nodes[1:] != nodes[:-1])
    apart = (number - np.maximum.accumulate(np.where(fresh, number, 0))) % 2 == 0
    return np.column_stack([places[0][at], places[1][after - 1], at, after - at, nodes])[apart]


def with_stretches(runs: DataFrame, *of: str) -> DataFrame:
    """Adds ``stretch``, the same number for runs that overlap or touch, directly or through others, within ``of``."""
    order = Window.partitionBy(*of).orderBy("at", "n_words")
    reached = F.max(F.col("at") + F.col("n_words")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = runs.withColumn("_opens", F.when(reached.isNull() | (F.col("at") > reached), F.col("at")))
    return opened.withColumn("stretch", F.last("_opens", ignorenulls=True).over(order)).drop("_opens")


def repeated_runs(runs: DataFrame, removed: DataFrame, folder: str) -> DataFrame:
    """(key, start, end, n_words, cluster_id, kept_key, removed): passages made of runs that occur in several places.

    ``removed`` has (key, start, end) of the paragraphs that go as a whole. Runs
    in them do not count, so that no passage is kept only where it goes.
    """
    place = F.struct("key", "at")

    def in_several_places(of: DataFrame) -> DataFrame:
        return of.groupBy("node").agg(F.min(F.struct("key", "at", "n_words")).alias("first"), F.max(place).alias("last")) \
            .where("first.key != last.key or first.at != last.at")

    gone = removed.select(F.col("key").alias("_key"), F.col("start").alias("_start"), F.col("end").alias("_end"))
    runs.join(in_several_places(runs).select("node"), "node").join(
        gone, (F.col("key") == F.col("_key")) & (F.col("start") < F.col("_end")) & (F.col("_start") < F.col("end")), "left_anti",
    ).write.parquet(f"{folder}/runs")
    left = runs.sparkSession.read.parquet(f"{folder}/runs")
    firsts = with_stretches(in_several_places(left).select("node", "first.*"), "key").select(
        "node", F.xxhash64("key", "stretch").alias("cluster_id"), F.col("key").alias("kept_key"), F.col("at").alias("_at"))
    found = left.join(firsts, "node").withColumn("removed", (F.col("key") != F.col("kept_key")) | (F.col("at") != F.col("_at")))
    return with_stretches(found, "key", "cluster_id", "removed").groupBy("key", "cluster_id", "kept_key", "removed", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        (F.max(F.col("at") + F.col("n_words")) - F.min("at")).cast("int").alias("n_words")).drop("stretch")


def repeated_paragraphs(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80,
                        size: int = 5, min_words: int = 10) -> DataFrame:
    """(key, start, end, n_words, cluster_id, kept_<key>, removed): one row per repeated passage.

    A passage is a paragraph or, in paragraphs that are not removed, a run of
    words that also stands elsewhere. ``start`` and ``end`` count characters. The first occurrence by key and
    start is kept; the others are marked as removed. A passage that occurs
    once has no row, nor have null and empty texts. Rows without a key are left
    out, since nothing could name their passages.
    """
    spark = documents.sparkSession
    folder = new_run_folder(spark, "passages")
    bands = bands_for(percent / 100, 0.995, ROWS_PER_BAND)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, runs = [], []
            for name, value in zip(batch["key"], batch["text"], strict=True):
                words, places = word_hashes(value), word_places(value or "")
                rows += [(name, *found) for found in describe_paragraphs(value or "", words, places, size, min_words, bands)]
                runs.append(describe_runs(words, places, size, min_words))
            yield pd.DataFrame(rows, columns=["key", "start", "end", "n_words", "node", "bands"]).assign(at=None)
            inside = pd.DataFrame(np.concatenate([np.zeros((0, 5), np.int64), *runs]), columns=["start", "end", "at", "n_words", "node"])
            yield inside.assign(key=np.repeat(batch["key"].to_numpy(), [len(r) for r in runs]), bands=None)

    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    schema = "key long, start int, end int, n_words int, node long, at int, bands array<long>"
    texts.mapInPandas(split, schema).write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    paragraphs, runs = described.where("at is null").drop("at"), described.where("at is not null").drop("bands")

    members = candidate_groups(paragraphs.select("node", F.explode("bands").alias("band")), "band")
    places = paragraphs.groupBy("node").agg(F.min(F.struct("key", "start", "end")).alias("place"))
    wanted = members.join(places, "node").select("node", "component", "blocks", "place.*").withColumnRenamed("key", "_key")

    def reread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [gram_hashes(word_hashes((value or "")[a:b]), size)
                     for value, a, b in zip(batch["text"], batch["start"], batch["end"], strict=True)]
            same = [paragraph_number(g) == node for g, node in zip(grams, batch["node"], strict=True)]
            batch["shingles"] = [np.unique(g).view(np.int64) for g in grams]
            yield batch.loc[same, ["node", "component", "blocks", "shingles"]]

    sets = texts.join(wanted, F.col("key") == F.col("_key")).drop("key", "_key") \
        .mapInPandas(reread, "node long, component long, blocks int, shingles array<long>")
    clusters = connected_components(links_in_groups(sets, percent))
    named = paragraphs.drop("bands").join(clusters, "node", "left").withColumn("cluster_id", F.coalesce("component", "node"))
    firsts = named.groupBy("cluster_id").agg(F.count("*").alias("occurrences"), F.min(F.struct("key", "start")).alias("first")) \
        .where("occurrences > 1")
    named.join(firsts, "cluster_id").select(
        "key", "start", "end", "n_words", "cluster_id", F.col("first.key").alias("kept_key"),
        (F.struct("key", "start") != F.col("first")).alias("removed")).write.parquet(f"{folder}/whole")
    whole = spark.read.parquet(f"{folder}/whole")
    return whole.unionByName(repeated_runs(runs, whole.where("removed"), folder)).withColumnsRenamed({"key": key, "kept_key": f"kept_{key}"})
