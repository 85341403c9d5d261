"""Exact similarity join of documents on their sets of word shingles.

Two documents link when their sets' intersection is at least ``percent`` of
their union. The join finds every such link in three steps.

1. *Keys.* Two linked sets of up to n shingles differ in at most
   n * (100 - percent) / percent of them. Split the shingles into more parts
   than that by hash, and at least one part must be the same in both sets. The
   hash of each part is a key; only sets that share a key can link. Keys cost
   eight bytes for about nine shingles, and a shared one means that whole
   parts agree, so common phrases alone bring no documents together.
2. *Candidates.* Sets that share keys, directly or through others, form a
   candidate group. Copies have the same set and count as one.
3. *T-occurrence search.* Within a group, an inverted index lists the sets that
   hold each shingle. A set's partners must occur in at least T of its lists.
   The short lists are merged; the longest are only probed by binary search
   for sets that can still reach T.

Groups beyond ``BLOCK`` sets are searched block against block in parallel, so
no task holds more than two blocks. Only the links that join two so far
separate components leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.llm.words import mix, shingle_set, word_hashes
from carlake.operators.graph import connected_components
from carlake.session import new_run_folder

BLOCK = 4096
HASHES = np.random.default_rng(17).integers(1, 1 << 62, 1024, dtype=np.uint64)
_SEEDS = np.random.default_rng(5).integers(1, 1 << 62, 64, dtype=np.uint64)


def size_classes(size: int, percent: int) -> list[tuple[int, int]]:
    """The size classes in which a set meets its partners, each with the most shingles a linked pair can differ in.

    Classes grow by half. A set near the upper end of its class also takes part
    in the next one, where its larger partners are.
    """
    low, number = 1, 0
    while True:
        after = max(low + 1, low * 3 // 2)
        if size < after:
            found = [(number, (after - 1) * (100 - percent) // percent)]
            if 100 * size >= percent * after:
                beyond = max(after + 1, after * 3 // 2)
                found.append((number + 1, (beyond - 1) * (100 - percent) // percent))
            return found
        low, number = after, number + 1


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys of a set; two sets that link have one in common.

    A part that is empty in both sets would agree without saying anything, so
    it gives no key. Where a set has too many empty parts to be sure of another
    that agrees, it is split a second time by another hash, and so on. Both
    sets of such a pair do that, since the parts are empty in both.
    """
    keys = []
    for number, most_different in size_classes(len(shingles), percent) if len(shingles) else []:
        # Some to spare: about one part in a hundred may be empty, more if sets may differ more.
        spare = math.exp(percent / (1.5 * (percent - 100))) * 1.5 + 0.005
        parts = most_different + 2 + math.ceil(spare * most_different) if most_different else 1
        for seed in _SEEDS:
            part = ((mix(shingles ^ seed) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, part, mix(shingles + seed))
            filled = np.flatnonzero(np.bincount(part, minlength=parts))
            place = mix(filled.astype(np.uint64) + np.uint64(number * 1_000_003 * int(seed) % (1 << 64)))
            keys.append(mix(sums[filled] ^ place))
            if len(filled) > most_different:
                break
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def bands_for(similarity: float, recall: float, rows: int) -> int:
    """The fewest bands of ``rows`` hashes in which a pair at the threshold meets with the wanted probability."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


def band_keys(shingles: np.ndarray, bands: int, rows: int = 5) -> np.ndarray:
    """MinHash keys of a set, one per band; equal sets have equal keys."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        keys = mix(keys * np.uint64(31) + np.array([mix(shingles ^ seed).min() for seed in HASHES[row * bands : (row + 1) * bands]]))
    return keys.view(np.int64)


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit number that stands for a whole set."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles))).view(np.int64)[0])


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets that connect everything that links connect, found by T-occurrence search."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, token, held_by = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_token = np.argsort(token, kind="stable")
    postings, ends = owners[by_token], np.cumsum(held_by)
    first = np.cumsum(sizes) - sizes
    component = np.arange(len(sets))
    skipped_share = 0.01 * np.log2(max(2, held_by.max())) + 1
    links = []
    for x in range(len(sets)):
        least = -(-percent * sizes[x] // 100)
        lists = token[first[x] : first[x] + sizes[x]]
        lists = lists[np.argsort(held_by[lists], kind="stable")]
        probed = int(min(least - 1, least / skipped_share))
        merged, long = lists[: len(lists) - probed], lists[len(lists) - probed :]
        merged = merged[held_by[merged] > 1]
        if not len(merged):
            continue
        partners, count = np.unique(np.concatenate([postings[ends[t] - held_by[t] : ends[t]] for t in merged]), return_counts=True)
        open_ = (partners > x) & (count >= least - probed) & (component[partners] != component[x]) \
            & (percent * sizes[partners] <= 100 * sizes[x]) & (percent * sizes[x] <= 100 * sizes[partners])
        partners, count = partners[open_], count[open_]
        for left, t in zip(range(len(long), 0, -1), long, strict=True):
            if left % 16 == 0:
                open_ = count + left >= least
                partners, count = partners[open_], count[open_]
            if not len(partners):
                break
            posting = postings[ends[t] - held_by[t] : ends[t]]
            place = np.minimum(np.searchsorted(posting, partners), len(posting) - 1)
            count = count + (posting[place] == partners)
        for y in partners[100 * count >= percent * (sizes[x] + sizes[partners] - count)]:
            if component[y] != component[x]:
                component[component == component[y]] = component[x]
                links.append((x, int(y)))
    return links


def candidate_groups(keyed: DataFrame, key: str) -> DataFrame:
    """(node, component, blocks) for every node that shares a key with another.

    Nodes that share keys, directly or through others, are in one component;
    ``blocks`` says in how many blocks it is searched.
    """
    shared = keyed.groupBy(key).agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub < other")
    groups = connected_components(keyed.join(shared.select(key, "hub"), key), "node", "hub")
    wide = groups.groupBy("component").agg(F.count("*").alias("members"))
    return groups.join(wide, "component").select("node", "component", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks"))


def sorted_groups(batches: Iterator[pd.DataFrame]) -> Iterator[dict[int, np.ndarray]]:
    """The sets of each group by node, for rows sorted by group; one group is held at a time."""
    current, held = None, {}
    for batch in batches:
        for *group, node, shingles in zip(*[batch[c] for c in ("component", "one", "two", "node", "shingles")], strict=True):
            if group != current:
                if len(held) > 1:
                    yield held
                current, held = group, {}
            held.setdefault(node, np.asarray(shingles, np.int64).view(np.uint64))
    if len(held) > 1:
        yield held


def links_in_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(left, right): links that connect what links connect, for rows of (node, component, blocks, shingles).

    Most groups are pairs. A task therefore goes through its sorted rows and
    tells groups apart itself, which costs far less than a data frame for each.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for held in sorted_groups(batches):
            nodes = np.array(list(held), np.int64)
            found = np.array(spanning_links(list(held.values()), percent), np.int64).reshape(-1, 2)
            if len(found):
                yield pd.DataFrame({"left": nodes[found[:, 0]], "right": nodes[found[:, 1]]})

    own, group = F.pmod("node", "blocks").cast("int"), ["component", "one", "two"]
    return (
        sets.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"one": F.least("block", own), "two": F.greatest("block", own)})
        .select(*group, "node", "shingles").repartition(*group).sortWithinPartitions(*group)
        .mapInPandas(search, "left long, right long")
    )


def overlap_components(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3,
                       percent: int = 90, recall: float | None = None) -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``documents``.

    ``component_id`` is the smallest key reachable by links, the row's own
    included. A text without words has no shingles and links with nothing.
    Rows with the same text always link. A row without a key can link others
    but gives no component its name.

    With ``recall``, candidates come from MinHash bands that bring a pair at the
    threshold together with that probability. Below about 85 percent the parts
    that yield exact keys hold only a shingle or two, so that a common phrase
    would join most of a corpus into one candidate group; bands do not.
    """
    bands = bands_for(percent / 100, recall, 5) if recall else 0

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(word_hashes(value), size) for value in batch["text"]]
            yield pd.DataFrame({"key": batch["key"].astype("Int64"), "n_shingles": [len(s) for s in sets],
                                "node": [set_number(s) for s in sets], "keys": [band_keys(s, bands) if bands else part_keys(s, percent) for s in sets]})

    spark = documents.sparkSession
    folder = new_run_folder(spark, "overlap")
    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    texts.mapInPandas(describe, "key long, n_shingles long, node long, keys array<long>").write.parquet(f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")

    members = candidate_groups(described.select("node", F.explode("keys").alias("part")), "part")
    readers = described.where("n_shingles > 0").groupBy("node").agg(F.min("key").alias("key"))
    wanted = members.join(readers, "node").select("key", "node", "component", "blocks")

    def reread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["shingles"] = [shingle_set(word_hashes(value), size).view(np.int64) for value in batch["text"]]
            same = [set_number(s.view(np.uint64)) == node for s, node in zip(batch["shingles"], batch["node"], strict=True)]
            yield batch.loc[same, ["node", "component", "blocks", "shingles"]]

    sets = texts.join(wanted, texts["key"].eqNullSafe(wanted["key"])).select("text", "node", "component", "blocks") \
        .mapInPandas(reread, "node long, component long, blocks int, shingles array<long>")
    joined = connected_components(links_in_groups(sets, percent)).withColumnRenamed("component", "root")
    rooted = readers.join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    named = rooted.join(names, "root").select("node", "component_id")
    return described.select("key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")) \
        .join(named, "node", "left") \
        .select(F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
