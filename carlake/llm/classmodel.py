"""A class-based bigram language model: how likely a text is, given all texts of a corpus.

Words are put into classes by exchange clustering: word after word moves to
the class that makes the corpus most likely, until few words move. A word's
probability is that of its class after the class before it, times its own share
of its class. Texts are compared by the sum of the logarithms, or per word as
perplexity.

Every word of the corpus is counted. The most frequent words are units of the
clustering; any other word shares the class of its ending, so that words never
seen before have a class too. Classes are therefore learned from a table of
unit pairs that has the same size for every corpus, while the counts grow
with it. Tasks hold the counts of the frequent words. Only rare words are joined
with their counts, so no word is frequent enough to crowd one task.

A text ends with an end mark, which has a class of its own and also stands
before the first word. Within a class, a word that occurred c times has the
share (c + 0.5) / (n + 0.5 (v + 1)) for n occurrences of v different words,
which leaves 0.5 for a word never seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlake.llm.words import hashed_words
from carlake.sources.store import Warehouse

HELD_WORDS = 400_000  # words whose counts every task holds
OWN_UNITS = 2_000  # words that are clustered by themselves
ENDING_UNITS = 1_000
CLASSES = 100
ROUNDS = 8
SLICE = 500_000  # bytes worked on at once
COUNTED = 4_000_000  # words counted before a task hands them on

ENDINGS = 1 << 16
END, OTHER_ENDING = 0, 1  # units: the end mark, and endings without a unit of their own


def _slices(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about ``SLICE`` bytes; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if held and size + len(data) > SLICE:
            yield held
            held, size = [], 0
        held.append(data)
        size += len(data)
    if held:
        yield held


def count_words(documents: DataFrame, text: str = "text") -> DataFrame:
    """(word, ending, n): how often each word occurs, by its hash, and the code of its last two bytes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def given() -> pd.DataFrame:
            both = np.concatenate(held, axis=1) if held else np.zeros((2, 0), np.int64)
            words, first, n = np.unique(both[0], return_index=True, return_counts=True)
            held.clear()
            return pd.DataFrame({"word": words, "ending": both[1][first], "n": n})

        for batch in batches:
            for texts in _slices(batch["text"]):
                held.append(np.stack(hashed_words(texts)[:2]))
                if sum(part.shape[1] for part in held) > COUNTED:
                    yield given()
        yield given()

    parts = documents.select(F.col(text).cast("string").alias("text")).mapInPandas(count, "word long, ending long, n long")
    return parts.groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Units:
    """The clustering's units: the end mark, other endings, frequent words, frequent endings of the other words."""

    words: np.ndarray  # sorted hashes of the words that tasks hold
    counts: np.ndarray
    unit_of_word: np.ndarray
    unit_of_ending: np.ndarray

    def find(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unit of each word, and its place among the words held, -1 for others."""
        if not len(self.words):
            return self.unit_of_ending[endings], np.full(len(words), -1)
        places = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[places] == words
        return np.where(held, self.unit_of_word[places], self.unit_of_ending[endings]), np.where(held, places, -1)

    @property
    def number(self) -> int:
        return int(max(OTHER_ENDING, self.unit_of_word.max(initial=0), self.unit_of_ending.max(initial=0))) + 1


def least_held_count(counts: DataFrame, most: int) -> int:
    """The least count such that at most ``most`` words occur as often, to within an eighth of a doubling."""
    step = F.floor(F.log2("n") * 8).cast("int")
    steps = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).orderBy(F.desc("step")).collect()
    least, words = (steps[0]["least"] + 1 if steps else 1), 0
    for row in steps:  # at most 512, whatever the corpus
        words += row["words"]
        if words > most:
            break
        least = row["least"]
    return least


def choose_units(counts: DataFrame, least: int) -> Units:
    """The words that occur ``least`` times or more, and the units of all words."""
    held = counts.where(F.col("n") >= least).toArrow()
    words, endings, n = (held[name].to_numpy() for name in ("word", "ending", "n"))
    own = np.lexsort((words, -n))[:OWN_UNITS]
    by_ending = np.zeros(ENDINGS, np.int64)
    for row in counts.groupBy("ending").agg(F.sum("n").alias("n")).collect():  # a row for every two bytes at most
        by_ending[row["ending"]] = row["n"]
    np.subtract.at(by_ending, endings[own], n[own])
    frequent = np.argsort(-by_ending, kind="stable")[:ENDING_UNITS]
    frequent = frequent[by_ending[frequent] > 0]
    unit_of_ending = np.full(ENDINGS, OTHER_ENDING)
    unit_of_ending[frequent] = np.arange(len(frequent)) + OTHER_ENDING + 1 + len(own)
    unit_of_word = unit_of_ending[endings]
    unit_of_word[own] = np.arange(len(own)) + OTHER_ENDING + 1
    order = np.argsort(words)
    return Units(words[order], n[order], unit_of_word[order], unit_of_ending)


def _sequence(units: np.ndarray, document: np.ndarray, documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(unit before, unit, document) for every word and every text's end mark."""
    last = np.searchsorted(document, np.arange(documents), "right")
    following = np.insert(units, last, END)
    owner = np.insert(document, last, np.arange(documents))
    return np.concatenate([[END], following[:-1]]), following, owner


def count_unit_pairs(documents: DataFrame, units: Units, text: str = "text") -> np.ndarray:
    """How often each unit follows each other one; a table of the same size for every corpus."""
    shared, size = documents.sparkSession.sparkContext.broadcast(units), units.number

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            for texts in _slices(batch["text"]):
                words, endings, document = hashed_words(texts)
                before, unit, _ = _sequence(shared.value.find(words, endings)[0], document, len(texts))
                pairs, n = np.unique(before * size + unit, return_counts=True)
                total[pairs] += n
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"pair": seen.astype(np.int32), "n": total[seen]})

    parts = documents.select(F.col(text).cast("string").alias("text")).mapInPandas(count, "pair int, n long")
    rows = parts.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size, np.int64)
    pairs[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    return pairs.reshape(size, size)


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """The class of every unit; the end mark alone has class 0.

    Units start in turn in the other classes, most frequent first. Each moves
    to the class that raises the likelihood of the class pairs most.
    """

    def weight(n: np.ndarray) -> np.ndarray:
        return n * np.log(np.maximum(n, 1))

    size = len(pairs)
    often = pairs.sum(axis=1) + pairs.sum(axis=0)
    order = np.argsort(-often, kind="stable")
    order = order[order != END]
    found = np.zeros(size, np.int64)
    found[order] = np.arange(size - 1) % (classes - 1) + 1
    member = np.zeros((size, classes))
    member[np.arange(size), found] = 1
    table = member.T @ pairs @ member
    before, after = table.sum(axis=1), table.sum(axis=0)
    follows, leads = pairs @ member, pairs.T @ member  # of each unit: how often each class follows and precedes it
    for _ in range(rounds):
        moved = 0
        for unit in order[often[order] > 0]:
            old, own = found[unit], pairs[unit, unit]
            right, left = follows[unit].copy(), leads[unit].copy()
            right[old] -= own
            left[old] -= own
            n_before, n_after = right.sum() + own, left.sum() + own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            before[old] -= n_before
            after[old] -= n_after
            gain = (weight(table + right) - weight(table)).sum(axis=1) + (weight(table + left[:, None]) - weight(table)).sum(axis=0)
            diagonal = np.diagonal(table)
            gain += weight(diagonal + right + left + own) - weight(diagonal + right) - weight(diagonal + left) + weight(diagonal)
            gain -= weight(before + n_before) - weight(before) + weight(after + n_after) - weight(after)
            gain[found[END]] = -np.inf
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-6 else old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            before[new] += n_before
            after[new] += n_after
            if new != old:
                found[unit] = new
                follows[:, old] -= pairs[:, unit]
                follows[:, new] += pairs[:, unit]
                leads[:, old] -= pairs[unit]
                leads[:, new] += pairs[unit]
                moved += 1
        if moved * 200 < size:
            break
    return found


@dataclass
class ClassModel:
    """What tasks need to score texts, besides the counts of rare words."""

    units: Units
    class_of: np.ndarray
    steps: np.ndarray  # log10 of each class's probability after each class
    shares: np.ndarray  # log10 of each class's occurrences, with what is left for unseen words
    texts: int
    tokens: int
    different: int


def fit_class_model(documents: DataFrame, store: Warehouse, text: str = "text") -> tuple[ClassModel, DataFrame]:
    """The model of all given texts, and the counts (word, n) of the words that tasks do not hold.

    A null text is empty. Without any text every word is unseen.
    """
    counts = store.write(count_words(documents, text), "words")
    least = least_held_count(counts, HELD_WORDS)
    units, rare = choose_units(counts, least), counts.where(F.col("n") < least)
    pairs = count_unit_pairs(documents, units, text)
    class_of = exchange_classes(pairs)

    n = np.bincount(class_of[units.unit_of_word], units.counts, CLASSES)
    words = np.bincount(class_of[units.unit_of_word], minlength=CLASSES)
    for row in rare.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():  # a row for every two bytes at most
        n[class_of[units.unit_of_ending[row["ending"]]]] += row["n"]
        words[class_of[units.unit_of_ending[row["ending"]]]] += row["words"]
    texts = int(pairs[:, END].sum())
    return ClassModel(units, class_of, class_steps(pairs, class_of), np.log10(n + 0.5 * (words + 1)), texts, int(n.sum()) + texts,
                      int(words.sum()) + (texts > 0)), rare.select("word", "n")


def class_steps(pairs: np.ndarray, class_of: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """log10 of the probability of each class after each class.

    As many occurrences as there are different followers are shared out by how frequent each class is overall.
    """
    member = np.zeros((len(pairs), classes))
    member[np.arange(len(pairs)), class_of] = 1
    steps = member.T @ pairs @ member
    overall = (steps.sum(axis=0) + 0.5) / (steps.sum() + 0.5 * classes)
    followers = np.maximum((steps > 0).sum(axis=1, keepdims=True), 1)
    return np.log10((steps + followers * overall) / (steps.sum(axis=1, keepdims=True) + followers))


SCORED = pa.struct([("tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()),
                    ("rare", pa.list_(pa.field("element", pa.struct([("word", pa.int64()), ("times", pa.int64())]))))])


def score_slice(model: ClassModel, texts: list[bytes]) -> pa.StructArray:
    """``SCORED`` for each text, as if no rare word had been counted; ``rare`` lists those words."""
    size, units = len(texts), model.units
    words, endings, document = hashed_words(texts)
    unit, places = units.find(words, endings)
    held = places >= 0
    counts = np.full(len(words), math.log10(0.5))
    counts[held] = np.log10(units.counts[places[held]] + 0.5)
    before, following, owner = _sequence(unit, document, size)
    steps = np.bincount(owner, model.steps[model.class_of[before], model.class_of[following]], size)
    tokens = np.bincount(owner, minlength=size)
    base = np.bincount(document, counts, size) + math.log10(model.texts + 0.5) - tokens * math.log10(model.tokens + 0.5 * (model.different + 1))
    score = steps + np.bincount(document, counts - model.shares[model.class_of[unit]], size)

    order = np.lexsort((words[~held], document[~held]))
    rare, owner = words[~held][order], document[~held][order]
    first = np.flatnonzero((np.diff(rare, prepend=0) != 0) | (np.diff(owner, prepend=-1) != 0))
    values = pa.StructArray.from_arrays([pa.array(rare[first]), pa.array(np.diff(first, append=len(rare)))], fields=list(SCORED.field("rare").type.value_type))
    ends = np.cumsum(np.bincount(owner[first], minlength=size))
    listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), values, type=SCORED.field("rare").type)
    known = np.bincount(document, held, size).astype(np.int64) + (model.texts > 0)
    return pa.StructArray.from_arrays([pa.array(tokens), pa.array(known), pa.array(base), pa.array(score), listed], fields=list(SCORED))


def score_texts(documents: DataFrame, model: ClassModel, rare: DataFrame, store: Warehouse, text: str = "text") -> DataFrame:
    """The documents, without their text, with ``tokens``, ``known``, ``base`` and ``score``, replacing columns of those names.

    ``score`` is log10 of the text's probability and ``base`` what word
    frequencies alone give; ``perplexity`` turns either into a figure per word.
    A null text is empty: it has one token, its end.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("tokens long, known long, base double, score double, rare array<struct<word: long, times: long>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _slices(batch.to_pylist()):
                yield score_slice(shared.value, texts)

    kept = [c for c in documents.columns if c not in (text, "tokens", "known", "base", "score")]
    scored = store.write(documents.select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in kept]).alias("given"),
                                          score(F.col(text).cast("string")).alias("scored")), "scored")
    found = scored.select("row", F.inline("scored.rare")).join(rare, "word").groupBy("row").agg(
        F.sum("times").alias("seen"), F.sum(F.col("times") * F.log10(2 * F.col("n") + 1)).alias("gain"))
    seen, gain = F.coalesce("seen", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        *[F.col(f"given.`{c}`") for c in kept], "scored.tokens", (F.col("scored.known") + seen).alias("known"),
        *[(F.col(f"scored.{name}") + gain).alias(name) for name in ("base", "score")])


def perplexity(score: Column, tokens: Column) -> Column:
    """How many equally likely words a text's words are worth on average."""
    return F.pow(F.lit(10.0), -score / tokens)
