"""The class-based language model: counts against plain Python, and that it predicts, on texts made up for the tests."""

import collections
import math
import random
import re
import zlib

import numpy as np
import pytest

from carlake.llm import classmodel, jobs
from carlake.session import new_run_folder
from carlake.sources.store import Warehouse

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
KINDS = {"noun": ["dog", "cat", "fox", "hen", "cow"], "verb": ["sees", "eats", "likes", "finds"], "end": ["today", "twice", "again"]}


def sentences(seed, n=40):
    """Nouns, verbs and adverbs that take turns, so the class before tells the class after."""
    pick = random.Random(seed)
    return " ".join(pick.choice(KINDS[kind]) for _ in range(n) for kind in ("noun", "verb", "noun", "end"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [sentences(k) for k in range(60)] + [None, "", " \n ", "Étrange ÉTRANGE étrange", "dog " * 5000, "unheard-of words"]
    rows = [*enumerate(texts), (3, sentences(99)), (None, "a text without an id")]
    place = str(tmp_path_factory.mktemp("likelihood"))
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{place}/documents.parquet")
    return place


def tokens_of(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER)), None]


@pytest.mark.parametrize("held_words", [classmodel.HELD_WORDS, 6, 0])
def test_counts_equal_plain_ones_wherever_words_are_held(spark, folder, monkeypatch, held_words):
    monkeypatch.setattr(classmodel, "HELD_WORDS", held_words)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    held_out = [key is not None and zlib.crc32(str(key).encode()) % 5 == 1 for key, _ in rows]
    counts = collections.Counter(token for (_, text), out in zip(rows, held_out, strict=True) if not out for token in tokens_of(text))
    total, different = sum(counts.values()), len(counts)
    expected = sorted((str(key), out, len(tokens_of(text)), sum(token in counts for token in tokens_of(text)), total,
                       round(sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (different + 1))) for token in tokens_of(text)), 4))
                      for (key, text), out in zip(rows, held_out, strict=True))
    got = jobs.text_likelihoods(spark, folder).collect()
    assert sorted((str(r[0]), *r[1:5], round(r.base_score, 4)) for r in got) == expected
    if held_words:
        regular = [r for r in got if r.held_out and r.n_tokens == 161]
        assert regular and all(r.score > 0.8 * r.base_score for r in regular)


def test_probabilities_of_all_next_words_add_up_to_one(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model, _ = classmodel.fit_class_model(documents, Warehouse(spark, new_run_folder(spark, "classes_test")))
    assert np.allclose((10**model.steps).sum(axis=1), 1)
    in_class = np.bincount(model.class_of[model.units.unit_of_word], model.units.counts + 0.5, classmodel.CLASSES) + 0.5
    assert np.allclose(np.log10(in_class), model.shares)


def test_exchange_finds_words_that_behave_alike():
    words = [word for kind in KINDS.values() for word in kind]
    number = {word: k + 2 for k, word in enumerate(words)}
    pairs = np.zeros((len(words) + 2, len(words) + 2), np.int64)
    text = sentences(5, 500).split()
    for before, after in zip(text, text[1:]):
        pairs[number[before], number[after]] += 1
    pairs[0, 2] = pairs[-1, 0] = 1
    found = classmodel.exchange_classes(pairs, classes=5, rounds=20)
    assert (found == 0).sum() == 1
    assert not {found[number[w]] for w in KINDS["noun"]} & {found[number[w]] for w in KINDS["verb"]}


def test_no_texts_at_all(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    store = Warehouse(spark, new_run_folder(spark, "classes_test"))
    model, rare = classmodel.fit_class_model(empty, store)
    one = spark.createDataFrame([(1, "never seen", "kept")], "doc_id long, text string, row string")
    scored = classmodel.score_texts(one, model, rare, store).first()
    assert (scored.row, scored.tokens, scored.known) == ("kept", 3, 0) and math.isfinite(scored.score) and math.isfinite(scored.base)
