"""Toxicity scores from a sparse logistic regression trained online.

Features are the hashed single words, pairs of neighbours and pairs with one
word left out of a text, each counted once. FTRL-proximal learning keeps a
step size per feature, so rare telling words move fast, and its L1 term leaves
all other weights at exactly zero: what is sent to the executors for scoring
is a short list of features, whatever the vocabulary.

Online learning is sequential, so one task runs it, over a bounded sample of
the labelled rows (``sample_rows``); scoring runs over every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.llm.words import gram_hashes, word_hashes

FEATURES = 1 << 22
SAMPLE_ROWS = 12_000


def text_features(text: str | None) -> np.ndarray:
    """The sorted distinct feature numbers of a text; a text without words has none."""
    words = word_hashes(text, bare=True)
    grams = (gram_hashes(words, 1), gram_hashes(words, 2), gram_hashes(words, 2, skip=1))
    return np.unique(np.concatenate(grams) % np.uint64(FEATURES)).astype(np.int64)


def train_ftrl(examples: list[np.ndarray], labels: np.ndarray, epochs: int = 8, alpha: float = 1.0, beta: float = 1.0,
               l1: float = 12.0, l2: float = 0.0) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature numbers with a weight, their weights, and the intercept."""
    z, n = np.zeros(FEATURES), np.zeros(FEATURES)
    bias, bias_n = 0.0, 0.0

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0.0, shrunk / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for at, label in zip(examples, labels, strict=True):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -35, 35))) - label
            z[at] += error - (np.sqrt(n[at] + error**2) - np.sqrt(n[at])) / alpha * w
            n[at] += error**2
            bias_n += error**2
            bias -= alpha * error / (beta + np.sqrt(bias_n))
    kept = np.flatnonzero(np.abs(z) > l1)
    return kept, weights(kept), bias


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """The sparse model learned from the labelled documents.

    ``labels`` has one row per labelled document; rows without a key or label
    are left out. Beyond ``sample_rows`` labelled rows, those with the lowest
    key hashes are used, about as many as the bound allows. Without any
    labelled rows the model is empty and scores every text 0.5.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"),
        F.pmod(F.xxhash64(key), F.lit(1 << 31)).alias("_order"))
    share = min(1.0, sample_rows / max(1, known.count()))
    sample = known.where(F.col("_order") < F.lit(int(share * (1 << 31))))
    # At most about sample_rows narrow rows, so every executor can hold them.
    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(F.broadcast(sample), "_key")

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples, marks, order = [], [], []
        for batch in batches:
            examples += [text_features(value) for value in batch["_text"]]
            marks += list(batch["_label"])
            order += list(batch["_order"])
        turn = np.argsort(np.array(order, np.int64), kind="stable")
        kept, weights, bias = train_ftrl([examples[i] for i in turn], np.array(marks, float)[turn])
        yield pd.DataFrame({"feature": np.append(kept, -1), "weight": np.append(weights, bias)})

    model = rows.repartition(1).mapInPandas(learn, "feature long, weight double").toPandas()
    of_text = model[model["feature"] >= 0]
    return of_text["feature"].to_numpy(), of_text["weight"].to_numpy(), float(model.loc[model["feature"] < 0, "weight"].sum())


def score_toxicity(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text") -> DataFrame:
    """The documents with ``score``, the probability that the text is toxic.

    A null or empty text gets the intercept's probability. A column named
    ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        kept, weights, bias = shared.value
        dense = np.zeros(FEATURES, np.float32)
        dense[kept] = weights
        sums = np.array([dense[text_features(value)].sum(dtype=float) for value in texts]) + bias
        return pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return documents.withColumn("score", probability(F.col(text).cast("string")))
