"""Language identification with hyperdimensional profiles.

Every letter gets a random vector of +1 and -1. A run of three letters is
bound into one vector by multiplying its letters' vectors, each rotated by its
place in the run. Adding up ("bundling") the vectors of all runs gives the
profile of a text or of a whole language, and a text gets the language whose
prototype has the highest cosine with its profile.

Only the counts of letter runs per language are gathered from the corpus: a
table bounded by the alphabet, whatever the corpus holds. Since a dot product
with a bundle is the sum of the dot products with its parts, each run's dot
product with each prototype is tabled once and a document is scored by summing
that table over its letters, without building its vector. The norm of a bundle
of quasi-orthogonal vectors is the root of the sum of squared counts.

Letters are folded to lower case. a-z have a symbol each; the letters beyond
share 36 further symbols by code point, and everything else separates words.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = 64
RUNS = SYMBOLS**3
DIMENSIONS = 2048
UNDETERMINED = "und"

_symbol_table: list[np.ndarray] = []


def _symbols() -> np.ndarray:
    """The symbol of every code point; 0 separates words. Built once per process."""
    if not _symbol_table:
        table = np.zeros(sys.maxunicode + 1, np.uint8)
        for code in range(sys.maxunicode + 1):
            if chr(code).isalpha():
                table[code] = 27 + code % 36
        table[ord("a") : ord("z") + 1] = np.arange(1, 27)
        _symbol_table.append(table)
    return _symbol_table[0]


def letter_runs(text: str | None) -> tuple[np.ndarray, bool]:
    """The codes of all runs of three symbols that hold a letter, and whether there is any letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = np.concatenate([[0], _symbols()[codes], [0]]).astype(np.int64)
    symbols = symbols[(symbols > 0) | (np.roll(symbols, 1) > 0)]  # one separator between words
    if not symbols.any():
        return np.zeros(0, np.int64), False
    symbols = np.concatenate([[0], symbols, [0]])
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], True


def run_counts(documents: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """(language, run, n): how often each letter run occurs in the texts of each language."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch["language"], batch["text"], strict=True):
                runs, found = letter_runs(value)
                if found:
                    total = totals.setdefault(name, np.zeros(RUNS, np.int64))
                    np.add.at(total, runs, 1)
        for name, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"language": name, "run": seen, "n": total[seen]})

    labelled = documents.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    parts = labelled.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text")) \
        .mapInPandas(count, "language string, run long, n long")
    return parts.groupBy("language", "run").agg(F.sum("n").alias("n"))


def letter_vectors(dimensions: int = DIMENSIONS, seed: int = 7) -> list[np.ndarray]:
    """The letters' vectors as first, second and third of a run: rotated by two, one and no places."""
    vectors = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (SYMBOLS, dimensions))
    return [np.roll(vectors, places, axis=1) for places in (2, 1, 0)]


def run_cosines(counts: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Each run vector's dot product with the unit prototype that the counts bundle, over sqrt(dimensions)."""
    first, second, third = letter_vectors(dimensions)
    cube = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(np.float32)
    prototype = sum(first[a] * (second * (cube[a] @ third)).sum(axis=0) for a in range(SYMBOLS))
    prototype /= max(float(np.linalg.norm(prototype)), 1e-12) * np.sqrt(dimensions)
    return np.concatenate([((second * (first[a] * prototype)) @ third.T).ravel() for a in range(SYMBOLS)])


def fit_language_profiles(documents: DataFrame, text: str = "text", language: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages in order and the table of run cosines, one column per language.

    Only rows with a text and a language count. Without any, no language is learned.
    """
    rows = run_counts(documents, text, language).toPandas()  # at most RUNS rows per language
    names = sorted(rows["language"].unique())
    table = np.zeros((RUNS, len(names)), np.float32)
    for k, name in enumerate(names):
        own = rows[rows["language"] == name]
        counts = np.zeros(RUNS)
        counts[own["run"].to_numpy()] = own["n"]
        table[:, k] = run_cosines(counts)
    return names, table


def identify_language(documents: DataFrame, names: list[str], table: np.ndarray, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, replacing columns of those names.

    ``score`` is the cosine with the chosen prototype, cut to 0..1. A text that
    is null or has no letter gets ``und`` and 0, as does every text when no
    language was learned. Ties go to the first language in alphabetical order.
    """
    shared = documents.sparkSession.sparkContext.broadcast((names, table))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, cosines = shared.value
        found = []
        for value in texts:
            runs, any_letter = letter_runs(value)
            if not any_letter or not known:
                found.append((UNDETERMINED, 0.0))
                continue
            counts = np.unique(runs, return_counts=True)[1].astype(np.float64)
            likeness = cosines[runs].sum(axis=0, dtype=np.float64) / np.sqrt((counts**2).sum())
            best = int(likeness.argmax())
            found.append((known[best], min(1.0, max(0.0, float(likeness[best])))))
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    kept = [c for c in documents.columns if c.lower() not in ("lang_pred", "score", "_language")]
    scored = documents.select(*[F.col(f"`{c}`") for c in kept], predict(F.col(text).cast("string")).alias("_language"))
    return scored.select(*[F.col(f"`{c}`") for c in kept], "_language.lang_pred", "_language.score")
