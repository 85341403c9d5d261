"""Quality scores from document statistics.

A text is described by a few statistics that tell prose from debris: lengths,
shares of letters, capitals, digits and symbols, and how much words and lines
repeat. Random Fourier features turn them into a vector whose dot products
approximate a Gaussian kernel, so a ridge regression on it fits curved
boundaries. Each task sums the normal equations of its labelled rows; the sums
have a fixed size and are all that is gathered. Isotonic regression over a
fixed number of score bins then turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.llm.words import word_hashes
from carlake.session import shared_folder

FREQUENCIES = 192
BINS = 400
STATISTICS = ("log_words", "word_length", "letters", "capitals", "digits", "symbols", "marks", "non_ascii", "distinct_words",
              "repeated_neighbours", "top_word", "distinct_lines", "log_line_words", "bars")

_BYTES = np.arange(256)
_KIND = np.zeros((6, 256), np.float64)
_KIND[0, [*range(65, 91), *range(97, 123)]] = 1  # letters
_KIND[1, 65:91] = 1  # capitals
_KIND[2, 48:58] = 1  # digits
_KIND[3, [ord(c) for c in "#$%&*<>=@^_{}[]\\~/+"]] = 1  # symbols
_KIND[4, [ord(c) for c in "!?;:"]] = 1  # marks
_KIND[5, 192:] = 1  # first bytes of characters beyond ASCII


def text_statistics(text: str | None) -> list[float]:
    """The values of STATISTICS for one text; a null, empty or blank text gives zeros."""
    words = word_hashes(text)
    if not len(words):
        return [0.0] * len(STATISTICS)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    seen = np.bincount(data, minlength=256)
    letters, capitals, digits, symbols, marks, beyond = _KIND @ seen
    solid = max(1.0, float(seen.sum() - seen[[9, 10, 11, 12, 13, 32]].sum() - seen[128:192].sum()))
    counts = np.unique(words, return_counts=True)[1]
    lines = text.split("\n")
    n = len(words)
    return [float(x) for x in (
        np.log1p(n), min(40.0, solid / n), (letters + beyond) / solid, capitals / max(1.0, letters), digits / solid,
        symbols / solid, marks / solid, beyond / solid, len(counts) / n, (words[1:] == words[:-1]).sum() / n,
        counts.max() / n, len(set(lines)) / len(lines), np.log1p(n / len(lines)), seen[ord("|")] / solid)]


def with_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with ``statistics``, an array in the order of STATISTICS."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(value) for value in texts])

    return documents.withColumn("statistics", statistics(F.col(text).cast("string")))


@dataclass(frozen=True)
class QualityModel:
    """Scales of the statistics, frequencies and phases, ridge weights, and the calibration steps."""

    means: np.ndarray
    scales: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    at: np.ndarray
    probability: np.ndarray

    def expand(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.means) / self.scales, -6, 6)
        waves = np.cos(scaled @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, scaled / 10, np.ones((len(scaled), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.expand(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.at, self.probability), 0, 1)


def isotonic(totals: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The non-decreasing probabilities closest to the bins' shares of positives (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for total, positive in zip(totals, positives, strict=True):
        blocks.append([positive, total, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.concatenate([np.full(int(bins), positive / total) for positive, total, bins in blocks])


def fit_quality(described: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality", ridge: float = 0.1,
                width: float = 4.0) -> QualityModel:
    """A model learned from documents with ``statistics`` and their labels.

    Rows without a key or label are left out. Without any labelled rows every
    document scores 0.5.
    """
    size = len(STATISTICS)
    random = np.random.default_rng(11)
    frequencies, phases = random.normal(0, 1 / width, (size, FREQUENCIES)), random.uniform(0, 2 * np.pi, FREQUENCIES)
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label"))
    shared_folder(described.sparkSession)
    rows = described.select(F.col(key).alias("_key"), "statistics").join(known, "_key").select("statistics", "_label").checkpoint()
    moments = rows.agg(F.count("*"), *[f(F.col("statistics")[k]) for k in range(size) for f in (F.avg, F.stddev_pop)]).first()
    if not moments[0]:
        nothing = QualityModel(np.zeros(size), np.ones(size), frequencies, phases, np.zeros(FREQUENCIES + size + 1),
                               np.zeros(1), np.full(1, 0.5))
        return nothing
    means, scales = np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-3)
    blank = QualityModel(means, scales, frequencies, phases, np.zeros(0), np.zeros(0), np.zeros(0))

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            wide = blank.expand(np.vstack(batch["statistics"]))
            total = total + wide.T @ np.hstack([wide, batch[["_label"]].to_numpy()])
        if not np.isscalar(total):
            yield pd.DataFrame({"line": range(len(total)), "sums": list(total)})

    def add(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": [key[0]], "sums": [np.sum(np.vstack(parts["sums"]), axis=0)]})

    lines = rows.mapInPandas(equations, "line int, sums array<double>").groupBy("line") \
        .applyInPandas(add, "line int, sums array<double>").toPandas().sort_values("line")
    system = np.vstack(lines["sums"])
    weights = np.linalg.solve(system[:, :-1] + ridge * np.eye(len(system)), system[:, -1])
    fitted = QualityModel(means, scales, frequencies, phases, weights, np.zeros(0), np.zeros(0))

    @F.pandas_udf("int")
    def score_bin(statistics: pd.Series) -> pd.Series:
        return pd.Series(np.clip((fitted.raw(np.vstack(statistics)) + 0.5) / 2 * BINS, 0, BINS - 1).astype(int))

    bins = rows.groupBy(score_bin("statistics").alias("bin")).agg(F.count("*").alias("n"), F.sum("_label").alias("good")) \
        .toPandas().sort_values("bin")
    centres = (bins["bin"].to_numpy() + 0.5) * 2 / BINS - 0.5
    return QualityModel(means, scales, frequencies, phases, weights, centres, isotonic(bins["n"].to_numpy(), bins["good"].to_numpy()))


def score_quality(described: DataFrame, model: QualityModel) -> DataFrame:
    """The documents with ``score``, the probability of good quality; a column named ``score`` is replaced."""
    shared = described.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(statistics: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.vstack(statistics))) if len(statistics) else pd.Series([], dtype=float)

    return described.withColumn("score", probability("statistics"))
