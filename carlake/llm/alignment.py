"""Alignment of two tokenizers' tokens over the same texts, and how often their tokens stand for each other.

Both tokenizers cut a text into tokens without gaps. Looking up where each
token starts among the other side's tokens (an as-of join, both ways) finds
every two tokens that overlap. Where two overlapping tokens end at the same
byte, a group ends: a group holds the tokens of both sides that cover the same
bytes and that no earlier common border divides.

Two tokens of one group are linked. How many documents link a left token to a
right token is counted over the whole corpus, which gives a dictionary from one
vocabulary to the other.

Tasks align a few million characters at a time, and encode a word once as long
as they remember it. A text whose tokens do not spell it, because a tokenizer
rewrites some character, has no alignment.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carlake.llm.bpe import PIECES, printable_bytes
from carlake.operators.joins import join_on_counted_side

SLICE = 1_000_000  # characters aligned at once
KNOWN_WORDS = 300_000
LARGE_GROUP = 256  # linked token pairs from which equal ones are counted before they are written out
# Counted pairs that may be shipped to every executor: about 60 bytes each.
BROADCAST_PAIRS = 2_000_000
ALIGNMENT = ("left_tokens long, right_tokens long, groups long, alignment string, "
             "links array<struct<left_id: int, right_id: int, times: long>>")
# A space that more white space follows, or at either end: tokens may then reach over it.
_WIDE_SPACE = re.compile(r"\A | \s| \Z")


class Runs:
    """Lists of numbers of different lengths, end to end."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values, self.sizes = values, sizes
        self.starts = np.cumsum(sizes) - sizes

    @classmethod
    def of(cls, lists: list[list[int]] | list[bytes]) -> Runs:
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls(np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum())), sizes)

    def then(self, other: Runs) -> Runs:
        return Runs(np.concatenate([self.values, other.values]), np.concatenate([self.sizes, other.sizes]))

    def take(self, which: np.ndarray) -> Runs:
        sizes = self.sizes[which]
        ends = np.cumsum(sizes)
        return Runs(self.values[np.repeat(self.starts[which] - ends + sizes, sizes) + np.arange(sizes.sum())], sizes)


class ByteTokenizer:
    """Byte-level BPE from the content of a ``tokenizers`` file; strings of special tokens are ordinary text."""

    def __init__(self, content: str):
        parsed, to_byte = json.loads(content), printable_bytes()
        special = {token["content"] for token in parsed.get("added_tokens", [])}
        ranks = {bytes(to_byte[c] for c in token): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_of[i] = token

    def encode(self, words: list[str]) -> Runs:
        """The tokens of each word with a space before it."""
        return Runs.of([self.encoding.encode_ordinary(" " + word) for word in words])


class PieceTokenizer:
    """SentencePiece BPE from the bytes of a model file, base64-encoded; it puts the space before a text by itself."""

    def __init__(self, content: str):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=base64.b64decode(content))
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes_of = [bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(pieces)]

    def encode(self, words: list[str]) -> Runs:
        """The tokens of each word with a space before it."""
        return Runs.of(self.model.encode(words, num_threads=1))


def groups_of(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The group of every left and of every right token.

    Each side has ``document``, ``start`` and ``end`` per token, in order, with
    places that rise from document to document.
    """
    sides = (left, right)
    ends = [side["end"].to_numpy() for side in sides]
    last = [np.zeros(len(side), np.int64) for side in sides]
    for own, other in ((0, 1), (1, 0)):
        tokens = sides[other][["document", "start"]].assign(covering=np.arange(len(sides[other])))
        covering = pd.merge_asof(sides[own][["document", "start"]], tokens, on="start", by="document")["covering"].to_numpy()
        ending = np.flatnonzero(ends[own] == ends[other][covering])
        last[own][ending] = 1
        last[other][covering[ending]] = 1
    return np.cumsum(last[0]) - last[0], np.cumsum(last[1]) - last[1]


def linked_pairs(left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """(group, left token, right token, times) for all pairs of each group; the sizes are tokens per group.

    In a large group equal tokens are counted first, so a long repetition stays small.
    """
    group = np.arange(len(left_sizes))
    left_start, right_start = np.cumsum(left_sizes) - left_sizes, np.cumsum(right_sizes) - right_sizes
    large = left_sizes * right_sizes >= LARGE_GROUP
    pairs = np.where(large, 0, left_sizes * right_sizes)
    owner = np.repeat(group, pairs)
    place = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    parts = [(owner, left[left_start[owner] + place // right_sizes[owner]], right[right_start[owner] + place % right_sizes[owner]],
              np.ones(len(owner), np.int64))]
    for g in group[large]:
        a, a_times = np.unique(left[left_start[g] : left_start[g] + left_sizes[g]], return_counts=True)
        b, b_times = np.unique(right[right_start[g] : right_start[g] + right_sizes[g]], return_counts=True)
        parts.append((np.full(len(a) * len(b), g), np.repeat(a, len(b)), np.tile(b, len(a)), np.outer(a_times, b_times).ravel()))
    return tuple(np.concatenate(columns) for columns in zip(*parts, strict=True))


class TokenAligner:
    """Aligns batches of texts; remembers the tokens of a bounded number of words."""

    def __init__(self, left: ByteTokenizer | PieceTokenizer, right: ByteTokenizer | PieceTokenizer):
        self.sides = (left, right)
        self.content = [Runs.of(side.bytes_of) for side in self.sides]
        self.sizes = [content.sizes for content in self.content]
        self.names = [pa.array([f"{i}{mark}" for mark in (",", end) for i in range(len(side.bytes_of))])
                      for side, end in zip(self.sides, "|;", strict=True)]
        self.known: dict[str, int] = {}

    def _learn(self, words: list[str]) -> np.ndarray:
        """The number of each word; its tokens are then in ``tokens``, if both sides' spell it, as ``spelt`` says."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        data = [(" " + word).encode("utf-8", "replace") for word in new]
        tokens = [side.encode(new) for side in self.sides]
        spelt = self._spell_alike(0, tokens[0], data) & self._spell_alike(1, tokens[1], data)
        if self.known:
            tokens = [old.then(more) for old, more in zip(self.tokens, tokens, strict=True)]
            spelt = np.concatenate([self.spelt, spelt])
        self.tokens, self.spelt = tokens, spelt
        self.known.update(zip(new, range(len(self.known), len(spelt)), strict=True))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def _spell_alike(self, side: int, tokens: Runs, data: list[bytes]) -> np.ndarray:
        """Whether the bytes of each list of tokens are the given ones."""
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        sums = np.concatenate([[0], np.cumsum(self.sizes[side][tokens.values])])
        same = sums[tokens.starts + tokens.sizes] - sums[tokens.starts] == sizes
        found = self.content[side].take((tokens if same.all() else tokens.take(np.flatnonzero(same))).values).values
        given = np.frombuffer(b"".join(data if same.all() else [d for d, alike in zip(data, same, strict=True) if alike]), np.uint8)
        wrong = np.flatnonzero(found != given)
        if len(wrong):
            chosen = np.flatnonzero(same)
            same[chosen[np.searchsorted(np.cumsum(sizes[chosen]), wrong, "right")]] = False
        return same

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """The alignment of every text, as ``ALIGNMENT`` lists it."""
        words = [[] if not text else [text] if _WIDE_SPACE.search(text) else text.split(" ") for text in texts]
        document = np.repeat(np.arange(len(texts)), np.fromiter(map(len, words), np.int64, len(words)))
        codes, different = pd.factorize(np.fromiter(chain.from_iterable(words), object, len(document)))
        numbers = self._learn(list(different))[codes]
        if not self.spelt[numbers].all():
            kept = ~np.isin(document, document[~self.spelt[numbers]])
            document, numbers = document[kept], numbers[kept]

        ids, tables, counts = [], [], []
        for known, size in zip(self.tokens, self.sizes, strict=True):
            tokens = known.take(numbers)
            widths = size[tokens.values]
            ends, owner = np.cumsum(widths), np.repeat(document, tokens.sizes)
            ids.append(tokens.values)
            tables.append(pd.DataFrame({"document": owner, "start": ends - widths, "end": ends}, copy=False))
            counts.append(np.bincount(owner, minlength=len(texts)))
        groups = groups_of(*tables)
        sizes = [np.bincount(group) for group in groups]
        owner = tables[0]["document"].to_numpy()[np.cumsum(sizes[0]) - 1]
        return pa.StructArray.from_arrays(
            [pa.array(counts[0]), pa.array(counts[1]), pa.array(np.bincount(owner, minlength=len(texts))),
             self._spell(ids, groups, sizes, counts), self._links(linked_pairs(*ids, *sizes), owner, len(texts))],
            fields=list(LINKED_TYPE))

    def _spell(self, ids, groups, sizes, counts) -> pa.Array:
        """``a1,a2|b1;a3|b2`` per text: the groups in order, each with its left and right tokens."""
        parts, order = [], []
        before = [np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])]
        for side in (0, 1):
            last = np.diff(groups[side], append=-1) != 0
            parts.append(self.names[side].take(pa.array(ids[side] + last * len(self.sizes[side]))))
            order.append(np.arange(len(ids[side])) + before[side][groups[side]])
        places = np.empty(len(order[0]) + len(order[1]), np.int64)
        places[np.concatenate(order)] = np.arange(len(places))
        listed = pa.ListArray.from_arrays(_offsets(counts[0] + counts[1]), pa.concat_arrays(parts).take(pa.array(places)))
        return pc.utf8_rtrim(pc.binary_join(listed, ""), ";")

    def _links(self, pairs: tuple[np.ndarray, ...], owner: np.ndarray, texts: int) -> pa.Array:
        """The different linked pairs of each text and how often each occurs."""
        group, left, right, times = pairs
        width = len(self.sizes[1])
        span = len(self.sizes[0]) * width
        keys = owner[group] * span + left.astype(np.int64) * width + right if len(group) else np.zeros(0, np.int64)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        totals = np.add.reduceat(times[order], first) if len(first) else np.zeros(0, np.int64)
        keys = keys[first]
        pair = keys % span
        values = pa.StructArray.from_arrays([pa.array((pair // width).astype(np.int32)), pa.array((pair % width).astype(np.int32)), pa.array(totals)],
                                            fields=list(LINKED_TYPE.field("links").type.value_type))
        return pa.ListArray.from_arrays(_offsets(np.bincount(keys // span, minlength=texts)), values, type=LINKED_TYPE.field("links").type)


LINKED_TYPE = pa.struct([
    ("left_tokens", pa.int64()), ("right_tokens", pa.int64()), ("groups", pa.int64()), ("alignment", pa.string()),
    ("links", pa.list_(pa.field("element", pa.struct([("left_id", pa.int32()), ("right_id", pa.int32()), ("times", pa.int64())]))))])


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))


def _slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about ``SLICE`` characters; a longer text stands alone."""
    ends = np.cumsum([len(text or "") + 1 for text in texts]) // SLICE
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
        yield texts[part[0] : part[-1] + 1]


def read_byte_tokenizer(path: str) -> tuple[type, str]:
    """A ``tokenizers`` file that the driver can read; the executors get its content from the driver."""
    with open(path, encoding="utf-8") as file:
        return ByteTokenizer, file.read()


def read_piece_tokenizer(path: str) -> tuple[type, str]:
    """A SentencePiece model that the driver can read; the executors get its content from the driver."""
    with open(path, "rb") as file:
        return PieceTokenizer, base64.b64encode(file.read()).decode()


def align_tokens(documents: DataFrame, left: tuple[type, str], right: tuple[type, str], text: str = "text") -> DataFrame:
    """The documents with ``aligned``, a struct of ``ALIGNMENT``; replaces a column of that name.

    A null or empty text, or one that either side's tokens do not spell, has no
    tokens, an empty alignment and no links.
    """
    shared = documents.sparkSession.sparkContext.broadcast((left, right))

    @F.arrow_udf(ALIGNMENT)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = TokenAligner(*(kind(content) for kind, content in shared.value))
        for batch in batches:
            if len(batch):
                yield from map(aligner.align, _slices(batch.to_pylist()))

    return documents.withColumn("aligned", align(F.col(text).cast("string")))


def count_links(aligned: DataFrame) -> DataFrame:
    """(left_id, right_id, documents, best): in how many documents two tokens are linked.

    ``best`` marks the right tokens that most documents link to a left token, ties included.
    """
    counts = aligned.select(F.explode("aligned.links").alias("link")).groupBy("link.left_id", "link.right_id") \
        .agg(F.count(F.lit(1)).alias("documents"))
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("left_id")))


def link_support(aligned: DataFrame, counts: DataFrame, row: str, pairs: int, limit: int = BROADCAST_PAIRS) -> DataFrame:
    """(row, links, best_links, support) for every row with links, told apart by the column ``row``.

    ``support`` sums the documents behind each link. ``pairs`` is the number of
    counted pairs: up to ``limit`` they go to every executor, beyond it the
    links are shuffled to them.
    """
    links = aligned.select(row, F.explode("aligned.links").alias("link")).select(row, "link.*")
    found = join_on_counted_side(links, counts, ["left_id", "right_id"], "inner", pairs, limit)
    return found.groupBy(row).agg(F.sum("times").alias("links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best_links"),
                                  F.sum(F.col("times") * F.col("documents")).alias("support"))
