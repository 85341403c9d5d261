"""Byte-level BPE as a streaming transducer, and its inverse.

Merging the pairs of a text by rank looks like a global process, but a merge
can only be disturbed from the right by merges of lower rank that take a token
away from it. Following those chains through the merge list gives the farthest
byte that can still change where a token ends: the *lookahead*. The encoder
therefore reads a long piece in windows, emits the tokens that end more than
the lookahead before the window's end, and goes on from there. It holds one
window, however long the piece is, and its output equals merging the whole.

Decoding keeps the last, unfinished UTF-8 character between tokens.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's training split texts: contractions, words, numbers, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BEFORE_WORD = regex.compile(r" (?=\S)")
KNOWN_WORDS = 400_000
KNOWN_PAIRS = 200_000
KNOWN_LENGTH = 64
HANDED_ON = 500  # texts whose tokens a task holds before it hands them on


def printable_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, to the byte."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairVocabulary:
    """Merges by rank, the bytes of every token, and the special tokens of a tokenizer file's content."""

    def __init__(self, content: str):
        parsed = json.loads(content)
        to_byte = printable_bytes()
        ids = parsed["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        self.bytes_of = {i: bytes(to_byte[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.single = [0] * 256
        for i, token in self.bytes_of.items():
            if len(token) == 1:
                self.single[token[0]] = i
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(parsed["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.parts = {merged: (rank, a, b) for (a, b), (rank, merged) in self.merges.items()}
        self.lookahead = self._sufficient_lookahead()
        # A few tokens are never the result of merging their own bytes, and so never come out.
        self.ids_of = {token: i for i, token in self.bytes_of.items() if i not in self.special.values() and self.merge(token) == [i]}
        self.longest = max(map(len, self.ids_of))

    def merge(self, data: bytes) -> list[int]:
        """The tokens that merging yields, pair by pair: lowest rank first, leftmost first among equals."""
        never = (len(self.merges), -1)
        tokens = [self.single[b] for b in data]
        while len(tokens) > 1:
            found = [self.merges.get(pair, never) for pair in zip(tokens, tokens[1:], strict=False)]
            lowest = min(found)
            if lowest is never:
                break
            i = found.index(lowest)
            tokens[i : i + 2] = [lowest[1]]
        return tokens

    def adjoin(self, left: int, right: int) -> bool:
        """Whether merging keeps the border between two tokens that stand side by side.

        Undoes the merges along the border, latest first. The border falls if
        at any time the two tokens then touching it had a merge due before
        either was merged into its own token.
        """
        never = len(self.merges)
        left_used = right_used = never
        while True:
            rank = self.merges.get((left, right), (never, -1))[0]
            if rank < left_used and (rank < right_used or rank == right_used < never):
                return False
            left_made, right_made = self.parts.get(left), self.parts.get(right)
            if left_made and (not right_made or left_made[0] > right_made[0]):
                left_used, _, left = left_made
            elif right_made:
                right_used, right, _ = right_made
            else:
                return True

    def _sufficient_lookahead(self) -> int:
        """Bytes from a token's start beyond which the text cannot change the token.

        ``reach`` of a merge (a, b) covers both tokens, whatever decides that
        they form, and the earlier merges that could take ``b`` or ``a`` away.
        Those all have lower ranks, so one pass over the list finds them all.
        """
        formed = {i: 1 for i in self.single}
        taken_right: dict[int, int] = {}
        taken_left: dict[int, int] = {}
        most = 1
        for (a, b), (_, merged) in sorted(self.merges.items(), key=lambda item: item[1][0]):
            left, right = len(self.bytes_of[a]), len(self.bytes_of[b])
            reach = max(left + right, formed.get(a, left), left + formed.get(b, right),
                        left + taken_right.get(b, 0), taken_left.get(a, 0))
            taken_right[a] = max(taken_right.get(a, 0), reach)
            taken_left[b] = max(taken_left.get(b, 0), reach - left)
            formed[merged] = max(formed.get(merged, 0), reach)
            most = max(most, reach)
        return most


class StreamingEncoder:
    """Encodes texts; remembers the tokens of a bounded number of short words, as the bytes of 32-bit numbers."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self.vocabulary = vocabulary
        self.window = 4 * vocabulary.lookahead
        marks = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.known = _Remembered(self._encode_part, KNOWN_WORDS)
        self.fits = _Remembered(lambda pair: vocabulary.adjoin(*pair), KNOWN_PAIRS)

    def segment(self, data: bytes) -> list[int]:
        """The tokens of bytes, from left to right.

        Tokens are what merging yields exactly if every two neighbours keep
        their border. So the longest token that fits its left neighbour is
        taken, and given up for a shorter one if nothing can follow it.
        """
        vocabulary, fits = self.vocabulary, self.fits
        tokens: list[int] = []
        start, size = 0, min(len(data), vocabulary.longest)
        while start < len(data):
            while size:
                token = vocabulary.ids_of.get(data[start : start + size])
                if token is not None and (not tokens or fits[tokens[-1], token]):
                    break
                size -= 1
            if size:
                tokens.append(token)
                start += size
                size = min(len(data) - start, vocabulary.longest)
            else:
                size = len(vocabulary.bytes_of[tokens.pop()])
                start -= size
                size -= 1
        return tokens

    def stream(self, data: bytes) -> Iterator[int]:
        """The tokens of a piece of any length, from one window at a time."""
        start = 0
        while start < len(data):
            end = start + self.window
            tokens = self.segment(data[start:end])
            if end >= len(data):
                yield from tokens
                return
            for token in tokens:
                size = len(self.vocabulary.bytes_of[token])
                if start + size + self.vocabulary.lookahead > end:
                    break
                yield token
                start += size

    def _encode_plain(self, text: str) -> bytes:
        """The tokens of a text that holds no special token."""
        return b"".join(map(self.known.__getitem__, PIECES.findall(text)))

    def _encode_part(self, part: str) -> bytes:
        """The tokens of a piece, or of a word with the signs around it, which is several pieces."""
        if PIECES.match(part).end() < len(part):
            return self._encode_plain(part)
        return array("i", self.stream(part.encode("utf-8", "replace"))).tobytes()

    def encode(self, text: str) -> list[int]:
        """The token numbers of a text; the strings of special tokens become those tokens."""
        return self.encode_array(text).tolist()

    def encode_array(self, text: str) -> np.ndarray:
        """What ``encode`` returns, as an array.

        A space followed by anything but white space always starts a piece, so
        a text is cut before each of those and the words are looked up.
        """
        found = []
        for k, part in enumerate(self.special.split(text) if self.special else [text]):
            if k % 2:
                found.append(array("i", [self.vocabulary.special[part]]).tobytes())
                continue
            first, *words = BEFORE_WORD.split(part)
            found.append(self._encode_plain(first))
            found += map(self.known.__getitem__, map(" ".__add__, words))
        return np.frombuffer(b"".join(found), np.int32)


class _Remembered(dict):
    """Results worked out when first asked for.

    Holds ``most`` of them and the ``most`` before those, from which whatever is
    asked for again is taken over; the others are forgotten.
    """

    def __init__(self, work_out: Callable, most: int):
        super().__init__()
        self.work_out, self.most, self.earlier = work_out, most, {}

    def __missing__(self, key):
        value = self.earlier.pop(key, None)
        if value is None:
            value = self.work_out(key)
        if len(key) <= KNOWN_LENGTH:
            if len(self) >= self.most:
                self.earlier = dict(self)
                self.clear()
            self[key] = value
        return value


class TokenDecoder:
    """Turns token numbers into text, a bounded number of tokens at a time."""

    def __init__(self, bytes_of: dict[int, bytes]):
        self.sizes = np.zeros(max(bytes_of) + 1, np.int64)
        for i, token in bytes_of.items():
            self.sizes[i] = len(token)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.content = np.frombuffer(b"".join(bytes_of.get(i, b"") for i in range(len(self.sizes))), np.uint8)

    def decode(self, ids: np.ndarray, step: int = 1 << 16) -> str:
        """The text; an unfinished character waits for the next tokens, bytes that form none become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        parts = []
        for k in range(0, len(ids), step):
            some = ids[k : k + step]
            sizes = self.sizes[some]
            ends = np.cumsum(sizes)
            places = np.repeat(self.starts[some] - ends + sizes, sizes) + np.arange(ends[-1])
            parts.append(decoder.decode(self.content[places].tobytes()))
        return "".join(parts) + decoder.decode(b"", final=True)


def read_vocabulary(path: str) -> BytePairVocabulary:
    """The vocabulary in a tokenizer file that the driver can read; the executors get it from the driver."""
    with open(path, encoding="utf-8") as file:
        return BytePairVocabulary(file.read())


def encode_documents(documents: DataFrame, vocabulary: BytePairVocabulary, text: str = "text") -> DataFrame:
    """The documents with ``token_ids``; a null or empty text has no tokens. Replaces a column of that name."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = StreamingEncoder(shared.value)
        for texts in batches:
            for k in range(0, len(texts), HANDED_ON):
                yield pd.Series([encoder.encode_array(value or "") for value in texts[k : k + HANDED_ON]])

    return documents.withColumn("token_ids", encode(F.col(text).cast("string")))


def decode_documents(documents: DataFrame, vocabulary: BytePairVocabulary, ids: str = "token_ids") -> DataFrame:
    """The documents with ``decoded``, the text of their tokens. Replaces a column of that name.

    Spark runs this function in one process with others of its kind that read the same tokens.
    """
    shared = documents.sparkSession.sparkContext.broadcast(TokenDecoder(vocabulary.bytes_of))

    @F.pandas_udf("string")
    def decoded(tokens: pd.Series) -> pd.Series:
        return pd.Series([shared.value.decode(np.asarray(value if value is not None else [], np.int64)) for value in tokens], dtype=object)

    return documents.withColumn("decoded", decoded(F.col(ids)))
