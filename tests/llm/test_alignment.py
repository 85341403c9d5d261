"""Token alignment against a version that walks through both token lists, on rows made up for the tests."""

import collections
import hashlib
import os

import pytest
import sentencepiece
import tokenizers

from carlake.llm import alignment, jobs
from carlake.llm.bpe import printable_bytes

TEXTS = ["the quick brown fox", "the quick  brown\tfox \n jumps", " leading and trailing ", "ünïcödé 漢字かな 🙂 naïve", "", None, " ", "\n",
         "a▁b is rewritten", "<s> and <|endoftext|> are plain text <0x0A>", "x" * 3000, "ab " * 2000, "0123456789" * 50, "the quick brown fox",
         "é combining", "tabs\t\tand\n\nlines\r\n", "漢字" * 400, "=-" * 700]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    left = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    return left, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def walked_groups(text, left, right):
    """Groups of (left ids, right ids), found by going through both lists side by side."""
    to_byte = printable_bytes()
    a = [(i, bytes(to_byte[c] for c in left.id_to_token(i))) for i in left.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode())
         for i in right.encode(text)]
    if {b"".join(t for _, t in side) for side in (a, b)} != {(" " + text).encode()}:
        return []
    ends = []
    for side in (a, b):
        ends.append([])
        for _, token in side:
            ends[-1].append((ends[-1] or [0])[-1] + len(token))
    groups, start = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for (i, _), end in zip(side, places, strict=True) if start < end <= cut] for side, places in zip((a, b), ends, strict=True)))
        start = cut
    return groups


def test_alignments_and_counts_equal_the_walked_ones(spark, tmp_path, vocabularies):
    rows = list(enumerate(TEXTS)) + [(0, TEXTS[0]), (None, "without an id")]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    groups = [walked_groups(text, *vocabularies) if text else [] for _, text in rows]
    links = [collections.Counter((a, b) for left, right in found for a in left for b in right) for found in groups]
    documents = collections.Counter(pair for found in links for pair in found)
    most = collections.Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    expected = []
    for (key, _), found, pairs in zip(rows, groups, links, strict=True):
        spelt = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in found)
        expected.append((str(key), sum(len(left) for left, _ in found), sum(len(right) for _, right in found), len(found), sum(pairs.values()),
                         sum(n for pair, n in pairs.items() if documents[pair] == most[pair[0]]), sum(n * documents[pair] for pair, n in pairs.items()),
                         hashlib.sha256(spelt.encode()).hexdigest() if found else ""))
    got = jobs.token_alignments(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == sorted(expected)
    assert sum(not found for found in groups) == 3 and max(map(len, groups)) > 1000


def test_counted_pairs_may_be_shuffled_instead_of_sent_everywhere(spark, vocabularies):
    folder = os.environ["TOKENIZER_DIR"]
    documents = spark.createDataFrame([(1, "one two", "mine"), (2, "one", "mine")], "row long, text string, aligned string")
    aligned = alignment.align_tokens(documents, alignment.read_byte_tokenizer(f"{folder}/byte_bpe_50k.json"),
                                     alignment.read_piece_tokenizer(f"{folder}/piece_bpe_32k.model"))
    counts = alignment.count_links(aligned)
    both = [sorted(map(tuple, alignment.link_support(aligned, counts, "row", counts.count(), limit).collect())) for limit in (0, 100)]
    assert both[0] == both[1] and len(both[0]) == 2
    assert alignment.align_tokens(documents.limit(0), (alignment.ByteTokenizer, "{}"), (alignment.PieceTokenizer, "")).count() == 0
