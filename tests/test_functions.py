import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carlake.functions import TITLE_CASE_DELIMITERS, normalize_spaces, title_case
from carlake.operators.ordered import running_total

WHITE = " \t\n\r\f\x0b"


def python_title_case(text):
    """Plain-Python statement of the rule: each run of non-delimiter characters gets
    its first character upper-cased and the rest lower-cased."""
    if text is None:
        return None
    out, start = [], True
    for ch in text:
        if ch in WHITE or ch in TITLE_CASE_DELIMITERS:
            out.append(ch)
            start = True
        elif start:
            out.append(ch.upper())
            start = False
        else:
            out.append(ch.lower())
    return "".join(out)


ALPHABET = "abcXYZçãéíôÇÃÉ'" + WHITE + TITLE_CASE_DELIMITERS


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=50, max_size=200))
def test_title_case_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["t"] for r in df.select("i", title_case("s").alias("t")).collect()}
    assert got == {i: python_title_case(t) for i, t in enumerate(texts)}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="aBc ÉÇ\t\n ", max_size=20), min_size=20, max_size=80))
def test_normalized_text_ignores_case_and_spacing(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: r["n"] for r in df.select("i", normalize_spaces("s").alias("n")).collect()}
    assert got == {i: " ".join(t.lower().split()) for i, t in enumerate(texts)}


def test_running_total_matches_a_sequential_scan(spark):
    rng = random.Random(5)
    # Made-up amounts with ties and NULLs, spread over many ranges.
    rows = [(i, None if rng.random() < 0.1 else rng.randint(-5, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v int")
    out = running_total(df, [F.col("v").desc_nulls_last(), F.col("id")], "v", "acc", "pos", partitions=7).collect()
    ordered = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    expected, acc = {}, 0
    for pos, (i, v) in enumerate(ordered, start=1):
        acc += v or 0
        expected[i] = (acc, pos)
    assert {r["id"]: (r["acc"], r["pos"]) for r in out} == expected
