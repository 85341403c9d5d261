"""Personal data: rules against plain regular expressions, notations that no rule reads, and very long texts."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from carlake.llm import pii

# All names, addresses and numbers in this file are made up for the tests.


def luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_rule_spans(text):
    digits = lambda value: re.sub("[^0-9]", "", value)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m.group()))


def card(pick, valid=True):
    body = "4" + "".join(pick.choices("0123456789", k=14))
    right = next(d for d in "0123456789" if luhn(body + d))
    return body + (right if valid else str((int(right) + 3) % 10))


def phone(pick):
    return f"+{pick.randint(20, 99)} {pick.randint(200, 999)} {pick.randint(200, 999)} {pick.randint(1000, 9999)}"


def email(pick):
    return "".join(pick.choices("abcdefgh", k=6)) + "@" + "".join(pick.choices("klmnop", k=5)) + ".example.org"


def address(pick, highest=255):
    return ".".join(str(pick.randint(1, highest)) for _ in range(3)) + f".{pick.randint(highest - 200, highest)}"


def test_rules_equal_plain_expressions(spark):
    pick = random.Random(4)
    pieces = ["é", "😀", " ", "-", ".", "@", "+", "(", "1", "23", "255", "ann", "\n", "4111 1111 1111 1111", "a@b.c", "10.0.0.1", "+44 20 7946 0958"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 40))) for _ in range(600)]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string").select("k", pii.rule_spans(F.col("t")).alias("spans")).collect()
    assert [[(s.start, s.kind, s.end) for s in r.spans] for r in sorted(rows)] == [plain_rule_spans(text) for text in texts]


@pytest.fixture(scope="module")
def model(spark):
    """Learned from texts that hold only what the rules read, right and wrong."""
    pick = random.Random(1)
    texts = [f"write to {email(pick)} or call {phone(pick)} now" for _ in range(150)]
    texts += [f"paid with {card(pick, k % 2 == 0)} from {address(pick, 255 if k % 3 else 600)} today" for k in range(150)]
    return pii.fit_span_model(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))


def test_trees_find_other_notations_and_leave_numbers_alone(spark, model):
    pick = random.Random(2)
    real, clean = [], []
    for _ in range(60):
        real += [("email", email(pick).replace("@", " (at) ").replace(".", " (dot) ")), ("email", email(pick).replace("@", "[at]")),
                 ("ip", address(pick).replace(".", "[.]")), ("card", ".".join(re.findall("....", card(pick)))),
                 ("phone", phone(pick)[4:].replace(" ", "-")), ("phone", "00" + phone(pick)[1:])]
        clean += [f"{pick.randint(1990, 2030)}-{pick.randint(10, 12)}-{pick.randint(10, 28)} {pick.randint(10, 23)}", ".".join(re.findall("....", card(pick, False))),
                  f"{pick.randint(1, 99)} {pick.randint(100, 999)} {pick.randint(100, 999)} {pick.randint(100, 999)}", "meet @ noon. Then leave"]
    rows = [(k, f"she noted {value} for later") for k, value in enumerate([value for _, value in real] + clean)]
    found = {r.doc_id: [(pii.KINDS[s.kind], s.value) for s in r.spans]
             for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    hits = sum(real[k] in found[k] for k in range(len(real)))
    alarms = [found[k] for k in range(len(real), len(rows)) if found[k]]
    missed = sorted({kind for k, (kind, _) in enumerate(real) if real[k] not in found[k]})
    assert hits >= 0.9 * len(real), (hits, len(real), missed)
    assert hits >= 0.9 * (hits + len(alarms)), (hits, len(alarms), alarms[:4])


def test_a_text_with_a_hundred_thousand_addresses(spark, model):
    text = "".join(f"u{k}@h.example.org or\n" for k in range(100_000))
    rows = spark.createDataFrame([(1, text)], "doc_id int, text string")
    began = time.monotonic()
    found = pii.find_personal_data(rows, model).select(
        F.size("spans").alias("n"), F.element_at("spans", -1).alias("last"), pii.redact(F.col("text"), F.col("spans")).alias("clean")).first()
    assert found.n == 100_000 and text[found.last.start : found.last.end] == "u99999@h.example.org"
    assert found.clean == "[email] or\n" * 100_000
    assert time.monotonic() - began < 60


def test_columns_with_clashing_names(spark, model):
    rows = spark.createDataFrame([(1, "a@b.example", "x", 2.0, "y"), (2, None, None, None, None)], "doc_id int, text string, spans string, kind double, value string")
    found = {r.doc_id: r for r in pii.find_personal_data(rows, model).collect()}
    assert [s.value for s in found[1].spans] == ["a@b.example"] and (found[1].kind, found[1].value) == (2.0, "y") and found[2].spans == []
