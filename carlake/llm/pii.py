"""Personal data in texts: rules, wider proposals, and a boosted classifier between them.

Four rules find e-mail addresses, IPv4 addresses, payment cards and
international phone numbers; what they find always counts. Wider patterns
propose more spans, overlapping ones included: addresses with spaces or words
around the sign, digit groups without a country code, and so on. A proposal
that a rule confirms counts even if the rule itself missed it, as with two
cards side by side, which it reads as one long number. Gradient boosted trees
judge what no rule can, by its format and by the characters around it.
They learn from the corpus itself: what a rule confirmed is rewritten in the
notations that no rule reads (no country code, dots, "at" in words) as examples
of its kind. What a rule rejected (a card number with a wrong check digit, an
address part above 255) is rewritten alike as counter-examples, beside dates,
amounts and sentences that look similar. A threshold is set per kind so that,
with as many counter-examples as examples, nine in ten or more of the proposals
above it are real.

All of it is Spark's own expressions and Spark ML. Positions are found from the
lengths of the matches and of what lies between them. The trees are written out
as conditions, so spans are judged within their row and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlake.llm.native import let, running

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers and look-behinds find the same matches as the plain patterns, in linear time on any text.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSALS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{1,63}+)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:(?:\.|\x20?(?:\[\.\]|\(dot\)|\[dot\])\x20?)[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20./_-]{1,3}[0-9]{4}){3}(?![0-9]|[\x20-][0-9]{1,3}(?![0-9]))|(?<![0-9])[0-9]{3,6}+(?:[\x20-][0-9]{3,6}+){2,4}(?![0-9])|(?<![0-9])[0-9]{12,19}+(?![0-9])",
    "phone": r"(?<![0-9+])(?:00|\+|\()?[0-9]{1,4}+(?:[\x20().-]{1,2}+[0-9]{2,5}+){2,5}(?![0-9])",
}
FEATURES = ("length", "digits", "groups", "letters", "leading_sign", "spaces", "dots", "dashes", "line_start", "word_before", "word_after",
            "valid", "year", "thousands", "sentence_end", "kind")
SAMPLE_ROWS = 20_000
CONTEXT = 12


BLOCK = 4096


def matches(text: Column, pattern: str) -> Column:
    """(start, end, value, before, after) of every match, from left to right; positions count code points from 0.

    ``before`` and ``after`` are up to CONTEXT characters around it, and reach no further than the neighbouring matches.
    """

    def place(values: Column, gaps: Column) -> Column:
        lengths = F.transform(values, lambda v, i: F.char_length(F.get(gaps, i)) + F.char_length(v))
        ends = running(lengths, lambda n, more: n + F.coalesce(more, F.lit(0)))
        return let(ends, lambda end: F.transform(values, lambda v, i: F.struct(
            (F.get(end, i) - F.char_length(v)).alias("start"), F.get(end, i).alias("end"), v.alias("value"),
            F.right(F.concat(F.coalesce(F.get(values, i - 1), F.lit("")), F.get(gaps, i)), F.lit(CONTEXT)).alias("before"),
            F.left(F.concat(F.get(gaps, i + 1), F.coalesce(F.get(values, i + 1), F.lit(""))), F.lit(CONTEXT)).alias("after"))))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda values: F.when(F.size(values) > 0, let(F.split(text, pattern, -1), lambda gaps: place(values, gaps))).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_rule(kind: str, value: Column) -> Column:
    """Whether a match of the kind's rule is valid: address parts, check digit, number of digits."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    count = F.char_length(digits_of(value))
    return count.between(9, 15) if kind == "phone" else F.when(count.between(12, 19), F.call_function("luhn_check", digits_of(value))).otherwise(False)


def rule_spans(text: Column) -> Column:
    """All valid matches of the rules as (start, kind, end, value), by start and then by kind as in KINDS."""

    def of_kind(order: int, kind: str) -> Column:
        valid = F.filter(matches(text, RULES[kind]), lambda m: passes_rule(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))

    return F.array_sort(F.concat(*[of_kind(order, kind) for order, kind in enumerate(KINDS)]))


def proposals(text: Column) -> Column:
    """Spans that the wider patterns propose, with the characters around them."""

    def of_kind(order: int, kind: str) -> Column:
        return F.transform(matches(text, PROPOSALS[kind]), lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("kind"), m["end"].alias("end"), m["value"].alias("value"), m["before"], m["after"]))

    return F.concat(*[of_kind(order, kind) for order, kind in enumerate(KINDS)])


def may_be_real(kind: Column, value: Column) -> Column:
    """Whether a card's check digit or an address' parts are valid, however they are written; true for other kinds."""
    return F.when(kind == KINDS.index("card"), passes_rule("card", value)).when(
        kind == KINDS.index("ip"), passes_rule("ip", F.regexp_replace(value, "[^0-9]+", "."))).otherwise(True)


def judged_by_rule(kind: Column, value: Column) -> Column:
    """Whether the kind's rule confirms a value; null if the value is written in a way that the rule does not read."""
    own = F.lit(None).cast("boolean")
    for order, name in enumerate(KINDS):
        own = F.when((kind == order) & value.rlike("^(?:" + RULES[name] + ")$"), passes_rule(name, value)).otherwise(own)
    return own


def features_of(span: Column) -> dict[str, Column]:
    """The values of FEATURES for a span with its kind, value, before and after."""
    value, kind = span["value"], span["kind"]

    def count(pattern: str) -> Column:
        return F.size(F.split(value, pattern, -1)) - 1

    features = {
        "length": F.char_length(value), "digits": count("[0-9]"), "groups": count("[0-9]+"), "letters": count("[A-Za-z]"),
        "leading_sign": value.rlike(r"^[+(]"), "spaces": count(r"\x20"), "dots": count(r"\."), "dashes": count("-"),
        "line_start": span["before"].rlike(r"(^|\n)$"), "word_before": span["before"].rlike(r"\p{L}\W*$"),
        "word_after": span["after"].rlike(r"^\W*\p{L}"), "valid": may_be_real(kind, value),
        "year": value.rlike("(?<![0-9])(19|20)[0-9]{2}(?![0-9])"), "thousands": value.rlike("^[0-9]{1,3}([^0-9][0-9]{3})+$"),
        "sentence_end": value.rlike(r"[^\x20]\.\x20"), "kind": kind,
    }
    return {name: column.cast("double") for name, column in features.items()}


def examples_from(span: Column) -> Column:
    """(kind, value, label) in notations that no rule reads, made from a span that a rule judged."""
    value, digits = span["value"], digits_of(span["value"])
    real = judged_by_rule(span["kind"], value).cast("double")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.pmod(F.hash(value), F.lit(30_000)))
    hour = F.lpad(F.pmod(F.hash(value), F.lit(24)).cast("string"), 2, "0")
    amount = F.format_number(F.pmod(F.xxhash64(value), F.lit(10**11)), 0)

    def rewritten(*steps: tuple[str, str]) -> Column:
        return reduce(lambda text, step: F.regexp_replace(text, *step), steps, value)

    alike = {
        "email": [rewritten(("@", " (at) "), (r"\.", " (dot) ")), rewritten(("@", "[at]")), rewritten(("@", " @ "))],
        "ip": [rewritten((r"\.", "[.]")), rewritten((r"\.", " (dot) "))],
        "card": [F.regexp_replace(digits, "([0-9]{4})(?=[0-9])", f"$1{sign}") for sign in "./"],
        "phone": [rewritten((r"^\+", start), ("[^0-9]+", sign)) for start in ("", "00") for sign in " .-"]
        + [rewritten((r"^\+[0-9]+[^0-9]+", ""), ("[^0-9]+", sign)) for sign in " .-"],
    }
    other = {
        "email": [rewritten(("@", " @ "), (r"\.", ". "))],
        "phone": [F.concat_ws(" ", F.date_format(day, form), hour) for form in ("yyyy-MM-dd", "dd.MM.yyyy", "dd-MM-yyyy")]
        + [F.translate(amount, ",", sign) for sign in " ."],
    }
    made = F.array().cast("array<struct<kind:int,value:string,label:double>>")
    for order, kind in enumerate(KINDS):
        labelled = [(order, v, real) for v in (value, *alike[kind])] + [(order, v, F.lit(0.0)) for v in other.get(kind, [])]
        if kind in ("ip", "card"):  # cards and addresses are no phone numbers, right or wrong
            labelled += [(KINDS.index("phone"), v, F.lit(0.0)) for v in (value, *alike[kind])]
        made = F.when(span["kind"] == order, F.array(*[
            F.struct(F.lit(k).alias("kind"), v.alias("value"), label.alias("label")) for k, v, label in labelled])).otherwise(made)
    return F.filter(made, lambda example: reduce(lambda found, kind: found | (
        (example["kind"] == KINDS.index(kind)) & example["value"].rlike("^(?:" + PROPOSALS[kind] + ")$")), KINDS, F.lit(False)))


@dataclass(frozen=True)
class SpanModel:
    trees: GBTClassificationModel | None
    thresholds: dict[int, float]


def fit_span_model(documents: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS, precision: float = 0.9) -> SpanModel:
    """Trees learned from about ``sample_rows`` documents, picked by a hash of their text, and thresholds from all.

    A kind whose examples never reach the wanted precision adds no spans, nor
    does any kind if the examples are all real or all wrong.
    """
    share = min(1.0, sample_rows / max(1, documents.count()))
    sample = documents.where(F.pmod(F.xxhash64(text), F.lit(1 << 31)) < F.lit(int(share * (1 << 31))))

    def examples_of(rows: DataFrame) -> DataFrame:
        spans = rows.select(F.explode(proposals(F.col(text))).alias("span")).where(judged_by_rule(F.col("span.kind"), F.col("span.value")).isNotNull())
        made = spans.select("span", F.explode(examples_from(F.col("span"))).alias("made")).select(
            F.struct("made.kind", "made.value", "span.before", "span.after").alias("span"), "made.label")
        return made.select("label", *[column.alias(name) for name, column in features_of(F.col("span")).items()])

    examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples_of(sample)).select(*FEATURES, "features", "label").checkpoint()
    if examples.select("label").distinct().count() < 2:
        return SpanModel(None, {})
    trees = GBTClassifier(maxIter=10, maxDepth=4, maxBins=32, stepSize=0.3, seed=3).fit(examples)
    bins = (examples if share == 1 else examples_of(documents)).select(
        "kind", "label", F.floor(probability(trees, {name: F.col(name) for name in FEATURES}) * 100).alias("bin")) \
        .groupBy("kind", "bin").agg(F.count("*").alias("n"), F.sum("label").alias("real")).collect()  # at most 101 rows per kind
    thresholds = {}
    for kind in range(len(KINDS)):
        rows = sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["bin"])
        all_real = max(1.0, sum(r["real"] for r in rows))
        all_wrong = max(1.0, sum(r["n"] - r["real"] for r in rows))
        real = wrong = 0.0
        for row in rows:
            real, wrong = real + row["real"] / all_real, wrong + (row["n"] - row["real"]) / all_wrong
            if real >= precision * (real + wrong):
                thresholds[kind] = row["bin"] / 100
    return SpanModel(trees, thresholds)


def probability(trees: GBTClassificationModel, features: dict[str, Column]) -> Column:
    """The trees' probability as one expression, for use where there is no row per span."""

    def below(node) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(node.prediction())
        split = node.split()
        return F.when(features[FEATURES[split.featureIndex()]] <= split.threshold(), below(node.leftChild())).otherwise(below(node.rightChild()))

    margin = reduce(add, [below(tree._call_java("rootNode")) * weight for tree, weight in zip(trees.trees, trees.treeWeights)])
    return 1 / (1 + F.exp(-2 * margin))


def with_free(spans: Column, more: Column) -> Column:
    """The spans and those of ``more`` that overlap none of them, by start."""

    def marked(values: Column, new: bool) -> Column:
        return F.transform(values, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["value"].alias("value"), F.lit(new).alias("new")))

    def free(both: Column) -> Column:
        reached = running(F.transform(both, lambda s: F.when(~s["new"], s["end"])), F.greatest)
        coming = running(F.transform(both, lambda s: F.when(~s["new"], s["start"])), F.least, backwards=True)
        return let(F.struct(reached.alias("reached"), coming.alias("coming")), lambda near: F.filter(both, lambda s, i: ~s["new"] | (
            (F.coalesce(F.get(near["reached"], i), F.lit(0)) <= s["start"]) & (F.coalesce(F.get(near["coming"], i), s["end"]) >= s["end"]))))

    merged = let(F.array_sort(F.concat(marked(spans, False), marked(more, True))), free)
    return F.when(F.size(more) == 0, spans).otherwise(F.transform(merged, lambda s: s.dropFields("new")))


def find_personal_data(documents: DataFrame, model: SpanModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with ``rule_spans`` and ``spans``, both arrays of (start, kind, end, value).

    ``spans`` has the rules' spans and, beside them, the proposals that a rule
    confirms and those that no rule can judge and the trees accept. Null and
    empty texts have none. Columns of these two names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def accepted(span: Column) -> Column:
        chosen = F.lit(False)
        for kind, threshold in model.thresholds.items():
            chosen = chosen | ((span["kind"] == kind) & (F.lit(threshold) <= span["probability"]))
        return chosen & may_be_real(span["kind"], span["value"])

    def judged(span: Column) -> Column:
        by_rule = judged_by_rule(span["kind"], span["value"])
        score = let(F.struct(*[c.alias(name) for name, c in features_of(span).items()]), lambda f: probability(
            model.trees, {name: f[name] for name in FEATURES})) if model.thresholds else F.lit(0.0)
        return let(by_rule, lambda rule: F.struct(*[span[name].alias(name) for name in ("start", "kind", "end", "value")], rule.alias("rule"), F.when(
            rule.isNull(), score).alias("probability")))

    def all_spans(proposed: Column) -> Column:
        sure = with_free(F.col("rule_spans"), F.filter(proposed, lambda s: F.coalesce(s["rule"], F.lit(False))))
        return let(sure, lambda spans: with_free(spans, F.filter(proposed, lambda s: s["rule"].isNull() & accepted(s))))

    return documents.withColumn("rule_spans", rule_spans(whole)).withColumn("spans", let(F.transform(proposals(whole), judged), all_spans))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one, named by the first.

    The text is cut into blocks first, so that reading a part does not start from the beginning each time.
    """
    kinds = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def read(blocks: Column, start: Column, stop: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        near = F.slice(blocks, first + 1, F.floor(stop / BLOCK).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start % BLOCK + 1, stop - start)

    def cleaned(blocks: Column, reached: Column) -> Column:
        def part(span: Column, i: Column) -> Column:
            done = F.coalesce(F.get(reached, i - 1), F.lit(0))
            return F.when(span["start"] < done, "").otherwise(F.concat(read(blocks, done, span["start"]), F.get(kinds, span["kind"])))

        return F.concat(F.array_join(F.transform(spans, part), ""), read(blocks, F.get(reached, F.size(reached) - 1), F.char_length(text)))

    reached = running(F.transform(spans, lambda s: s["end"]), F.greatest)
    blocks = F.regexp_extract_all(text, F.lit("(?s).{1,%d}" % BLOCK), F.lit(0))
    return F.when(F.size(spans) == 0, text).otherwise(let(blocks, lambda b: let(reached, lambda r: cleaned(b, r))))
