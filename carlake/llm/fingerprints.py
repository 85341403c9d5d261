"""Document fingerprints by winnowing, in Spark's own expressions.

Every run of ``gram`` words is hashed, and of every ``window`` consecutive
hashes the smallest is kept, the rightmost one among equals. Whatever the rest
of two texts, a shared passage of ``gram + window - 1`` words or more leaves
the same hash in both fingerprints. Positions are kept, so a match can be
located.

A window's minimum is found by doubling: minima of two neighbours, then of two
of those, and so on, over numbers that hold the hash in the upper half and the
position, counted down, in the lower, so ties need no extra step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlake.llm.native import let

GRAM, DOUBLINGS = 5, 4
_LOW = (1 << 32) - 1


def winnow(text: Column, gram: int = GRAM, doublings: int = DOUBLINGS) -> Column:
    """The fingerprint of a text: structs of position (from 0, in words) and hash, by position.

    The window is 2 ** doublings hashes wide. Words are separated by white
    space and compared in lower case. A text with fewer words than a run has
    one hash, of all its words; an empty, blank or null text has none.
    """

    def of_words(words: Column) -> Column:
        runs = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - gram + 1))
        hashes = F.transform(runs, lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(gram)]))
        return F.when(F.size(words) > 0, let(hashes, of_hashes)).otherwise(F.array().cast("array<struct<position:int,hash:bigint>>"))

    def of_hashes(hashes: Column) -> Column:
        ordered = F.transform(hashes, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 33), 32) + (F.lit(_LOW) - i))
        windows = F.greatest(F.lit(1), F.size(hashes) - (1 << doublings) + 1)
        positions = F.transform(
            F.array_distinct(F.slice(_minima(ordered, 0, doublings), 1, windows)),
            lambda kept: (F.lit(_LOW) - kept.bitwiseAND(F.lit(_LOW))).cast("int"))
        return F.transform(positions, lambda p: F.struct(p.alias("position"), F.get(hashes, p).alias("hash")))

    return let(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != ""), of_words)


def _minima(values: Column, done: int, doublings: int) -> Column:
    if done == doublings:
        return values
    return let(values, lambda v: _minima(
        F.transform(v, lambda x, i: F.least(x, F.get(v, i + (1 << done)))), done + 1, doublings))


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes of two fingerprints over all their hashes, 0 to 1; two empty ones are alike."""
    a, b = F.array_distinct(one["hash"]), F.array_distinct(other["hash"])
    both = F.size(F.array_intersect(a, b))
    total = F.size(a) + F.size(b) - both
    return F.when(total == 0, 1.0).otherwise(both / total)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as position:hash pairs, the hash in hexadecimal, joined by commas."""
    return F.array_join(F.transform(fingerprint, lambda f: F.concat_ws(":", f["position"].cast("string"), F.lower(F.hex(f["hash"])))), ",")


def _range_of(place: Column, bounds: list[int]) -> Column:
    """How many of the bounds a place has reached."""
    return F.size(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b <= place))


def with_next(documents: DataFrame, key: str, columns: list[str], buckets: int) -> DataFrame:
    """The documents with ``next_<column>`` from the next row by ascending key; the first row follows the last.

    Null keys come first, and rows that share a key are ordered by their columns.
    The rows are dealt into ranges of about equal size. The first row of every
    range is copied into the range before it, so no range needs another.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63) + 1))
    rough = documents.agg(F.percentile_approx(place, [k / buckets for k in range(buckets)], 10_000)).first()[0] or []
    # Percentiles of large keys are rounded; the first key that each range really has is not.
    firsts = documents.groupBy(_range_of(place, rough)).agg(F.min(place)).collect()
    if not firsts:
        return documents.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    bounds = sorted(row[1] for row in firsts)
    last = len(bounds)
    dealt = documents.withColumn("_place", place).withColumn("_range", _range_of(F.col("_place"), bounds))
    guest = F.when(F.col("_place").isin(bounds),
                   F.array(F.col("_range"), F.when(F.col("_range") == 1, last).otherwise(F.col("_range") - 1)))
    copies = dealt.select("*", F.posexplode(F.coalesce(guest, F.array("_range"))).alias("_guest", "_bucket"))
    order = Window.partitionBy("_bucket").orderBy("_guest", "_place", *columns)
    return copies.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("_guest = 0").drop(
        "_place", "_range", "_guest", "_bucket")
