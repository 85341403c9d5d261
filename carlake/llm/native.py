"""Column helpers for operators that stay inside Spark's own expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row, however often ``use`` refers to it.

    Plain columns are pasted into every place that mentions them, also inside
    functions applied to each element of an array.
    """
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def split_words(text: Column, separators: str) -> Column:
    """The words between matches of a pattern, in order; none for null.

    Splitting takes a fraction of the time that ``regexp_extract_all`` needs to find the same words.
    """
    return F.coalesce(F.array_remove(F.split(text, separators), ""), F.array().cast("array<string>"))


def running(values: Column, combine: Callable[..., Column], backwards: bool = False) -> Column:
    """For every element, ``combine`` over it and all elements before it (or after it).

    ``combine`` takes two columns, the second null past the end. Each pass
    reaches twice as far, so an array of n elements takes log2(n) passes and
    no list is copied for every element.
    """
    widths = F.array(*[F.lit(1 << k) for k in range(31)])
    return F.aggregate(F.filter(widths, lambda width: width < F.size(values)), values, lambda done, width: F.transform(
        done, lambda x, i: combine(x, F.get(done, i + width if backwards else i - width))))
