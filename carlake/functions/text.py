"""Text cleanup used by the staging models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a word for title casing, besides white space. The
# apostrophe is deliberately absent, so "d'ávila" stays one word.
TITLE_CASE_DELIMITERS = "!?@\"^#$&~_,.:;+-*%/|\\[](){}<>"

# Length argument meaning "to the end of the string" for ``substring``.
_REST = 1 << 30


def _regex_class(delimiters: str) -> str:
    """A Java regex character class matching white space or any delimiter."""
    escaped = "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiters)
    return "[\\s" + escaped + "]"


def title_case(col: Column | str, delimiters: str = TITLE_CASE_DELIMITERS) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    A word is a maximal run of characters that are neither white space nor in
    ``delimiters``. Delimiters and spaces are kept as they are; NULL stays NULL.
    ``F.initcap`` breaks words on spaces only, so ``embu-guaçu`` would become
    ``Embu-guaçu`` instead of ``Embu-Guaçu``.

    The string is split *after* every delimiter (a zero-width look-behind), so
    each piece starts where a word may start; upper-casing its first character
    and lower-casing the rest leaves delimiters untouched.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(c, "(?U)(?<=" + _regex_class(delimiters) + ")")
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, _REST))),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
