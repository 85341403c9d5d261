"""Audit, money and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money as the models store it: two decimals, values below 10^8.
MONEY_TYPE = "decimal(10,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def changed_at(updated: Column | str = "data_atualizacao", created: Column | str = "data_inclusao") -> Column:
    """Last change stamp: the update time, or the creation time if never updated."""
    return F.coalesce(_c(updated), _c(created))


def money(col: Column | str) -> Column:
    """Cast to ``decimal(10,2)``; halves round away from zero, overflow raises in ANSI mode."""
    return _c(col).cast(MONEY_TYPE)


def month_start(col: Column | str) -> Column:
    """Midnight of the first day of the month, as a zone-less timestamp.

    ``F.date_trunc`` returns a session-zoned timestamp, so the month is cut on
    the date and cast back to ``timestamp_ntz``.
    """
    return F.trunc(_c(col).cast("date"), "month").cast("timestamp_ntz")


def day_of(col: Column | str) -> Column:
    """Calendar date of a zone-less timestamp."""
    return _c(col).cast("date")


def year_of(col: Column | str) -> Column:
    return F.year(_c(col))


# White space of any script, non-breaking spaces included.
WHITE_SPACE = "(?U)\\s+"
AROUND = "(?U)^\\s+|\\s+$"


def normalize_spaces(col: Column | str) -> Column:
    """Lower-case, strip surrounding white space and collapse inner runs to one space."""
    return F.regexp_replace(F.regexp_replace(F.lower(_c(col)), AROUND, ""), WHITE_SPACE, " ")


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(_c(col))


def trim_upper(col: Column | str) -> Column:
    """Strip surrounding white space and upper-case (vehicle types)."""
    return F.upper(F.regexp_replace(_c(col), AROUND, ""))
