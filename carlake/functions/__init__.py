"""Column expressions shared by every model.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and, except for ``title_case`` (a higher-order ``transform``), inside
whole-stage code generation.
"""

from carlake.functions.columns import (
    changed_at,
    day_of,
    money,
    month_start,
    normalize_spaces,
    strip_spaces,
    trim_upper,
    year_of,
)
from carlake.functions.text import TITLE_CASE_DELIMITERS, title_case

__all__ = [
    "TITLE_CASE_DELIMITERS",
    "changed_at",
    "day_of",
    "money",
    "month_start",
    "normalize_spaces",
    "strip_spaces",
    "title_case",
    "trim_upper",
    "year_of",
]
