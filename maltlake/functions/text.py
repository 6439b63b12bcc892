"""Text cleaning expressions.

Two trimming rules exist side by side: the default removes only the plain space
U+0020 (tabs and no-break spaces survive), the alternate strips every character
Python's ``str.isspace`` accepts.  Both upper-case with Java's full Unicode
mapping, so 'ß' becomes 'SS'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace accepts: ASCII controls 09-0D and 1C-1F,
# NEL (U+0085) and every Unicode separator (categories Zs, Zl, Zp).
WHITESPACE_CLASS = r"[\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\p{Z}]"
STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"
BLANK_PATTERN = rf"^{WHITESPACE_CLASS}+\z"
PADDED_PATTERN = rf"^{WHITESPACE_CLASS}|{WHITESPACE_CLASS}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(_col(c))


def strip_whitespace(c: str | Column) -> Column:
    """Remove all leading and trailing Unicode whitespace."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def clean_text(c: str | Column, fill: str | None = "UNKNOWN") -> Column:
    """Trim spaces, upper-case, and replace NULL by ``fill``; '' stays ''."""
    cleaned = F.upper(trim_spaces(c))
    return cleaned if fill is None else F.coalesce(cleaned, F.lit(fill))


def strip_text(c: str | Column, fill: str | None = "UNKNOWN") -> Column:
    """The alternate cleaning: strip all Unicode whitespace, upper-case, fill NULL."""
    cleaned = F.upper(strip_whitespace(c))
    return cleaned if fill is None else F.coalesce(cleaned, F.lit(fill))


def blank_to_null(c: str | Column) -> Column:
    """'' becomes NULL, as a partition directory cannot hold an empty value."""
    return F.nullif(_col(c), F.lit(""))


def is_blank(c: str | Column) -> Column:
    """Non-empty and made only of Unicode whitespace."""
    return _col(c).rlike(BLANK_PATTERN)


def is_padded(c: str | Column) -> Column:
    """Starts or ends with Unicode whitespace."""
    return _col(c).rlike(PADDED_PATTERN)


def digits_only(c: str | Column) -> Column:
    """Every character other than 0-9 removed."""
    return F.regexp_replace(_col(c), "[^0-9]", "")
