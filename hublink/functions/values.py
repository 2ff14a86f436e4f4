"""Column expressions for keys, times, phones and email addresses.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_INT_PATTERN = r"^[0-9]{8}$"
# A stored key: 1 to 14 ASCII digits, then spaces up to exactly 14 characters.
PADDED_KEY_PATTERN = r"^[0-9]{1,14} *\z"
KEY_WIDTH = 14


_TIME_TEXT_RE = re.compile(TIME_TEXT_PATTERN)


def validate_cutoff(cutoff: str) -> str:
    """Return ``cutoff`` if it is a time text ``yyyy-MM-dd HH:mm:ss``, else raise ``ValueError``.

    Times are compared as text, so a cutoff in another form would silently
    compare wrongly.
    """
    if not isinstance(cutoff, str) or _TIME_TEXT_RE.fullmatch(cutoff) is None:
        raise ValueError(f"cutoff must be 'yyyy-MM-dd HH:mm:ss', got {cutoff!r}")
    return cutoff


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def before(time_col: Column | str, cutoff: str) -> Column:
    """Strictly before the (validated) cutoff, comparing the stored time text; NULL times are excluded."""
    c = _c(time_col)
    return c.isNotNull() & (c < F.lit(validate_cutoff(cutoff)))


def is_time_text(col: Column | str) -> Column:
    """A real calendar date and time of day written exactly as ``yyyy-MM-dd HH:mm:ss``."""
    c = _c(col)
    return F.coalesce(
        c.rlike(TIME_TEXT_PATTERN) & F.try_to_timestamp(c, F.lit(TIME_FORMAT)).isNotNull(),
        F.lit(False),
    )


def is_date_int(col: Column | str) -> Column:
    """An integer ``yyyyMMdd`` naming a real calendar date."""
    text = _c(col).cast("string")
    return F.coalesce(
        text.rlike(DATE_INT_PATTERN) & F.try_to_timestamp(text, F.lit("yyyyMMdd")).isNotNull(),
        F.lit(False),
    )


def is_blank(col: Column | str) -> Column:
    """Empty or only space characters (NULL is not blank)."""
    return F.rtrim(_c(col)) == F.lit("")


def is_padded_key(col: Column | str) -> Column:
    """A well-formed stored key: digits padded on the right with spaces to 14 characters."""
    c = _c(col)
    return F.coalesce(c.rlike(PADDED_KEY_PATTERN) & (F.length(c) == KEY_WIDTH), F.lit(False))


def key_equals_digits(col: Column | str, digits: str) -> Column:
    """Stored key equal to plain digits once trailing spaces are removed.

    The ``startswith`` conjunct is implied by the exact test; it is there so
    that Parquet row-group statistics can skip data.
    """
    c = _c(col)
    return c.startswith(digits) & (F.rtrim(c) == F.lit(digits))


def phone_key(area_col: Column | str, num_col: Column | str) -> Column:
    """Area code followed by the digits of the number; NULL when either part is missing or empty."""
    area = _c(area_col)
    digits = F.regexp_replace(_c(num_col), r"[^0-9]", "")
    return F.when(
        area.isNotNull() & (area != F.lit("")) & digits.isNotNull() & (digits != F.lit("")),
        F.concat(area, digits),
    )


def normalized_email(col: Column | str) -> Column:
    """Address with surrounding white space of any script removed and Unicode lower-casing; NULL if empty."""
    trimmed = F.regexp_replace(_c(col), r"(?U)^\s+|\s+$", "")
    return F.when(trimmed != F.lit(""), F.lower(trimmed))
