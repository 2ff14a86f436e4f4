"""Creation-month keys and month arguments.

Times are stored as text ``yyyy-MM-dd HH:mm:ss``; a month is the text
``YYYY-MM``.  A row belongs to month M when its time text begins with M, so
the test is a ``startswith`` that Parquet can use for row-group pruning.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole month argument: four digits, a hyphen, then 01 to 12.
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"
_MONTH_RE = re.compile(MONTH_PATTERN)


def validate_month(month: str) -> str:
    """Return ``month`` if it is a whole ``YYYY-MM`` with month 01-12, else raise ``ValueError``."""
    if not isinstance(month, str) or _MONTH_RE.fullmatch(month) is None:
        raise ValueError(f"month must be 'YYYY-MM' with month 01 to 12, got {month!r}")
    return month


def month_key(time_col: Column | str) -> Column:
    """First seven characters of a time text (the whole text if shorter; NULL stays NULL)."""
    return F.substring(F.col(time_col) if isinstance(time_col, str) else time_col, 1, 7)


def valid_month_key(time_col: Column | str) -> Column:
    """``month_key`` when it forms a valid ``YYYY-MM``, else NULL."""
    key = month_key(time_col)
    return F.when(key.rlike(MONTH_PATTERN), key)


def in_month(time_col: Column | str, month: str) -> Column:
    """True when the time text begins with the (validated) month."""
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return c.startswith(validate_month(month))


def in_months(time_col: Column | str, months: list[str]) -> Column:
    """True when the time text begins with any of the (validated) months; pushable to Parquet."""
    return reduce(lambda a, b: a | b, [in_month(time_col, m) for m in months])
