"""Student keys arrive as text from the results export; the roster keys them as
integers. Only a trimmed run of ASCII digits is a key: '007' is 7, while
'7.0', 'n/a', '' and NULL match no student."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from markbook.functions.text import strip_space


def whole_number(c: Column) -> Column:
    s = strip_space(c)
    # Only ASCII digits: removing them must leave nothing. try_cast leaves NULL
    # for digit runs too long for a bigint.
    digits_only = (F.length(s) > 0) & (F.length(F.translate(s, "0123456789", "")) == 0)
    return F.when(digits_only, s.try_cast("long"))


def null_safe_key(columns: Sequence[str | Column]) -> Column:
    """A hash of columns that takes NULL as a value of its own."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.xxhash64(*[part for c in cols for part in (c.isNull(), c)])
