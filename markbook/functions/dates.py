"""Administered dates arrive as text in several forms. Only three exact forms
name a day: 'yyyy-mm-dd', 'yyyy/m/d' (one or two digit month and day) and
'yyyymmdd'; times of day, other orders, impossible days and junk give NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from markbook.functions.text import strip_space

# Each accepted text form: its exact shape and the pattern that parses it.
DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
)


def parse_date(c: Column) -> Column:
    """The calendar day named by a text, or NULL. Date columns pass through."""
    s = strip_space(c.cast("string"))
    return F.coalesce(*[F.when(s.rlike(shape), F.try_to_date(s, fmt)) for shape, fmt in DATE_FORMS])


def year_start(academic_year: Column) -> Column:
    """A school year labelled Y runs from August 1 of Y-1 ..."""
    return F.make_date(academic_year - 1, F.lit(8), F.lit(1))


def year_end(academic_year: Column) -> Column:
    """... to July 31 of Y."""
    return F.make_date(academic_year, F.lit(7), F.lit(31))


def in_school_year(day: Column, academic_year: Column) -> Column:
    """True inside the school year, false outside, NULL when either is NULL."""
    return day.between(year_start(academic_year), year_end(academic_year))
