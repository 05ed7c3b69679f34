"""Numeric expressions shared by every score: percentages, NULL-strict sums,
half-to-even rounding and the percent labels printed on report tiles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from markbook.functions.text import number_text


def pct(num: Column, den: Column) -> Column:
    """num / den * 100, in that order; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double")) * F.lit(100.0)


def strict_sum(c: Column) -> Column:
    """Aggregate: the sum, or NULL when any summed value is NULL."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def flag_count(flag: Column) -> Column:
    """Aggregate: rows whose flag is true, NULL when any flag is NULL."""
    return strict_sum(flag.cast("long"))


def round_half_even(c: Column) -> Column:
    return F.bround(c, 0)


def no_nan(c: Column) -> Column:
    """NaN becomes NULL: `NaN >= 80` is true in Spark, which would fake mastery."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def ratio_label(score: Column, num: Column, den: Column) -> Column:
    """'67% (2/3)': the score rounded half to even, then numerator/denominator."""
    return F.concat(
        number_text(round_half_even(score)), F.lit("% ("), number_text(num), F.lit("/"),
        number_text(den), F.lit(")"),
    )


def average_label(score: Column) -> Column:
    """'77% Avg'."""
    return F.concat(number_text(round_half_even(score)), F.lit("% Avg"))


def whole_digits(c: Column) -> Column:
    """The first run of digits of a text as an integer ('w12' -> 12, '99' -> 99)."""
    return F.regexp_substr(c, F.lit("[0-9]+")).try_cast("int")
