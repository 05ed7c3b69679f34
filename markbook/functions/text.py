"""Text expressions: Unicode-aware trimming, whitespace collapsing, wrapping and
number printing. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# to hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space, ideographic space). `trim` alone strips only the space.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# Any white space but the plain space, and any run of white space (Java regex).
_OTHER_SPACE = r"(?U)[\s&&[^ ]]"
_SPACE_RUN = r"(?U)\s+"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _needs_collapse(c: Column) -> Column:
    # A single-character search and substring tests are far cheaper than a
    # replacing regular expression over long text.
    return (c.rlike(_OTHER_SPACE) | c.contains("  ") | c.startswith(" ") | c.endswith(" "))


def collapse_space(c: Column) -> Column:
    """Collapse every run of white space to one space and trim the ends.

    Text that is already clean (the usual case) skips the regular expression.
    """
    collapsed = F.btrim(F.regexp_replace(c, _SPACE_RUN, " "), F.lit(" "))
    return F.when(_needs_collapse(c), collapsed).otherwise(c)


def wrap_text(c: Column, width: int) -> Column:
    """Greedy word wrap: lines of at most `width` characters, broken at spaces.

    Words longer than the width stay whole on a line of their own. The input
    is whitespace-collapsed first, so the only separators are single spaces.
    """
    if width < 1:
        raise ValueError("width must be positive")
    chunk = rf"(\S.{{0,{width - 1}}}|\S+)(?: +|$)"
    wrapped = F.regexp_replace(collapse_space(c), chunk, "$1\n")
    return F.regexp_replace(wrapped, r"\n$", "")


def first_space_to_newline(c: Column) -> Column:
    """Turn the first white-space character into a line break."""
    return F.regexp_replace(c, r"^(\S*)\s", "$1\n")


def number_text(c: Column) -> Column:
    """Print a number without a trailing `.0` (3.0 -> '3', 4.5 -> '4.5').

    Up to six decimals are kept, rounded half to even, with no digit grouping.
    """
    return F.call_function("format_number", c.cast("double"), F.lit("0.######"))


def capitalise_word(c: Column) -> Column:
    """Upper-case the first letter of a word longer than one letter."""
    return F.when(
        F.length(c) > 1, F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))
    ).otherwise(c)
