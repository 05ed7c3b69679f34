"""Column expressions used by the operators: all built-in Spark functions."""

from markbook.functions.bands import band_colour, band_label, band_order, is_mastered
from markbook.functions.codes import decoded_columns, normalise_code
from markbook.functions.dates import in_school_year, parse_date
from markbook.functions.keys import whole_number
from markbook.functions.numbers import (average_label, flag_count, no_nan, pct, ratio_label,
                                        round_half_even, strict_sum, whole_digits)
from markbook.functions.text import (collapse_space, first_space_to_newline, number_text,
                                     strip_space, wrap_text)

__all__ = [
    "average_label", "band_colour", "band_label", "band_order", "collapse_space",
    "decoded_columns", "first_space_to_newline", "flag_count", "in_school_year", "is_mastered",
    "no_nan", "normalise_code", "number_text", "parse_date", "pct", "ratio_label",
    "round_half_even", "strict_sum", "strip_space", "whole_digits", "whole_number", "wrap_text",
]
