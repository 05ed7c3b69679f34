"""Decoding, joining and filtering: the rows every report starts from.

Assessment codes are decoded once per assessment, before the join, so the
regular expressions run over the small dimension rather than every result row.
Results then meet their assessment (a small dimension Spark broadcasts when its
size allows) and every roster row of their student.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions import (collapse_space, decoded_columns, no_nan, parse_date,
                                whole_digits, whole_number)
from markbook.functions.keys import null_safe_key
from markbook.functions.dates import in_school_year
from markbook.session import Scratch

# Report rows are grouped by two short keys, and the texts they stand for return at the end.
NAME = ("assm_name", "assm_week", "assm_type")
STANDARD = ("custom_code", "standard_description")
LABEL_KEYS = ("name_key", "standard_key")

DECODED_COLUMNS = ("local_id_conforms", "assm_type", "assm_grade", "assm_subj", "assm_unit",
                   "assm_week", "assm_school", "assm_name")


def decode_assessments(assessments: DataFrame, single_digit: bool = False) -> DataFrame:
    """One row per assessment: its normalised code, decoded fields and dates."""
    cols = decoded_columns(F.col("local_assessment_id"), single_digit)
    return assessments.select(
        "assessment_id",
        *[c.alias(n) for n, c in cols.items()],
        F.col("description").alias("assessment_description"),
        "administered_at", "academic_year",
    )


def assessment_dates(assessments: DataFrame) -> DataFrame:
    """administered_date, is_dated and in_year per assessment."""
    day = parse_date(F.col("administered_at"))
    return assessments.select(
        "assessment_id", day.alias("administered_date"), day.isNotNull().alias("is_dated"),
        in_school_year(day, F.col("academic_year")).alias("in_year"), "academic_year",
    )


def clean_results(results: DataFrame) -> DataFrame:
    """Result columns as stored, description renamed and NaN scores made NULL."""
    return results.select(
        "assessment_id", "local_student_id", "custom_code",
        F.col("description").alias("standard_description"), "points", "points_possible",
        no_nan(F.col("percent_correct")).alias("percent_correct"), "mastered",
    )


def join_assessments(results: DataFrame, decoded: DataFrame) -> DataFrame:
    """Results of known assessments with the assessment's decoded columns."""
    r = clean_results(results)
    a = decoded.select("assessment_id", "local_assessment_id", "assessment_description",
                       "administered_at", "academic_year", *DECODED_COLUMNS)
    return r.join(a, "assessment_id", "inner")


def week_number(assm_week: Column) -> Column:
    """The week as an integer: 'w3' -> 3, Unit tests '99', NULL when absent."""
    return whole_digits(assm_week)


def school_filter(school: int | None, filters: Iterable[Column | str] = ()) -> list[Column | str]:
    """Conditions for `report_rows`: the caller's own and, if a school is given, its number."""
    return [*filters, *([] if school is None else [F.col("schoolid") == school])]


def report_rows(results: DataFrame, assessments: DataFrame, roster: DataFrame,
                predicates: Iterable[Column | str] = (), single_digit: bool = False,
                student_tasks: int | None = None) -> DataFrame:
    """Scored result rows matched to every roster row of their student.

    Extra-credit rows (points_possible NULL or not above 0) are dropped, the
    student key is read as a whole number, and caller predicates over result
    and roster columns are ANDed on. Repeated rows stay: reports count them.
    `name_key` and `standard_key` stand for the assessment's name and the standard
    (see `standard_labels`).

    With `student_tasks`, the rows are dealt out by student to so many tasks: the roster join and
    groupings by student then move no row again.
    """
    if "standard_key" not in results.columns:
        results = with_standard_key(results)
    res = (
        results.where(F.col("points_possible") > 0)
        .select(
            "assessment_id", "custom_code",
            collapse_space(F.col("description")).alias("standard_description"), "standard_key",
            "points", "points_possible",
            no_nan(F.col("percent_correct")).alias("percent_correct"), "mastered",
            whole_number(F.col("local_student_id")).alias("student_number"),
        )
        .where(F.col("student_number").isNotNull())
    )
    dec = decode_assessments(assessments, single_digit)
    day = parse_date(F.col("administered_at"))
    dec = dec.select(
        "assessment_id", "local_assessment_id", "academic_year", "administered_at",
        day.alias("administered_date"), day.isNotNull().alias("is_dated"), *DECODED_COLUMNS,
        week_number(F.col("assm_week")).alias("week_number"), null_safe_key(NAME).alias("name_key"),
    )
    ros = roster.select("student_number", "schoolid", "lastfirst", "grade_level", "home_room",
                        "enroll_status")
    rows = res.join(dec, "assessment_id", "inner")
    if student_tasks:
        rows = rows.repartition(student_tasks, "student_number")
    rows = rows.join(ros, "student_number", "inner")
    for p in predicates:
        rows = rows.where(F.expr(p) if isinstance(p, str) else p)
    return rows


def with_standard_key(results: DataFrame) -> DataFrame:
    """Results with `standard_key`. Added before a join, it spares the join the descriptions."""
    return results.withColumn("standard_key", null_safe_key(["custom_code", collapse_space(F.col("description"))]))


def standard_texts(results: DataFrame) -> DataFrame:
    """The distinct standards of results with their `standard_key`. Texts are cleaned once each."""
    described = results.select("custom_code", "description").distinct()
    standards = described.select("custom_code", collapse_space(F.col("description")).alias("standard_description"))
    return standards.distinct().withColumn("standard_key", null_safe_key(STANDARD))


def assessment_texts(assessments: DataFrame) -> DataFrame:
    """The distinct names of assessments with their `name_key`."""
    return decode_assessments(assessments).select(*NAME).distinct().withColumn("name_key", null_safe_key(NAME))


def standard_labels(results: DataFrame, assessments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts behind `name_key` and `standard_key`: assessment names and standards, once each.

    Both tables grow with the curriculum, not with the results. They are stored, so that
    texts are cleaned once each instead of once per result, and Spark knows their size:
    small ones are joined without moving the other side.
    """
    scratch = Scratch(results.sparkSession, "labels")
    return scratch.store(assessment_texts(assessments), "names"), scratch.store(standard_texts(results), "standards")


def with_labels(df: DataFrame, labels: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Put the texts of `standard_labels` in place of their keys."""
    names, standards = labels
    return df.join(names, "name_key").join(standards, "standard_key").drop(*LABEL_KEYS)


class EmptySelectionError(ValueError):
    """A report's filters left no rows."""


def require_rows(df: DataFrame, what: str = "selection") -> DataFrame:
    """Fail when a DataFrame has no rows. Runs a job that stops at the first row
    when `df` has no shuffle; pass the un-shuffled form of a selection."""
    if df.isEmpty():
        raise EmptySelectionError(f"the {what} is empty")
    return df
