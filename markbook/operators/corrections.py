"""Merging a batch of corrected scores into results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions import strip_space, whole_number

STUDENT = "_student_key"
RESULT_KEY = ("assessment_id", STUDENT, "custom_code")


def student_key(c: Column) -> Column:
    """The student part of the merge key, also where an export wrote `123` as
    `123.0`. NULL for text that names no student: such rows match nothing, so a
    merge never takes one unidentified student for another."""
    return whole_number(F.regexp_replace(strip_space(c), r"\.0+$", ""))


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """The last correction of each student, assessment and standard; corrections
    without a readable student all stay."""
    student = student_key(F.col("local_student_id"))
    whose = F.coalesce(student.cast("string"), F.concat(F.lit("row "), F.col("correction_id")))
    last = Window.partitionBy("assessment_id", "custom_code", whose).orderBy(F.desc("correction_id"))
    return (corrections.withColumn("_newer", F.row_number().over(last)).where("_newer = 1")
            .drop("_newer", "correction_id"))


def merge_results(results: DataFrame, batch: DataFrame) -> DataFrame:
    """Results with a batch of rows put in place of those for the same student, assessment and standard.

    Both have the same columns. Repeated rows of the batch all stay; rows without a readable
    student are added and replace nothing.
    """
    keyed = lambda df: df.withColumn(STUDENT, student_key(F.col("local_student_id")))
    replaced = keyed(batch).select(*RESULT_KEY).distinct()
    return keyed(results).join(replaced, [*RESULT_KEY], "left_anti").drop(STUDENT).unionByName(batch)


# Keys leave a mark in one of so many places, 64 to a number: at most a million numbers, however large the batch.
PLACES = 1 << 26


def merge_wide_results(results: DataFrame, batch: DataFrame) -> DataFrame:
    """`merge_results` for stored rows with long texts, which are cheaper to read twice than to move.

    Only rows whose key shares its place with a key of the batch are compared with the batch; the others stay
    where they are.
    """
    student = student_key(F.col("local_student_id"))
    place = F.pmod(F.xxhash64("assessment_id", student, "custom_code"), F.lit(PLACES))
    number, bit = F.shiftright(place, 6).alias("_number"), F.pmod(place, F.lit(64)).cast("int").alias("_bit")
    marks = batch.select(number, bit).groupBy("_number").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    shares = F.coalesce(F.getbit("_marks", "_bit") == 1, F.lit(False))
    marked = results.select("*", number, bit).join(F.broadcast(marks), "_number", "left")
    near, apart = (marked.where(rows).select(*results.columns) for rows in (shares, ~shares))
    return apart.unionByName(merge_results(near, batch))
