"""Data-quality checks for data stewards: quarantine tags, repeats and
conflicts, malformed codes, late scoring, stored-flag drift, roster repeats.

Lookups against dimensions use distinct keys, so a left join keeps every
result row exactly once. Per-key counts are aggregated before they meet the
fact table, so a hot assessment is pre-combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions import is_mastered, whole_number
from markbook.functions.dates import year_end
from markbook.operators.selection import assessment_dates, decode_assessments

RESULT_COLUMNS = ("assessment_id", "local_student_id", "custom_code", "description", "points",
                  "points_possible", "percent_correct", "mastered")
# Quarantine reasons, in the order they are checked; a row gets the first that applies.
REASONS = ("bad_student_key", "unknown_student", "unknown_assessment", "extra_credit",
           "missing_points", "bad_score")


def tag_results(results: DataFrame, assessments: DataFrame, roster: DataFrame) -> DataFrame:
    """Every result row with `reason`, the first failing check, or NULL if usable."""
    students = roster.select(F.col("student_number").alias("_sk")).distinct().withColumn(
        "_known_student", F.lit(True))
    known = assessments.select(F.col("assessment_id").alias("_aid")).distinct().withColumn(
        "_known_assessment", F.lit(True))
    r = results.select(*RESULT_COLUMNS).withColumn("_key", whole_number(F.col("local_student_id")))
    r = (r.join(students, r["_key"] == students["_sk"], "left")
         .join(known, r["assessment_id"] == known["_aid"], "left"))
    pc = F.col("percent_correct")
    reason = (
        F.when(F.col("_key").isNull(), F.lit(REASONS[0]))
        .when(F.col("_known_student").isNull(), F.lit(REASONS[1]))
        .when(F.col("_known_assessment").isNull(), F.lit(REASONS[2]))
        .when(F.col("points_possible").isNull() | (F.col("points_possible") <= 0),
              F.lit(REASONS[3]))
        .when(F.col("points").isNull(), F.lit(REASONS[4]))
        .when(pc.isNull() | F.isnan(pc) | (pc < 0) | (pc > 100), F.lit(REASONS[5]))
    )
    return r.select(*RESULT_COLUMNS, reason.alias("reason"))


def reason_counts(tagged: DataFrame) -> DataFrame:
    """Rows per reason; NULL counts the usable rows."""
    return tagged.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def dedupe_results(results: DataFrame) -> DataFrame:
    """Distinct result rows with their copy count, and whether another distinct
    row shares the same assessment, stored student key and standard.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    key = ["assessment_id", "local_student_id", "custom_code"]
    # Rows are dealt out by key once; copies and conflicts are then found where they lie.
    distinct = results.repartition(*key).groupBy(*RESULT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    variants = F.count(F.lit(1)).over(Window.partitionBy(*key))
    return distinct.select(*RESULT_COLUMNS, "copies", (variants > 1).alias("conflict"))


def result_counts(results: DataFrame) -> DataFrame:
    """Result rows per assessment, combined map-side before any join."""
    return results.groupBy("assessment_id").agg(F.count(F.lit(1)).alias("n_results"))


def nonconforming_codes(assessments: DataFrame, results: DataFrame) -> DataFrame:
    """Assessments whose code does not conform, with the result rows they affect."""
    decoded = decode_assessments(assessments).where(~F.col("local_id_conforms")).select(
        "assessment_id", "academic_year")
    raw = assessments.select("assessment_id", "local_assessment_id")
    return (decoded.join(raw, "assessment_id")
            .join(result_counts(results), "assessment_id", "left")
            .select("assessment_id", "local_assessment_id", "academic_year",
                    F.coalesce(F.col("n_results"), F.lit(0)).cast("long").alias("n_results")))


def late_scored(assessments: DataFrame, results: DataFrame) -> DataFrame:
    """Assessments dated outside their school year, with their result rows."""
    dates = assessment_dates(assessments).where(F.col("in_year") == F.lit(False))
    return (dates.join(result_counts(results), "assessment_id", "left")
            .select("assessment_id", "administered_date", "academic_year",
                    F.datediff(F.col("administered_date"), year_end(F.col("academic_year")))
                    .alias("days_after"),
                    F.coalesce(F.col("n_results"), F.lit(0)).cast("long").alias("n_results")))


def stored_vs_recomputed(results: DataFrame) -> DataFrame:
    """How often the stored mastery flag disagrees with the 80% rule, per assessment."""
    pc = F.col("percent_correct")
    rows = results.where((F.col("points_possible") > 0) & F.col("mastered").isNotNull()
                         & pc.isNotNull() & ~F.isnan(pc))
    return (rows.groupBy("assessment_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("mastered") != is_mastered(pc)).alias("n_disagree"))
            .withColumn("share", F.col("n_disagree") / F.col("n_rows")))


def roster_duplicates(roster: DataFrame) -> DataFrame:
    """Students listed more than once, which multiplies their report rows."""
    return (roster.groupBy("student_number")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("schoolid").alias("n_schools"),
                 F.bool_or(F.col("enroll_status") == 0).alias("any_enrolled"))
            .where(F.col("n_rows") >= 2)
            .withColumn("any_enrolled", F.coalesce(F.col("any_enrolled"), F.lit(False))))
