"""Model jobs over a folder of warehouse tables: standard difficulty, student
profiles, unit-test predictions and weekly mastery forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions import is_mastered, pct, strict_sum
from markbook.operators import models
from markbook.operators.selection import report_rows
from markbook.plans.inputs import Tables
from markbook.plans.reports import student_rows


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return report_rows(t.results, t.assessments, t.roster)


def rasch_standard_difficulty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Difficulty per standard and ability per student from a Rasch model of
    pooled mastery (score at or above 80) of each student on each standard."""
    pooled = (student_rows(spark, base_dir).groupBy("student_number", "custom_code")
              .agg(pct(strict_sum(F.col("points")), strict_sum(F.col("points_possible")))
                   .alias("_score"))
              .where(F.col("_score").isNotNull())
              .select(F.col("student_number").alias("student"), F.col("custom_code").alias("item"),
                      is_mastered(F.col("_score")).cast("int").alias("x")))
    persons, items = models.fit_rasch(pooled)
    return (items.select(F.lit("standard").alias("kind"), F.col("item").alias("key"), "measure",
                         "std_error", "n_responses", "n_mastered", "converged")
            .unionByName(persons.select(F.lit("student").alias("kind"),
                                        F.col("student").cast("string").alias("key"), "measure",
                                        "std_error", "n_responses", "n_mastered", "converged")))


def student_profile_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Students grouped by their pattern of standard mastery within each grade and subject."""
    rows = student_rows(spark, base_dir).where(F.col("assm_type").isNotNull())
    per_assessment = (rows.groupBy("assm_grade", "assm_subj", "student_number", "custom_code",
                                   "assessment_id")
                      .agg(pct(strict_sum(F.col("points")), strict_sum(F.col("points_possible")))
                           .alias("_score"))
                      .where(F.col("_score").isNotNull()))
    profiles = (per_assessment.groupBy("assm_grade", "assm_subj", "student_number", "custom_code")
                .agg(F.avg(is_mastered(F.col("_score")).cast("double")).alias("value"))
                .select("assm_grade", "assm_subj", F.col("student_number").alias("student"),
                        F.col("custom_code").alias("standard"), "value"))
    clusters = models.kmeans_profiles(profiles, ["assm_grade", "assm_subj"], k=k)
    return clusters.withColumnRenamed("student", "student_number")


def predict_unit_mastery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each student masters a unit's test, from that unit's weekly scores."""
    return models.predict_unit_mastery(models.unit_test_features(student_rows(spark, base_dir)))


def standard_mastery_trend_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next week's share of students mastering each standard, per school and year."""
    return models.mastery_trend(models.weekly_mastery_share(_rows(spark, base_dir)))
