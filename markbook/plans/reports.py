"""Mastery reports over a folder of warehouse tables.

Each function takes a session and the folder holding
`<table>.parquet` files and returns a lazy DataFrame; nothing is collected.
The cohort report and the student grid cover every school at once: the school
is the key of each report, carried through every grouping and ordering.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions import band_order, is_mastered
from markbook.operators import ordering, presentation, scores, summaries
from markbook.operators.selection import (LABEL_KEYS, assessment_texts, report_rows, require_rows, school_filter,
                                          standard_labels, week_number, with_labels)
from markbook.plans.inputs import Tables
from markbook.session import Scratch


def _rows(spark: SparkSession, base_dir: str, predicates: Iterable[Column | str] = ()
          ) -> DataFrame:
    t = Tables(spark, base_dir)
    return report_rows(t.results, t.assessments, t.roster, predicates)


def student_rows(spark: SparkSession, base_dir: str, predicates: Iterable[Column | str] = ()) -> DataFrame:
    """The report rows for jobs that first group them by student, in tasks of bounded size."""
    t = Tables(spark, base_dir)
    return report_rows(t.results, t.assessments, t.roster, predicates, student_tasks=t.student_tasks)


def _labels(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, base_dir)
    return standard_labels(t.results, t.assessments)


def _labelled_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each student's score on each standard, grouped by short keys and labelled at the end."""
    return with_labels(scores.student_standard_scores(student_rows(spark, base_dir), keys=LABEL_KEYS), _labels(spark, base_dir))


def student_standard_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pooled score and recomputed mastery per student, assessment and standard."""
    return _labelled_scores(spark, base_dir).select(
        "schoolid", "student_number", *scores.STANDARD_KEYS, "points", "points_possible",
        "percent_correct", "is_mastered")


def cohort_mastery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students, students at mastery, rounded share and pooled score per standard."""
    return labelled_rollup(student_rows(spark, base_dir), _labels(spark, base_dir))


def labelled_rollup(rows: DataFrame, labels: tuple[DataFrame, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """The mastery of each standard on each assessment, grouped by short keys and labelled at the end."""
    student = scores.student_standard_scores(rows, keys=LABEL_KEYS, by=by)
    rollup = with_labels(scores.mastery_rollup(student, keys=LABEL_KEYS, by=by), labels)
    return rollup.select("schoolid", *by, *scores.STANDARD_KEYS, "n_stus", "n_mastered", "pct_mastered", "avg_score")


def student_assessment_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.student_assessment_scores(_rows(spark, base_dir))


def student_mastery_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.student_mastery_totals(_rows(spark, base_dir))


def standard_mastery_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.standard_mastery_totals(_rows(spark, base_dir))


def assessment_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.assessment_averages(_rows(spark, base_dir))


def overall_mastery(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.overall_mastery(scores.student_mastery_totals(_rows(spark, base_dir)))


def grid_margins(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores.grid_margins(_rows(spark, base_dir))


def grid_cells_from(rows: DataFrame) -> DataFrame:
    """One tile per matched result row, with the stored score and its band."""
    o = band_order(F.col("percent_correct"))
    return rows.select(
        "schoolid", "student_number", "local_assessment_id", "assm_name", "custom_code",
        "points", "points_possible", "percent_correct",
        is_mastered(F.col("percent_correct")).alias("is_mastered"),
        presentation.band_label(o).alias("band"),
        presentation.cell_label().alias("label"),
    )


def grid_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return grid_cells_from(_rows(spark, base_dir))


def latest_assessment_per_student(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = summaries.latest_with_week(_rows(spark, base_dir))
    return latest.select("schoolid", "student_number", "local_assessment_id", "assm_name",
                         F.col("week_number").cast("int"), "percent_correct")


def rank_students(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _rows(spark, base_dir)
    return ordering.rank_students(summaries.latest_with_week(rows))


def order_grid_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    return ordering.order_grid_assessments(_rows(spark, base_dir))


def flag_most_recent_week(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ordering.order_grid_assessments(_rows(spark, base_dir))
    return ordering.flag_most_recent(names.select("schoolid", "assm_name", "week_number"))


def order_grid_students(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _rows(spark, base_dir)
    return ordering.grid_student_order(rows, ordering.rank_scores(summaries.latest_with_week(rows)))


def score_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _labelled_scores(spark, base_dir)
    return presentation.with_bands(s, "percent_correct").select(
        "schoolid", "student_number", *scores.STANDARD_KEYS, "percent_correct", "band",
        "band_order", "fill_color")


def cohort_report_from(rows: DataFrame, check_empty: bool = True,
                       report: Sequence[str] = ordering.SCHOOL,
                       labels: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The cohort report over prepared rows: one tile per school, assessment
    and standard, with band, colour, label, caption and axis orders.

    `report` names the columns that tell one report from another; those besides the
    school are returned too. `labels` are the `standard_labels` of the tables behind
    `rows`; without them, the texts are grouped themselves.

    The rollup (one row per school, assessment and standard) is written once
    to the shared folder: both axis orders read it instead of recomputing the
    aggregation, and an empty selection (no rollup rows) fails there, with
    `check_empty`, without a separate pass over the results.
    """
    by = [c for c in report if c != "schoolid"]
    if labels is None:
        cohort = scores.mastery_rollup(scores.student_standard_scores(rows, by=by), by=by)
    else:
        cohort = labelled_rollup(rows, labels, by)
    cohort = Scratch(rows.sparkSession, "cohort_report").store(cohort, "rollup")
    if check_empty:
        require_rows(cohort, "cohort report selection")
    cohort = presentation.with_bands(cohort, "pct_mastered")
    cohort = (cohort.withColumn("label", presentation.cohort_label())
              .withColumn("caption", presentation.cohort_caption())
              .withColumn("_week", week_number(F.col("assm_week"))))
    cohort = ordering.dense_order(cohort, [*report], "_week", "assm_order")
    cohort = ordering.dense_order(cohort, [*report], "custom_code", "standard_order")
    return cohort.select(
        "schoolid", *by, *scores.STANDARD_KEYS, "n_stus", "n_mastered", "pct_mastered", "avg_score",
        "band", "band_order", "fill_color", "label", "caption", "assm_order", "standard_order")


def cohort_report(spark: SparkSession, base_dir: str, school: int | None = None,
                  filters: Iterable[Column | str] = ()) -> DataFrame:
    """For every school, or for one: share of students mastering each standard on each assessment.

    `filters` are conditions on result and roster columns.
    """
    return cohort_report_from(student_rows(spark, base_dir, school_filter(school, filters)), labels=_labels(spark, base_dir))


def _named(keyed: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    """Put the names that `name_key` stands for in its place: few, however many assessments there are."""
    return keyed.join(F.broadcast(assessment_texts(Tables(spark, base_dir).assessments)), "name_key")


def mastery_by_cohort(spark: SparkSession, base_dir: str, cohort: str) -> DataFrame:
    """Cohort mastery with a roster column (homeroom, grade) added to every key."""
    keys = ("name_key", "custom_code")
    s = scores.student_standard_scores(student_rows(spark, base_dir), keys=keys, by=[cohort])
    return _named(scores.mastery_rollup(s, keys=keys, by=[cohort]), spark, base_dir).select(
        "schoolid", cohort, "assm_name", "assm_week", "custom_code", "n_stus", "n_mastered", "pct_mastered", "avg_score")


def mastery_by_homeroom(spark: SparkSession, base_dir: str) -> DataFrame:
    return mastery_by_cohort(spark, base_dir, "home_room")


def mastery_by_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    return mastery_by_cohort(spark, base_dir, "grade_level")


def mastery_by_student_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    s = scores.student_standard_scores(student_rows(spark, base_dir), keys=("name_key", "custom_code"))
    return _named(s, spark, base_dir).select(
        "schoolid", "student_number", "assm_name", "assm_week", "assm_type", "custom_code", "points", "points_possible",
        F.col("percent_correct").alias("score"), "is_mastered", week_number(F.col("assm_week")).alias("week_number"))
