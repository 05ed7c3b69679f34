"""Data-quality, summary and dashboard jobs over a folder of warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.operators import approx, presentation, quality, scores, summaries
from markbook.operators.selection import LABEL_KEYS, report_rows
from markbook.plans.dataset import select_active_year_from
from markbook.plans.inputs import Tables
from markbook.plans.reports import student_rows
from markbook.session import job_dir
from markbook.functions import whole_number


def _rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return report_rows(t.results, t.assessments, t.roster)


def quarantine_tables(tagged: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Store usable rows and tagged rows in tables of their own, then the rows per reason.

    Returns the three tables as stored: clean, quarantine and counts. One write fills the
    first two, so the checks run once. All are overwritten.
    """
    spark, rows = tagged.sparkSession, f"{out_dir}/rows"
    (tagged.withColumn("table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
     .write.mode("overwrite").partitionBy("table").parquet(rows))
    stored = spark.read.schema(tagged.withColumn("table", F.lit("")).schema).parquet(rows)
    quality.reason_counts(stored).write.mode("overwrite").parquet(f"{out_dir}/counts")
    return (stored.where("table = 'clean'").drop("table", "reason"),
            stored.where("table = 'quarantine'").drop("table"), spark.read.parquet(f"{out_dir}/counts"))


def quarantine_bad_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every result row with its first failing check; usable rows, tagged rows and the
    counts per reason are stored, and the rows are read back from there."""
    t = Tables(spark, base_dir)
    out = job_dir(spark, "quarantine_bad_results", base_dir)
    clean, tagged, _ = quarantine_tables(quality.tag_results(t.results, t.assessments, t.roster), out)
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(tagged).select(
        *quality.RESULT_COLUMNS, "reason")


def dedupe_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dedupe_results(Tables(spark, base_dir).results)


def nonconforming_codes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.nonconforming_codes(t.assessments, t.results)


def late_scored_assessments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return quality.late_scored(t.assessments, t.results)


def stored_vs_recomputed_mastery(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.stored_vs_recomputed(Tables(spark, base_dir).results)


def roster_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.roster_duplicates(Tables(spark, base_dir).roster)


def standards_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.standards_catalog(Tables(spark, base_dir).results)


def standard_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    return presentation.standard_captions(Tables(spark, base_dir).results)


def school_subject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.school_subject_summary(summaries.student_standard_by_year(student_rows(spark, base_dir)))


def assessment_participation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return summaries.assessment_participation(t.results, t.assessments, t.roster)


def unit_vs_weekly_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.unit_vs_weekly_growth(_rows(spark, base_dir))


def hardest_standards_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return summaries.hardest_standards(t.results, t.assessments, 10)


def score_band_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    s = scores.student_standard_scores(student_rows(spark, base_dir), keys=(*LABEL_KEYS, "assm_name"))
    return summaries.band_distribution(presentation.with_bands(s, "percent_correct"))


def year_over_year_standard_mastery(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.year_over_year(summaries.student_standard_by_year(student_rows(spark, base_dir)))


def students_needing_support(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    rows = report_rows(t.results, t.assessments, t.roster)
    return summaries.students_needing_support(summaries.latest_with_week(rows), t.roster)


def students_with_results_from(results: DataFrame, assessments: DataFrame, roster: DataFrame,
                               year: int = 2016) -> DataFrame:
    """Enrolled roster rows with at least one result in the year (a semi-join:
    each roster row once, however many results it has)."""
    active = select_active_year_from(results, assessments, roster, year)
    keys = active.results.select(whole_number(F.col("local_student_id")).alias("_key"))
    return active.roster.join(keys, active.roster["student_number"] == keys["_key"], "left_semi")


def students_with_results(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return students_with_results_from(t.results, t.assessments, t.roster)


def approx_students_per_assessment(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.students_per_assessment(Tables(spark, base_dir).results)


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    s = scores.student_standard_scores(
        student_rows(spark, base_dir).where(F.col("assm_type").isNotNull()),
        keys=(*LABEL_KEYS, "assm_subj", "assm_grade"))
    return approx.score_quantiles(s, ["assm_subj", "assm_grade"])


def approx_frequent_standards(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.frequent_values(Tables(spark, base_dir).results, "custom_code")


def grid_standard_captions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The caption of each distinct standard in the student grid: its description in short lines, then its code."""
    catalog = summaries.standards_catalog(Tables(spark, base_dir).results)
    return catalog.select("custom_code", "standard_description", presentation.grid_caption().alias("caption"))
