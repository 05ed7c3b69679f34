"""Corrections: merging a batch into the stored results, and what it changes in the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.operators import scores
from markbook.operators.corrections import latest_corrections, merge_results, merge_wide_results
from markbook.operators.selection import (LABEL_KEYS, decode_assessments, report_rows, standard_labels,
                                          with_labels, with_standard_key)
from markbook.plans.dataset import LOADED_COLUMNS, joined_results
from markbook.plans.inputs import Tables
from markbook.plans.reports import cohort_report_from
from markbook.session import job_dir
from markbook.sources import store
from markbook.sources.tables import table_path

COHORT_KEYS = ("schoolid", *scores.STANDARD_KEYS)
COHORT_VALUES = ("n_stus", "n_mastered", "pct_mastered", "avg_score")
# Averages that differ by no more than this are equal.
NO_MOVE = 1e-9


def read_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_corrections(spark.read.parquet(table_path(base_dir, "results_corrections")))


def merge_into_store(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge loaded result rows into the results stored at `path`; only the years of the batch are rewritten."""
    # A batch spans a handful of years, which prune the stored table.
    years = [r[0] for r in batch.select(store.YEAR).distinct().collect()]
    stored = store.read_dataset(spark, path).results
    touched = F.coalesce(F.col(store.YEAR).isin([y for y in years if y is not None]), F.lit(None in years))
    store.replace_years(merge_wide_results(stored.where(touched), batch.select(*stored.columns)), path)
    return store.read_dataset(spark, path).results.select(*LOADED_COLUMNS)


def merge_results_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the results by year, merge the batch of corrections into them, return the table."""
    t = Tables(spark, base_dir)
    path = job_dir(spark, "merge_results_upsert", base_dir)
    store.save_dataset(joined_results(t.results, t.assessments), t.roster, path)
    return merge_into_store(spark, path, joined_results(read_corrections(spark, base_dir), t.assessments))


def touched_results(results: DataFrame, assessments: DataFrame, batch: DataFrame) -> DataFrame:
    """The results that share a cohort row with a row of the batch: same standard and assessment name."""
    name = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("assm_name", "assm_week", "assm_type")]
    decoded = decode_assessments(assessments).select("assessment_id", "assm_name", "assm_week", "assm_type")
    named = (batch.join(decoded, "assessment_id").select("custom_code", "assm_name", "assm_week", "assm_type").distinct())
    touched = named.alias("b").join(decoded.alias("a"), name).select("a.assessment_id", "b.custom_code").distinct()
    return results.join(touched, ["assessment_id", "custom_code"], "left_semi")


def cohort_changes(results: DataFrame, batch: DataFrame, assessments: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows of the cohort mastery table that merging `batch` into `results` adds, removes or changes.

    Only groups that the batch touches are computed, before and after. Both sides meet in one grouping,
    where NULL keys are equal; values of a side without the row are NULL.
    """
    keys = ("schoolid", *LABEL_KEYS)
    labels = standard_labels(results.unionByName(batch), assessments)
    results, batch = with_standard_key(results), with_standard_key(batch)

    def cohorts(rows: DataFrame, side: str) -> DataFrame:
        student = scores.student_standard_scores(report_rows(rows, assessments, roster), keys=LABEL_KEYS)
        rollup = scores.mastery_rollup(student, keys=LABEL_KEYS)
        return rollup.select(*keys, F.struct(*COHORT_VALUES).alias(side))

    before = touched_results(results, assessments, batch)
    both = cohorts(before, "old").unionByName(cohorts(merge_results(before, batch), "new"), allowMissingColumns=True)
    # A key occurs once on each side.
    both = both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    moved = F.abs(F.col("new.avg_score") - F.col("old.avg_score")) > NO_MOVE
    same = F.lit(True)
    for value in ("n_stus", "n_mastered", "pct_mastered"):
        same = same & F.col(f"old.{value}").eqNullSafe(F.col(f"new.{value}"))
    same = same & F.coalesce(~moved, F.col("old.avg_score").isNull() & F.col("new.avg_score").isNull())
    changed = both.where(F.col("old").isNull() | F.col("new").isNull() | ~same)
    return with_labels(changed, labels).select(
        *COHORT_KEYS, *[F.col(f"{side}.{v}").alias(f"{side}_{v}") for v in COHORT_VALUES for side in ("old", "new")])


def corrections_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which published cohort results change once the corrections are merged.

    The cohort report over the corrected results is written to `cohort_report` in the job's folder.
    """
    t = Tables(spark, base_dir)
    batch = read_corrections(spark, base_dir)
    merged = merge_results(with_standard_key(t.results), with_standard_key(batch))
    refreshed = cohort_report_from(report_rows(merged, t.assessments, t.roster),
                                   labels=standard_labels(t.results.unionByName(batch), t.assessments))
    refreshed.write.mode("overwrite").parquet(f"{job_dir(spark, 'corrections_impact', base_dir)}/cohort_report")
    return cohort_changes(t.results, batch, t.assessments, t.roster)
