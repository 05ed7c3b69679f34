"""Score aggregates. Every score is a ratio of pooled sums, never a mean of
percentages. Two NULL policies coexist on purpose: pooled student scores are
NULL when any summed value is NULL, while the mastery margins skip NULLs.

All aggregates are `groupBy` plans, so Spark combines partial sums map-side
before shuffling; a hot assessment or school never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions import (average_label, flag_count, is_mastered, pct, ratio_label,
                                round_half_even, strict_sum)

STANDARD_KEYS = ("assm_name", "assm_week", "assm_type", "custom_code", "standard_description")


def student_standard_scores(rows: DataFrame, keys: Sequence[str] = STANDARD_KEYS,
                            by: Sequence[str] = ()) -> DataFrame:
    """Pooled score and recomputed mastery per school, cohort, student and standard."""
    group = ["schoolid", *by, "student_number", *keys]
    return (
        rows.groupBy(*group)
        .agg(strict_sum(F.col("points")).alias("points"),
             strict_sum(F.col("points_possible")).alias("points_possible"))
        .withColumn("percent_correct", pct(F.col("points"), F.col("points_possible")))
        .withColumn("is_mastered", is_mastered(F.col("percent_correct")))
    )


def mastery_rollup(scores: DataFrame, keys: Sequence[str] = STANDARD_KEYS,
                   by: Sequence[str] = ()) -> DataFrame:
    """Students, students at mastery, rounded share and pooled score per standard."""
    group = ["schoolid", *by, *keys]
    return (
        scores.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("n_stus"),
             flag_count(F.col("is_mastered")).alias("n_mastered"),
             strict_sum(F.col("points")).alias("_points"),
             strict_sum(F.col("points_possible")).alias("_possible"))
        .select(*group, "n_stus", "n_mastered",
                round_half_even(pct(F.col("n_mastered"), F.col("n_stus"))).alias("pct_mastered"),
                pct(F.col("_points"), F.col("_possible")).alias("avg_score"))
    )


def student_assessment_scores(rows: DataFrame) -> DataFrame:
    """Each student's pooled score over all standards of each assessment code."""
    keys = ["schoolid", "student_number", "local_assessment_id", "assm_name"]
    return (
        rows.groupBy(*keys)
        .agg(strict_sum(F.col("points")).alias("points"),
             strict_sum(F.col("points_possible")).alias("points_possible"))
        .withColumn("percent_correct", pct(F.col("points"), F.col("points_possible")))
        .withColumn("label", ratio_label(F.col("percent_correct"), F.col("points"),
                                         F.col("points_possible")))
    )


def student_mastery_totals(rows: DataFrame) -> DataFrame:
    """Rows carrying the stored mastery flag over all rows, per student."""
    return (
        rows.groupBy("schoolid", "student_number")
        .agg(flag_count(F.col("mastered")).alias("n_mastered"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("pct", pct(F.col("n_mastered"), F.col("n_rows")))
    )


def standard_mastery_totals(rows: DataFrame) -> DataFrame:
    """Rows with the stored flag over all rows per standard; NULL flags add 0."""
    return (
        rows.groupBy("schoolid", "custom_code", "assm_name")
        .agg(F.count_if(F.col("mastered")).alias("n_mastered"), F.count(F.lit(1)).alias("n_rows"))
        .withColumn("pct", pct(F.col("n_mastered"), F.col("n_rows")))
    )


def assessment_averages(rows: DataFrame) -> DataFrame:
    """Pooled score per assessment name, skipping missing points."""
    return (
        rows.groupBy("schoolid", "assm_name")
        .agg(F.coalesce(F.sum("points"), F.lit(0.0)).alias("points"),
             F.sum("points_possible").alias("points_possible"))
        .withColumn("avg_score", pct(F.col("points"), F.col("points_possible")))
        .withColumn("label", average_label(F.col("avg_score")))
    )


def overall_mastery(student_totals: DataFrame) -> DataFrame:
    """The grid's corner: students' mastered counts over their rows, skipping NULLs."""
    return (
        student_totals.groupBy("schoolid")
        .agg(F.coalesce(F.sum("n_mastered"), F.lit(0)).cast("long").alias("n_mastered"),
             F.sum("n_rows").cast("long").alias("n_rows"))
        .withColumn("pct", pct(F.col("n_mastered"), F.col("n_rows")))
        .withColumn("label", average_label(F.col("pct")))
    )


MARGIN_KINDS = ("student_assessment", "student_total", "standard_total", "assessment_average",
                "overall")


def grid_margins(rows: DataFrame) -> DataFrame:
    """All total rows of the student grid from one scan and one shuffle.

    The four margins over result rows are grouping sets of one aggregation;
    `grouping_id` tells them apart because real keys may be NULL. The corner
    is then derived from the per-student totals, since its NULL policy differs
    from an aggregate over all rows.
    """
    cols = ["schoolid", "student_number", "local_assessment_id", "assm_name", "custom_code"]
    sets = [
        ["schoolid", "student_number", "local_assessment_id", "assm_name"],
        ["schoolid", "student_number"],
        ["schoolid", "custom_code", "assm_name"],
        ["schoolid", "assm_name"],
    ]

    def gid(s: list[str]) -> int:
        # Bit i (from the left) is set when column i is aggregated away.
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in s)

    kind = F.col("_gid")
    agg = (
        rows.groupingSets([[F.col(c) for c in s] for s in sets], *cols)
        .agg(F.grouping_id().alias("_gid"),
             strict_sum(F.col("points")).alias("_pts_strict"),
             strict_sum(F.col("points_possible")).alias("_pp_strict"),
             F.coalesce(F.sum("points"), F.lit(0.0)).alias("_pts"),
             F.sum("points_possible").alias("_pp"),
             flag_count(F.col("mastered")).alias("_m_strict"),
             F.count_if(F.col("mastered")).alias("_m"),
             F.count(F.lit(1)).alias("_n"))
    )
    g_sa, g_st, g_std, g_avg = (gid(s) for s in sets)
    num = (F.when(kind == g_sa, F.col("_pts_strict"))
           .when(kind == g_st, F.col("_m_strict").cast("double"))
           .when(kind == g_std, F.col("_m").cast("double"))
           .otherwise(F.col("_pts")))
    den = (F.when(kind == g_sa, F.col("_pp_strict"))
           .when(kind.isin(g_st, g_std), F.col("_n").cast("double"))
           .otherwise(F.col("_pp")))
    row_kind = (F.when(kind == g_sa, F.lit("student_assessment"))
                .when(kind == g_st, F.lit("student_total"))
                .when(kind == g_std, F.lit("standard_total"))
                .when(kind == g_avg, F.lit("assessment_average")))
    margins = agg.select(
        row_kind.alias("row_kind"), *cols, num.alias("points"), den.alias("points_possible"),
        pct(num, den).alias("percent_correct"),
    )
    students = margins.where(F.col("row_kind") == "student_total").select(
        "schoolid", F.col("points").cast("long").alias("n_mastered"),
        F.col("points_possible").cast("long").alias("n_rows"))
    corner = overall_mastery(students).select(
        F.lit("overall").alias("row_kind"), "schoolid",
        *[F.lit(None).cast(t).alias(c) for c, t in (("student_number", "bigint"),
                                                   ("local_assessment_id", "string"),
                                                   ("assm_name", "string"),
                                                   ("custom_code", "string"))],
        F.col("n_mastered").cast("double").alias("points"),
        F.col("n_rows").cast("double").alias("points_possible"),
        F.col("pct").alias("percent_correct"),
    )
    return margins.unionByName(corner)


def margin_labels(margins: DataFrame) -> DataFrame:
    """Tile labels: '67% (2/3)' for per-student and per-standard totals,
    '77% Avg' for averages and the corner."""
    avg = F.col("row_kind").isin("assessment_average", "overall")
    label = F.when(avg, average_label(F.col("percent_correct"))).otherwise(
        ratio_label(F.col("percent_correct"), F.col("points"), F.col("points_possible")))
    return margins.withColumn("label", label)
