"""District summaries built on the scored rows: subject summaries,
participation, unit-versus-weekly growth, hardest standards, band
distributions, year-over-year mastery and intervention lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions import collapse_space, pct, strict_sum, whole_number
from markbook.operators import ordering, scores
from markbook.operators.selection import LABEL_KEYS, decode_assessments

YEAR_KEYS = (*LABEL_KEYS, "custom_code", "assm_subj", "assm_grade", "academic_year")


def student_standard_by_year(rows: DataFrame) -> DataFrame:
    """Student-standard scores of conforming codes, split by school year.

    Subject and grade follow from the assessment name; the year does not, so
    it is added to the key rather than pooling one name across years.
    """
    conforming = rows.where(F.col("assm_type").isNotNull())
    return scores.student_standard_scores(conforming, keys=YEAR_KEYS)


def school_subject_summary(student_scores: DataFrame) -> DataFrame:
    ok = F.col("points").isNotNull() & F.col("points_possible").isNotNull()
    return (student_scores.groupBy("schoolid", "assm_subj", "academic_year")
            .agg(F.count_distinct("student_number").alias("n_students"),
                 F.sum(F.when(ok, F.col("points"))).alias("_p"),
                 F.sum(F.when(ok, F.col("points_possible"))).alias("_pp"),
                 F.count_if(F.col("is_mastered")).alias("_m"),
                 F.count("is_mastered").alias("_mn"))
            .select("schoolid", "assm_subj", "academic_year", "n_students",
                    pct(F.col("_p"), F.col("_pp")).alias("avg_score"),
                    F.try_divide(F.col("_m").cast("double"), F.col("_mn")).alias("share_mastered")))


def assessment_participation(results: DataFrame, assessments: DataFrame, roster: DataFrame
                             ) -> DataFrame:
    """Enrolled students of the tested grade who took each conforming assessment,
    over all enrolled students of that school and grade."""
    taken = (results.select("assessment_id",
                            whole_number(F.col("local_student_id")).alias("student_number"))
             .where(F.col("student_number").isNotNull()).distinct())
    grades = (decode_assessments(assessments).where(F.col("local_id_conforms"))
              .select("assessment_id", F.col("assm_grade").cast("int").alias("grade_level")))
    enrolled = roster.where(F.col("enroll_status") == 0).select(
        "student_number", "schoolid", "grade_level")
    tested = (taken.join(grades, "assessment_id").join(enrolled, ["student_number", "grade_level"])
              .groupBy("schoolid", "assessment_id", "grade_level")
              .agg(F.count_distinct("student_number").alias("n_tested")))
    sizes = enrolled.groupBy("schoolid", "grade_level").agg(
        F.count_distinct("student_number").alias("n_enrolled"))
    return (tested.join(sizes, ["schoolid", "grade_level"], "left")
            .where(F.col("n_tested") > 0)
            .select("schoolid", "assessment_id", "n_tested",
                    F.coalesce(F.col("n_enrolled"), F.lit(0)).cast("long").alias("n_enrolled"),
                    F.try_divide(F.col("n_tested").cast("double"), F.col("n_enrolled"))
                    .alias("rate")))


def unit_vs_weekly_growth(rows: DataFrame) -> DataFrame:
    """Pooled weekly (FSA) score against the unit test score, per student and unit."""
    typed = rows.where(F.col("assm_type").isin("FSA", "Unit"))

    def pooled(kind: str) -> F.Column:
        def only(c: str) -> F.Column:
            return F.when(F.col("assm_type") == kind, F.col(c))
        n = F.count_if(F.col("assm_type") == kind)
        ok = F.count(only("points")) == n
        return F.when((n > 0) & ok, pct(F.sum(only("points")), F.sum(only("points_possible"))))

    return (typed.groupBy("student_number", "assm_subj", "assm_unit")
            .agg(pooled("FSA").alias("fsa_score"), pooled("Unit").alias("unit_score"))
            .withColumn("gain", F.col("unit_score") - F.col("fsa_score")))


def hardest_standards(results: DataFrame, assessments: DataFrame, top: int = 10) -> DataFrame:
    """The `top` standards with the lowest pooled score per subject and grade.

    The window ranks aggregated standards, a table sized by the curriculum.
    """
    scored = results.where((F.col("points_possible") > 0) & F.col("points").isNotNull())
    dec = decode_assessments(assessments).where(F.col("local_id_conforms")).select(
        "assessment_id", "assm_subj", "assm_grade")
    per_std = (scored.join(dec, "assessment_id")
               .groupBy("assm_subj", "assm_grade", "custom_code")
               .agg(pct(F.sum("points"), F.sum("points_possible")).alias("score"),
                    F.count(F.lit(1)).alias("n_rows")))
    w = Window.partitionBy("assm_subj", "assm_grade").orderBy(
        F.col("score").asc_nulls_last(), F.col("custom_code").asc())
    return (per_std.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top))


def band_distribution(banded: DataFrame) -> DataFrame:
    """Student-standard scores per band, and their share of the assessment's scores."""
    counts = banded.groupBy("schoolid", "assm_name", "band").agg(F.count(F.lit(1)).alias("n"))
    # At most six bands per school and name: the window holds a handful of rows.
    w = Window.partitionBy("schoolid", "assm_name")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def year_over_year(student_scores: DataFrame) -> DataFrame:
    keys = ["assm_subj", "assm_grade", "custom_code"]
    per_year = (student_scores.where(F.col("academic_year").isNotNull())
                .groupBy(*keys, "academic_year")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("is_mastered")).alias("n_mastered"))
                .withColumn("share", F.col("n_mastered") / F.col("n")))
    # One row per standard and year: the window holds a standard's years.
    year_before = Window.partitionBy(*keys).orderBy("academic_year").rangeBetween(-1, -1)
    return per_year.select(*keys, "academic_year", "n", "n_mastered", "share",
                           (F.col("share") - F.max("share").over(year_before)).alias("change"))


def students_needing_support(latest: DataFrame, roster: DataFrame, below: float = 60.0
                             ) -> DataFrame:
    """Enrolled students whose best latest-week score is below `below`."""
    best = latest.groupBy("schoolid", "student_number").agg(
        F.max("percent_correct").alias("latest_score"))
    enrolled = roster.where(F.col("enroll_status") == 0).select(
        "schoolid", "student_number", "home_room", "lastfirst")
    return (best.where(F.col("latest_score") < below)
            .join(enrolled, ["schoolid", "student_number"])
            .select("schoolid", "student_number", "home_room", "lastfirst", "latest_score"))


def standards_catalog(results: DataFrame) -> DataFrame:
    """Distinct standards with row counts and their axis order (code as binary
    text, then description with NULL last), numbered without a global window."""
    from markbook.operators.sequence import number_rows

    cat = (results.groupBy("custom_code",
                           collapse_space(F.col("description")).alias("standard_description"))
           .agg(F.count(F.lit(1)).alias("n_rows")))
    out = number_rows(cat, [F.col("custom_code").asc(),
                            F.col("standard_description").asc_nulls_last()],
                      out="standard_order")
    return out.withColumn("standard_order", F.col("standard_order").cast("int"))


def latest_with_week(rows: DataFrame) -> DataFrame:
    """Students' latest-week assessment scores (see `ordering.latest_assessment`)."""
    keys = ["schoolid", "student_number", "local_assessment_id", "assm_name", "week_number"]
    a = (rows.groupBy(*keys)
         .agg(strict_sum(F.col("points")).alias("points"),
              strict_sum(F.col("points_possible")).alias("points_possible"))
         .withColumn("percent_correct", pct(F.col("points"), F.col("points_possible"))))
    return ordering.latest_assessment(a)
