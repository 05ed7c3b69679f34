"""Approximate aggregates stay within their stated error of exact answers."""

from pyspark.sql import functions as F

from markbook.operators import approx
from markbook.plans import stewardship
from markbook.plans.inputs import Tables


def test_students_per_assessment(spark, tiny):
    got = {r.assessment_id: r.n_students
           for r in stewardship.approx_students_per_assessment(spark, tiny).collect()}
    exact = {r.assessment_id: r.n for r in Tables(spark, tiny).results.groupBy("assessment_id")
             .agg(F.count_distinct("local_student_id").alias("n")).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (0 if n <= 100 else 0.06 * n)


def test_students_per_assessment_counts_texts_and_no_nulls(spark):
    # Made-up rows: assessment 1 has 50 students thrice, 2 only NULL, 3 has 20,000.
    rows = spark.range(150).selectExpr("1L as assessment_id", "string(id % 50) as local_student_id").union(
        spark.sql("select 2L, cast(null as string)")).union(
        spark.sql("select 1L, '007'")).union(spark.range(20_000).selectExpr("3L", "string(id)"))
    got = {r.assessment_id: r.n_students for r in approx.students_per_assessment(rows).collect()}
    assert got[1] == 51 and got[2] == 0 and abs(got[3] - 20_000) <= 1_200


def test_frequent_standards(spark, tiny):
    r = Tables(spark, tiny).results
    total = r.count()
    exact = {x.custom_code: x["count"] for x in r.groupBy("custom_code").count().collect()}
    got = {x.custom_code: x.est_rows
           for x in stewardship.approx_frequent_standards(spark, tiny).collect()}
    assert {c for c, n in exact.items() if n >= 0.01 * total} <= set(got)
    for c, est in got.items():
        assert exact[c] >= 0.009 * total
        assert abs(est - exact[c]) <= 0.001 * total


def test_score_quantiles(spark):
    # Made-up scores: 0 to 100 in one group, a single score in another, none in a third.
    rows = spark.range(101).selectExpr("'a' as g", "double(id) as percent_correct").union(
        spark.sql("select * from values ('b', 7d), ('c', cast(null as double))"))
    got = {r.g: (r.q25, r.q50, r.q75) for r in approx.score_quantiles(rows, ["g"]).collect()}
    assert got == {"a": (25.0, 50.0, 75.0), "b": (7.0, 7.0, 7.0)}
