"""A small hand-traced dataset: one school (4) with three students, a weekly
math assessment, a unit test and a pop quiz, plus rows every report must drop.
All names, keys and scores are made up for the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from markbook.sources.tables import ASSESSMENTS, RESULTS, ROSTER, conform

ROSTER_ROWS = [
    (1, "Ash, Ana", 4, 8, "Room 1", 0, "F", "A"),
    (2, "Birch, Bo", 4, 8, "Room 1", 0, "M", "B"),
    (3, "Cedar, Cy", 4, 8, "Room 1", 0, "F", "C"),
    (4, "Dale, Di", 2, 8, "Room 9", 0, "M", "D"),
]
ASSESSMENT_ROWS = [
    (10, " 8.Math.U1.W1.KAAA", "Weekly", "2015-09-04", 2016),
    (11, "8.MATH.U1.KAAA", "Final", "2015-09-25", 2016),
    (12, "Pop Quiz", "Ad hoc", "2015-09-10", 2016),
]
# (student key, assessment, standard, points, possible, stored score, stored flag)
RESULT_ROWS = [
    ("1", 10, "A", 4.0, 5.0, 80.0, True),      # exactly on the threshold
    ("1", 10, "B", 5.0, 8.0, 62.5, False),     # half-even gives 62
    ("2", 10, "A", 3.0, 5.0, 60.0, False),     # band edge
    ("2", 10, "B", 6.0, 8.0, 75.0, True),      # stored flag disagrees with the 80% rule
    ("003", 10, "A", 5.0, 5.0, 100.0, True),   # zero-padded key
    ("003", 10, "B", 7.0, 8.0, 87.5, True),
    ("1", 11, "A", 9.0, 10.0, 90.0, True),
    ("2", 11, "A", 23.0, 40.0, 57.5, False),   # stored 58, recomputed 57
    ("1", 11, "X", 2.0, 0.0, None, None),      # dropped: extra credit
    ("4", 10, "A", 5.0, 5.0, 100.0, True),     # dropped: other school
    ("x9", 10, "A", 5.0, 5.0, 100.0, True),    # dropped: key is not a number
    ("1", 12, "A", 1.0, 5.0, 20.0, False),     # dropped: subject predicate
]
PREDICATES = ("schoolid = 4", "assm_subj = 'math'", "assm_unit = 'u1'")


def tables(spark: SparkSession):
    roster = spark.createDataFrame(ROSTER_ROWS, ROSTER)
    assessments = spark.createDataFrame(ASSESSMENT_ROWS, ASSESSMENTS)
    results = spark.createDataFrame(
        [(a, k, c, f"Standard {c}", p, pp, pc, m) for k, a, c, p, pp, pc, m in RESULT_ROWS],
        conform(spark.createDataFrame([], RESULTS), RESULTS).schema)
    return results, assessments, roster
