"""Report rows are grouped by short keys; the texts behind them return whole."""

from markbook.operators import scores
from markbook.operators.selection import LABEL_KEYS, report_rows, standard_labels, with_labels


def _tables(spark):
    # Made-up results: one standard written with different spaces, and one without a description.
    results = spark.createDataFrame(
        [(1, "7", "A.1", text, 4.0, 5.0, 80.0, True) for text in ("Add  numbers", "Add numbers ", None)],
        """assessment_id long, local_student_id string, custom_code string, description string, points double,
        points_possible double, percent_correct double, mastered boolean""")
    assessments = spark.sql("""select 1L as assessment_id, '7.math.u1.w2.kabc' as local_assessment_id,
        'Quiz' as description, '2016-01-20' as administered_at, 2016 as academic_year""")
    roster = spark.sql("""select 7L as student_number, 1 as schoolid, 'Doe, Jo' as lastfirst, 7 as grade_level,
        'Room 1' as home_room, 0 as enroll_status""")
    return results, assessments, roster


def test_keys_group_as_the_texts_do(spark):
    tables = _tables(spark)
    rows = report_rows(*tables)
    keyed = with_labels(scores.student_standard_scores(rows, keys=LABEL_KEYS), standard_labels(*tables[:2]))
    want = scores.student_standard_scores(rows)
    assert want.count() == 2
    assert sorted(keyed.select(want.columns).collect(), key=str) == sorted(want.collect(), key=str)


def test_scores_by_key_carry_no_descriptions(spark):
    keyed = scores.student_standard_scores(report_rows(*_tables(spark)), keys=LABEL_KEYS)
    assert "standard_description" not in keyed._jdf.queryExecution().optimizedPlan().toString()
