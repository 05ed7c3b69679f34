"""Models recover structure planted in made-up data."""

import math

from pyspark.sql import functions as F

from markbook.operators import models


def _responses(spark):
    # Made-up test data: 80 students and 8 standards, every student answers every
    # standard; success when ability beats difficulty plus a fixed wobble.
    rows = []
    for s in range(80):
        ability = (s % 20) / 4.0 - 2.5
        for j in range(8):
            difficulty = j / 2.0 - 1.75
            wobble = math.sin(s * 7.1 + j * 3.3) * 1.2
            rows.append((s, f"S{j}", int(ability + wobble > difficulty)))
    return spark.createDataFrame(rows, "student long, item string, x int"), rows


def test_rasch_orders_standards_by_difficulty(spark):
    df, rows = _responses(spark)
    persons, items = models.fit_rasch(df)
    got = {r.item: r.measure for r in items.collect()}
    assert abs(sum(got.values())) < 1e-6
    success = {f"S{j}": sum(x for _, i, x in rows if i == f"S{j}") for j in range(8)}
    by_success = sorted(success, key=lambda k: -success[k])
    by_measure = sorted(got, key=lambda k: got[k])
    assert by_success == by_measure
    p = {r.student: r.measure for r in persons.collect()}
    raw = {s: sum(x for st, _, x in rows if st == s) for s in range(80)}
    for a in range(80):
        for b in range(80):
            if raw[a] > raw[b]:
                assert p[a] > p[b]


def test_rasch_solves_the_likelihood_equations(spark):
    # At the fitted measures, every student and standard short of all-or-nothing
    # mastery expects exactly the score it observed.
    df, rows = _responses(spark)
    persons, items = models.fit_rasch(df, max_iter=40, tol=1e-3)
    theta = {r.student: r.measure for r in persons.collect()}
    b = {r.item: r.measure for r in items.collect()}

    def p(s, i):
        return 1.0 / (1.0 + math.exp(b[i] - theta[s]))

    for s in theta:
        mine = [(i, x) for st, i, x in rows if st == s]
        raw = sum(x for _, x in mine)
        if 0 < raw < len(mine):
            assert abs(sum(p(s, i) for i, _ in mine) - raw) < 0.05
    for i in b:
        mine = [(st, x) for st, it, x in rows if it == i]
        raw = sum(x for _, x in mine)
        if 0 < raw < len(mine):
            assert abs(sum(p(st, i) for st, _ in mine) - raw) < 0.05


def test_kmeans_separates_two_groups(spark):
    # Made-up profiles: one half masters the first four standards, the other the last four.
    rows = [("5", "math", s, f"S{j}", 1.0 if (j < 4) == (s < 30) else 0.0)
            for s in range(60) for j in range(8)]
    df = spark.createDataFrame(rows, "assm_grade string, assm_subj string, student long, "
                                     "standard string, value double")
    out = models.kmeans_profiles(df, ["assm_grade", "assm_subj"], k=2).collect()
    first = {r.cluster for r in out if r.student < 30}
    second = {r.cluster for r in out if r.student >= 30}
    assert len(first) == 1 and len(second) == 1 and first != second


def test_trend_recovers_a_line(spark):
    rows = [(1, 2016, "A", w, 0.2 + 0.05 * w, 10) for w in range(6)]
    df = spark.createDataFrame(rows, "schoolid int, academic_year int, custom_code string, "
                                     "week_index int, share double, n_students long")
    r = models.mastery_trend(df).first()
    assert abs(r.slope - 0.05) < 1e-9 and r.forecast_week == 6
    assert abs(r.forecast_share - 0.5) < 1e-9


def test_kmeans_ignores_untested_standards(spark):
    # Made-up profiles: one half masters the first four standards, the other the last four.
    # Every third student was tested on half of the standards only.
    rows = [("5", "math", s, f"S{j}", 1.0 if (j < 4) == (s < 30) else 0.0)
            for s in range(60) for j in range(8) if s % 3 or j % 2]
    df = spark.createDataFrame(rows, "assm_grade string, assm_subj string, student long, "
                                     "standard string, value double")
    out = models.kmeans_profiles(df, ["assm_grade", "assm_subj"], k=2).collect()
    assert len(out) == 60 and all(r.converged and r.distance == 0 for r in out)
    assert len({(r.student < 30, r.cluster) for r in out}) == 2


def test_fit_tells_when_it_stopped_early(spark):
    df, _ = _responses(spark)
    assert not models.fit_rasch(df, max_iter=1, tol=1e-6)[1].first().converged
    assert models.fit_rasch(df)[1].first().converged


def test_weeks_outside_the_school_year_do_not_count(spark):
    rows = spark.sql("""select 1 as schoolid, 2016 as academic_year, 'A' as custom_code, 5L as student_number,
        date(day) as administered_date, 9d as points, 10d as points_possible
        from values ('2015-08-01'), ('2015-08-09'), ('2016-07-31'), ('2016-08-01'), ('2015-07-31'), (null) as t(day)""")
    assert sorted(r.week_index for r in models.weekly_mastery_share(rows).collect()) == [0, 1, 52]


def _unit_rows(spark, values):
    return spark.createDataFrame(values, """student_number long, academic_year int, assm_grade string,
        assm_subj string, assm_unit string, assm_type string, week_number int, points double, points_possible double""")


def test_unit_features_keep_years_and_grades_apart(spark):
    # Made-up scores: one unit in two years, a last week without points, and a missing grade.
    got = {(r.academic_year, r.assm_grade): r for r in models.unit_test_features(_unit_rows(spark, [
        (1, 2015, "4", "math", "u1", "FSA", 1, 5.0, 10.0), (1, 2015, "4", "math", "u1", "Unit", 99, 9.0, 10.0),
        (1, 2016, "5", "math", "u1", "FSA", 1, 7.0, 10.0), (1, 2016, "5", "math", "u1", "FSA", 2, None, 10.0),
        (1, 2016, None, "math", "u1", "FSA", 1, 8.0, 10.0), (1, 2016, None, "math", "u1", "Unit", 99, 2.0, 10.0),
    ])).collect()}
    assert {k: (r.fsa_score, r.n_weeks, r.last_week_score, r.unit_mastered) for k, r in got.items()} == {
        (2015, "4"): (50.0, 1, 50.0, True), (2016, "5"): (70.0, 1, 70.0, None), (2016, None): (80.0, 1, 80.0, False)}


def test_unit_prediction_learns_what_the_majority_does_not_tell(spark):
    # Made-up scores: the unit test goes as the weeks did; 60 of 100 students master it.
    rows = [(s, 2016, "5", "math", "u1", kind, week, (9.0 if s % 5 < 3 else 4.0) + (s + week) % 2, 10.0)
            for s in range(200) for kind, week in (("FSA", 1), ("FSA", 2), ("Unit", 99))]
    out = models.predict_unit_mastery(models.unit_test_features(_unit_rows(spark, rows))).where("in_holdout").collect()
    assert len(out) > 20 and all(r.predicted_mastery == r.unit_mastered == (r.student_number % 5 < 3) for r in out)


def test_unit_prediction_beats_majority(spark, odd):
    from markbook.plans import modelling

    out = modelling.predict_unit_mastery(spark, odd).where(
        F.col("in_holdout") & F.col("unit_mastered").isNotNull())
    rows = out.select("predicted_mastery", "unit_mastered").collect()
    assert len(rows) > 20
    accuracy = sum(r.predicted_mastery == r.unit_mastered for r in rows) / len(rows)
    majority = max(sum(r.unit_mastered for r in rows), sum(not r.unit_mastered for r in rows))
    assert accuracy >= majority / len(rows)


def test_kmeans_stores_students_once(spark):
    # Made-up profiles. Each iteration reads the packed students; none writes a table of them.
    from pathlib import Path

    from markbook.session import job_dir

    runs = Path(job_dir(spark, "kmeans").removeprefix("file:"))
    earlier = set(runs.glob("*"))
    rows = [("5", "math", s, f"S{j}", float((s * j) % 3 == 0)) for s in range(60) for j in range(8) if (s + j) % 4]
    df = spark.createDataFrame(rows, "assm_grade string, assm_subj string, student long, standard string, value double")
    assert models.kmeans_profiles(df, ["assm_grade", "assm_subj"]).count() == 60
    (run,) = set(runs.glob("*")) - earlier
    assert {p.name for p in run.iterdir()} == {"x", "places", "students"}


def test_unit_features_take_one_pass(spark):
    rows = _unit_rows(spark, [(1, 2016, "5", "math", "u1", "FSA", 1, 7.0, 10.0)])
    assert models.unit_test_features(rows)._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_rasch_stores_responses_once(spark):
    # An iteration reads the packed students; none writes a table of estimates.
    from pathlib import Path

    from markbook.session import job_dir

    runs = Path(job_dir(spark, "rasch").removeprefix("file:"))
    earlier = set(runs.glob("*"))
    models.fit_rasch(_responses(spark)[0], max_iter=3)
    (run,) = set(runs.glob("*")) - earlier
    assert {p.name for p in run.iterdir()} == {"responses", "items", "students"}
