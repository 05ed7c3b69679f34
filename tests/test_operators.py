"""Properties of the operators: distributed numbering equals a window, masking
is repeatable and complete, quality tags follow their order, sources round-trip."""

import pytest
from compare import duck
from pyspark.sql import Window
from pyspark.sql import functions as F

from markbook.functions import collapse_space, parse_date, whole_number, wrap_text
from markbook.operators import masking, quality
from markbook.operators.sequence import number_by_hash, number_rows
from markbook.plans import dataset, masking as masking_job, stewardship
from markbook.plans.inputs import Tables
from markbook.sources import jdbc
from markbook.sources.tables import MissingColumnsError, read_table


@pytest.mark.parametrize("n", [50, 20000])
def test_number_rows_matches_window(spark, n):
    df = spark.range(n).select("id", (F.col("id") % 7).alias("g"),
                               ((F.col("id") * 7919) % 100).alias("score"))
    got = number_rows(df, [F.col("score").desc(), F.col("id").asc()], ["g"], "rn")
    want = df.withColumn("rn", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("score").desc(), "id")))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_number_by_hash_is_dense_and_repeatable(spark):
    df = spark.range(5000).select((F.col("id") % 1234).alias("k"))
    a = number_by_hash(df, "k", F.xxhash64("k"), "n", start=1001)
    rows = a.collect()
    assert sorted(r.n for r in rows) == list(range(1001, 1001 + 1234))
    b = number_by_hash(df.repartition(7), "k", F.xxhash64("k"), "n", start=1001)
    assert a.exceptAll(b).count() == 0


def test_text_functions(spark):
    df = spark.createDataFrame(
        [(" 007 ",), ("7.0",), ("\t12\t",), ("",), (None,), ("x9",), ("99999999999999999999",)],
        "k string")
    got = [r[0] for r in df.select(whole_number(F.col("k"))).collect()]
    assert got == [7, None, 12, None, None, None, None]
    t = spark.createDataFrame([("  Solve\t two   step \n problems  ",), ("clean text",)], "d string")
    assert [r[0] for r in t.select(collapse_space(F.col("d"))).collect()] == [
        "Solve two step problems", "clean text"]
    w = spark.createDataFrame([("Apply skill one to solve longer word problems",)], "d string")
    assert w.select(wrap_text(F.col("d"), 12)).first()[0] == \
        "Apply skill\none to solve\nlonger word\nproblems"


def test_parse_dates(spark):
    df = spark.createDataFrame([("2016-01-05",), ("2016/1/5",), ("20160105",),
                                ("2016-02-30",), ("2016-01-05 08:30:00",), ("01/05/2016",),
                                (" 2016-01-05 ",), (None,)], "s string")
    got = [str(r[0]) if r[0] else None for r in df.select(parse_date(F.col("s"))).collect()]
    assert got == ["2016-01-05", "2016-01-05", "2016-01-05", None, None, None, "2016-01-05",
                   None]


def test_quarantine_reasons(spark, odd):
    t = Tables(spark, odd)
    tagged = quality.tag_results(t.results, t.assessments, t.roster)
    assert tagged.count() == t.results.count()
    rows = {r.reason: r["count"] for r in tagged.groupBy("reason").count().collect()}
    assert set(rows) <= set(quality.REASONS) | {None}
    bad = tagged.where(F.col("reason") == "bad_student_key").where(
        whole_number(F.col("local_student_id")).isNotNull()).count()
    assert bad == 0


def test_dedupe_counts_every_row(spark, odd):
    t = Tables(spark, odd)
    d = quality.dedupe_results(t.results)
    assert d.agg(F.sum("copies")).first()[0] == t.results.count()
    exact = duck(odd, "SELECT count(*) FROM (SELECT DISTINCT * FROM assessment_results_by_standard)")
    assert d.count() == exact.iloc[0, 0]


def test_masking_is_repeatable_and_complete(spark, odd):
    t = Tables(spark, odd)
    ros = masking.enrolled(t.roster)
    a = masking.surrogate_keys(ros, "s1")
    b = masking.surrogate_keys(ros.repartition(5), "s1")
    assert a.exceptAll(b).count() == 0
    nums = sorted(r.new_student_number for r in a.collect())
    assert nums == list(range(1001, 1001 + len(nums)))
    schools = masking.alias_schools(ros, t.alias_pool, "s1").collect()
    suffixes = tuple(" " + s for s in masking.SCHOOL_SUFFIXES)
    prefixes = {next(r.school_name[:-len(s)] for s in suffixes if r.school_name.endswith(s))
                for r in schools}
    assert len(prefixes) == len(schools)
    assert all(len(r.school_initials) == 3 and r.school_initials.isalpha() for r in schools)
    rooms = masking.alias_homerooms(ros, t.alias_pool, "s1").collect()
    assert len({r.new_home_room for r in rooms}) == len(rooms)
    names = masking.alias_students(ros, t.person_names, "s1")
    assert names.count() == ros.count()


def test_masking_pool_too_small_fails(spark, odd):
    t = Tables(spark, odd)
    tiny_pool = t.alias_pool.where(F.col("alias_id") < 3)
    with pytest.raises(Exception, match="too few entries"):
        masking.alias_homerooms(masking.enrolled(t.roster), tiny_pool, "s1").collect()


def test_students_with_results_is_a_semi_join(spark, odd):
    got = stewardship.students_with_results(spark, odd)
    roster = Tables(spark, odd).roster
    assert got.count() <= roster.where("enroll_status = 0").count()
    assert set(got.columns) == set(roster.columns)


def test_missing_required_column_fails(spark, odd):
    r = Tables(spark, odd).roster.drop("schoolid")
    with pytest.raises(MissingColumnsError):
        read_table(spark, r, "roster")


def test_load_roster_lowercases(spark, odd):
    r = Tables(spark, odd).roster
    upper = r.toDF(*[c.upper() for c in r.columns])
    assert dataset.load_roster(spark, upper).columns == r.columns


def test_save_and_reload_round_trip(spark, odd):
    got = dataset.save_and_reload_dataset(spark, odd)
    t = Tables(spark, odd)
    want = dataset.joined_results(t.results, t.assessments)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_saving_twice_leaves_one_copy(spark, tiny):
    dataset.save_and_reload_dataset(spark, tiny)
    again = dataset.save_and_reload_dataset(spark, tiny)
    t = Tables(spark, tiny)
    want = dataset.joined_results(t.results, t.assessments)
    assert again.count() == want.count()
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0


def test_student_aliases_keep_whole_names_and_gender(spark):
    # Made-up pool and roster: accented, hyphenated and apostrophe names.
    pool = spark.createDataFrame(
        [(1, "first", "F", "Zoë-Anne"), (2, "first", "F", "Maëlys"),
         (3, "first", "M", "José Luis"), (4, "first", "M", "Ørjan"),
         (5, "last", None, "García-López"), (6, "last", None, "O'Neill"),
         (7, "last", None, "Nguyễn")],
        "name_id int, kind string, gender string, name string")
    roster = spark.createDataFrame(
        [(i, "x", 1, 5, "r", 0, g, "e") for i, g in
         enumerate(["F", "M", None, "X", "F", "M", "F", None], start=1)],
        "student_number bigint, lastfirst string, schoolid int, grade_level int, "
        "home_room string, enroll_status int, gender string, ethnicity string")
    got = masking.alias_students(roster, pool, "s1").collect()
    again = masking.alias_students(roster, pool, "s1").collect()
    assert sorted(got) == sorted(again) and len(got) == 8
    firsts = {"F": {"Zoë-Anne", "Maëlys"}, "M": {"José Luis", "Ørjan"}}
    every_first = firsts["F"] | firsts["M"]
    gender = {r.student_number: r.gender for r in roster.collect()}
    for r in got:
        assert r.last_name in {"García-López", "O'Neill", "Nguyễn"}
        assert r.first_name in firsts.get(gender[r.student_number], every_first)
        assert r.lastfirst == f"{r.last_name}, {r.first_name}"


def test_jdbc_sources():
    # Host names, users and passwords here are made up for the test.
    s = jdbc.JdbcSource("db.example", "warehouse_db", "reader", "secret", port=1444)
    assert s.url == "jdbc:sqlserver://db.example:1444;databaseName=warehouse_db"
    p = jdbc.JdbcSource("db.example", "site", "reader", "secret", db_type="direct")
    assert p.url == "jdbc:postgresql://db.example:5432/site"
    with pytest.raises(jdbc.UnknownSourceType):
        jdbc.JdbcSource("db.example", "x", "u", "p", db_type="oracle")
    opts = jdbc.partition_options("assessment_id", 10, 5, 0)
    assert opts == {"partitionColumn": "assessment_id", "lowerBound": "10",
                    "upperBound": "10", "numPartitions": "1"}


def test_quarantine_stores_both_tables_and_counts(spark, tmp_path):
    # Made-up rows: two usable, and three with a reason.
    tagged = spark.sql("""select id as assessment_id, if(id < 2, null, if(id = 2, 'missing_points', 'bad_score')) as reason
                          from range(5)""")
    for _ in range(2):  # a rerun replaces the tables
        clean, bad, counts = stewardship.quarantine_tables(tagged, str(tmp_path))
        assert clean.columns == ["assessment_id"] and {r[0] for r in clean.collect()} == {0, 1}
        assert sorted(tuple(r) for r in bad.collect()) == [(2, "missing_points"), (3, "bad_score"), (4, "bad_score")]
        assert {r.reason: r.n_rows for r in counts.collect()} == {None: 2, "missing_points": 1, "bad_score": 2}


def test_dedupe_moves_rows_once(spark):
    from markbook.operators.quality import RESULT_COLUMNS, dedupe_results

    # Made-up results: a copy, and a second score for the same student and standard.
    rows = [(1, "7", "A", "d", 1.0, 2.0, 50.0, False)] * 2 + [(1, "7", "A", "d", 2.0, 2.0, 100.0, True),
                                                              (1, None, "A", "d", 2.0, 2.0, 100.0, True)]
    out = dedupe_results(spark.createDataFrame(rows, "assessment_id long, local_student_id string, custom_code string, "
                                               "description string, points double, points_possible double, "
                                               "percent_correct double, mastered boolean").select(*RESULT_COLUMNS))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r.local_student_id or "", r.points, r.copies, r.conflict) for r in out.collect()) == [
        ("", 2.0, 1, False), ("7", 1.0, 2, True), ("7", 2.0, 1, True)]


def test_storing_results_does_not_move_them(spark, tmp_path):
    from markbook.sources import store

    rows = spark.range(0, 30, 1, 3).selectExpr("id", "2016 as academic_year")
    store.save_dataset(rows, spark.range(1), str(tmp_path))
    assert len(list((tmp_path / "results" / "academic_year=2016").glob("*.parquet"))) == 3
    assert store.read_dataset(spark, str(tmp_path)).results.count() == 30


def test_yearly_change_needs_one_pass(spark):
    from markbook.operators import summaries

    # Made-up scores; 2015 and 2017 have no year before them.
    rows = spark.createDataFrame(
        [("math", None, "A", y, m) for y, m in ((2015, True), (2015, False), (2017, True), (2018, False))],
        "assm_subj string, assm_grade string, custom_code string, academic_year int, is_mastered boolean")
    found = summaries.year_over_year(rows)
    assert {r.academic_year: r.change for r in found.collect()} == {2015: None, 2017: None, 2018: -1.0}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_names_stay_out_of_student_scores(spark, tiny):
    from markbook.plans import reports

    for job in (reports.mastery_by_homeroom, reports.mastery_by_student_over_time):
        plan = job(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
        grouped = [line for line in plan.splitlines() if "Aggregate [" in line and "student_number" in line]
        assert grouped and not any("assm_name" in line for line in grouped)


def test_years_are_written_without_a_sort(spark, tmp_path, monkeypatch):
    from markbook.sources import store

    write, during = store._write, []
    monkeypatch.setattr(store, "_write", lambda *a: (during.append(spark.conf.get(store.OPEN_FILES[0])), write(*a)))
    before = spark.conf.get(store.OPEN_FILES[0])
    rows = spark.createDataFrame([(i, y) for i, y in enumerate((2016, None, 2015, 2016))], "id long, academic_year int")
    store.save_dataset(rows, rows, str(tmp_path))
    assert during == [store.OPEN_FILES[1]] and spark.conf.get(store.OPEN_FILES[0]) == before
    assert sorted(map(tuple, store.read_dataset(spark, str(tmp_path)).results.collect())) == sorted(
        map(tuple, rows.collect()), key=lambda r: r[0])


def test_many_results_are_dealt_out_by_student_once(spark, tiny, monkeypatch):
    from markbook.plans import inputs, reports

    before = reports.mastery_by_student_over_time(spark, tiny).collect()
    monkeypatch.setattr(inputs, "RESULTS_PER_TASK", 100)
    tasks = inputs.Tables(spark, tiny).student_tasks
    assert tasks * 100 >= inputs.Tables(spark, tiny).results.count()
    assert "RepartitionByExpression [student_number" in reports.mastery_by_student_over_time(
        spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, reports.mastery_by_student_over_time(spark, tiny).collect())) == sorted(map(str, before))
    assert reports.student_rows(spark, tiny).rdd.getNumPartitions() == tasks


def test_subject_summary_groups_in_the_tasks_it_is_dealt(spark, tiny, monkeypatch):
    from markbook.plans import inputs, stewardship

    before = stewardship.school_subject_summary(spark, tiny).collect()
    monkeypatch.setattr(inputs, "RESULTS_PER_TASK", 100)
    summary = stewardship.school_subject_summary(spark, tiny)
    assert "RepartitionByExpression [student_number" in summary._jdf.queryExecution().optimizedPlan().toString()
    rounded = lambda rows: sorted(str([round(v, 9) if isinstance(v, float) else v for v in r]) for r in rows)
    assert rounded(summary.collect()) == rounded(before)


def test_profiles_are_grouped_in_the_tasks_they_are_dealt(spark, tiny, monkeypatch):
    from markbook.plans import inputs, modelling

    monkeypatch.setattr(modelling.models, "kmeans_profiles", lambda profiles, *_, **__: profiles)
    before = modelling.student_profile_clusters(spark, tiny).collect()
    monkeypatch.setattr(inputs, "RESULTS_PER_TASK", 100)
    profiles = modelling.student_profile_clusters(spark, tiny)
    assert "RepartitionByExpression [student_number" in profiles._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, profiles.collect())) == sorted(map(str, before))


def test_merging_wide_rows_compares_only_those_near_the_batch(spark, monkeypatch):
    from markbook.operators import corrections

    # Made-up results: keys may repeat or be NULL, and a student may be written with a decimal.
    schema = "assessment_id long, local_student_id string, custom_code string, points double"
    rows = [(i % 7, str(i % 50), "AB"[i % 2], float(i)) for i in range(400)]
    rows += [(None, "3", "A", -1.0), (1, None, "A", -2.0), (1, "x", "A", -3.0), (1, "8.0", None, -4.0)]
    new = [(1, "8.0", "A", 1000.0), (1, "8", "A", 1001.0), (1, "x", "A", 1002.0), (None, "3", "A", 1003.0), (2, "9", "B", 1004.0)]
    results, batch = spark.createDataFrame(rows, schema), spark.createDataFrame(new, schema)
    expected = sorted(map(str, corrections.merge_results(results, batch).select(*results.columns).collect()))
    assert 0 < len(rows) + len(new) - len(expected) < 20

    compared, merge = [], corrections.merge_results
    monkeypatch.setattr(corrections, "merge_results", lambda near, b: (compared.append(near.count()), merge(near, b))[1])
    for places in (corrections.PLACES, 64, 1):
        monkeypatch.setattr(corrections, "PLACES", places)
        assert sorted(map(str, corrections.merge_wide_results(results, batch).collect())) == expected
    assert compared[0] < 30 and compared[2] == len(rows)
