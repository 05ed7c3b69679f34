"""Hand-traced cases: code decoding, the cohort report, the grid margins and ranks."""

import pytest
from golden import PREDICATES, tables
from pyspark.sql import functions as F

from markbook.functions.codes import decoded_columns
from markbook.operators import scores
from markbook.operators.selection import report_rows
from markbook.plans import reports

W = "\n"
CODE_CASES = [
    # input, type, grade, subj, unit, week, school, name
    (" 8.Math.U1.W1.KAAA", "FSA", "8", "math", "u1", "w1", "kaaa",
     f"8 Math Unit 1, Week 1{W}Type: FSA"),
    ("8.MATH.U1.KAAA", "Unit", "8", "math", "u1", "99", "kaaa", f"8 Math Unit 1{W}Type: Unit"),
    ("5.ela.u12.w10.abc", "FSA", "5", "ela", "u12", "w10", "abc",
     f"5 Ela Unit 12, Week 10{W}Type: FSA"),
    ("6.m.u3.abc", "Unit", "6", "m", "u3", "99", "abc", f"6 m Unit 3{W}Type: Unit"),
    ("10.math.u1.w2.abc", None, "1", "math", "u1", "w2", "abc", None),
    ("K.math.u1.abc", None, None, "k", "u1", None, "abc", None),
    ("Pop Quiz", None, None, "pop", None, None, "quiz", None),
    ("\t6.Math.U2.W3.kzz \t", "FSA", "6", "math", "u2", "w3", "kzz",
     f"6 Math Unit 2, Week 3{W}Type: FSA"),
    (None, None, None, None, None, None, None, None),
]
FIELDS = ["assm_type", "assm_grade", "assm_subj", "assm_unit", "assm_week", "assm_school",
          "assm_name"]


@pytest.mark.parametrize("single_digit", [False, True])
def test_code_cases(spark, single_digit):
    df = spark.createDataFrame([(c[0],) for c in CODE_CASES], "code string")
    cols = decoded_columns(F.col("code"), single_digit)
    got = df.select("code", *[cols[f].alias(f) for f in FIELDS],
                    cols["local_id_conforms"].alias("ok")).collect()
    for case, row in zip(CODE_CASES, got):
        want = list(case[1:])
        if single_digit and case[0] == "5.ela.u12.w10.abc":
            # One digit only: week 10 merges into week 1.
            want = ["FSA", "5", "ela", "u1", "w1", "abc", f"5 Ela Unit 1, Week 1{W}Type: FSA"]
        assert [row[f] for f in FIELDS] == want, case[0]
        assert row["ok"] == (want[0] is not None)


def _rows(spark):
    results, assessments, roster = tables(spark)
    return report_rows(results, assessments, roster, PREDICATES)


def test_cohort_report(spark):
    rows = _rows(spark)
    got = {(r.assm_week, r.custom_code): r for r in reports.cohort_report_from(rows).collect()}
    assert len(got) == 3
    wa, wb, ua = got[("w1", "A")], got[("w1", "B")], got[("99", "A")]
    assert (wa.n_stus, wa.n_mastered, wa.pct_mastered, wa.avg_score, wa.band) == (
        3, 2, 67.0, 80.0, "[60,70)")
    assert (wb.n_stus, wb.n_mastered, wb.pct_mastered, wb.avg_score, wb.band) == (
        3, 1, 33.0, 75.0, "[0,60)")
    assert (ua.n_stus, ua.n_mastered, ua.pct_mastered, ua.avg_score, ua.band) == (
        2, 1, 50.0, 64.0, "[0,60)")
    assert wa.label == "67% mastered\n80% average"
    assert wa.fill_color == "#ffbf42" and wb.fill_color == "#ff001a"
    assert (wa.assm_order, ua.assm_order) == (1, 2)
    assert wa.caption == "A\nStandard A"


def test_grid_margins(spark):
    margins = scores.margin_labels(scores.grid_margins(_rows(spark)))
    rows = margins.collect()
    by_kind = {}
    for r in rows:
        by_kind.setdefault(r.row_kind, []).append(r)
    assert {k: len(v) for k, v in by_kind.items()} == {
        "student_assessment": 5, "student_total": 3, "standard_total": 3,
        "assessment_average": 2, "overall": 1}
    sa = {(r.student_number, r.local_assessment_id): r.label
          for r in by_kind["student_assessment"]}
    assert sa[(1, "8.math.u1.w1.kaaa")] == "69% (9/13)"
    assert sa[(2, "8.math.u1.w1.kaaa")] == "69% (9/13)"
    assert sa[(3, "8.math.u1.w1.kaaa")] == "92% (12/13)"
    assert sa[(1, "8.math.u1.kaaa")] == "90% (9/10)"
    assert sa[(2, "8.math.u1.kaaa")] == "57% (23/40)"
    st = {r.student_number: r.label for r in by_kind["student_total"]}
    assert st == {1: "67% (2/3)", 2: "33% (1/3)", 3: "100% (2/2)"}
    std = {(r.assm_name, r.custom_code): r.label for r in by_kind["standard_total"]}
    week1, unit = "8 Math Unit 1, Week 1\nType: FSA", "8 Math Unit 1\nType: Unit"
    assert std == {(week1, "A"): "67% (2/3)", (week1, "B"): "67% (2/3)",
                   (unit, "A"): "50% (1/2)"}
    avg = sorted(r.label for r in by_kind["assessment_average"])
    assert avg == ["64% Avg", "77% Avg"]
    assert by_kind["overall"][0].label == "62% Avg"


def _schools(spark):
    return spark.createDataFrame([(4, "Oak School", None)],
                                 "schoolid int, school_name string, school_initials string")
