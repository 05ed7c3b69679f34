"""Current mastery, reliability, growth, subgroups, prerequisites and the effect of corrections, with values worked out by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from markbook.operators.corrections import latest_corrections, merge_results
from markbook.plans.inputs import Tables
from markbook.plans.stewardship import grid_standard_captions
from markbook.plans.upsert import cohort_changes, corrections_impact
from markbook.session import job_dir

SCORED = ("student_number bigint, assessment_id bigint, custom_code string, points double, points_possible double, "
          "assm_subj string, local_id_conforms boolean, administered_date date")


@pytest.fixture(scope="module")
def scored(spark):
    def make(*rows):
        return spark.createDataFrame([(s, a, c, p, 10.0, "math", True, d and date(2016, 1, d)) for s, a, c, p, d in rows], SCORED)
    return make


def test_captions_wrap_whole_words(spark, tmp_path):
    rows = [("8.EE.3", "Solve linear  equations with precision."), ("8.EE.3", None), ("8.EE.3", " "), ("X", "Incomprehensibilities of it")]
    (spark.createDataFrame(rows, "custom_code string, description string")
     .select(F.lit(1).alias("assessment_id"), F.lit("1").alias("local_student_id"), "custom_code", "description",
             F.lit(1.0).alias("points"), F.lit(1.0).alias("points_possible"))
     .write.parquet(f"{tmp_path}/assessment_results_by_standard.parquet"))
    assert {r["caption"] for r in grid_standard_captions(spark, str(tmp_path)).collect()} == {
        "Solve linear\nequations\nwith\nprecision.\n(8.EE.3)", "NA\n(8.EE.3)", "\n(8.EE.3)", "Incomprehensibilities\nof it\n(X)"}


def test_corrections_change_only_what_they_touch(spark, odd):
    t = Tables(spark, odd)
    batch = latest_corrections(spark.read.parquet(f"{odd}/results_corrections.parquet"))
    changes = corrections_impact(spark, odd)
    keys = [c for c in changes.columns if not c.startswith(("old_", "new_"))]
    values = ["n_stus", "n_mastered", "pct_mastered", "avg_score"]

    # The whole cohort tables before and after, compared row by row.
    from markbook.plans.reports import cohort_mastery
    merged = merge_results(t.results, batch)
    after = spark.read.parquet(f"{job_dir(spark, 'corrections_impact', odd)}/cohort_report")
    old, new = ({tuple(r[k] for k in keys): tuple(r[v] for v in values) for r in df.collect()} for df in (cohort_mastery(spark, odd), after))

    def differs(a, b):
        if a is None or b is None or a[:3] != b[:3] or (a[3] is None) != (b[3] is None):
            return True
        return a[3] is not None and abs(a[3] - b[3]) > 1e-9

    none = (None,) * 4
    expected = {k: (old.get(k, none), new.get(k, none)) for k in old.keys() | new.keys() if differs(old.get(k), new.get(k))}
    found = {tuple(r[k] for k in keys): tuple(tuple(r[f"{side}_{v}"] for v in values) for side in ("old", "new"))
             for r in changes.collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    for key, sides in found.items():
        for got, want in zip(sides, expected[key], strict=True):
            assert got[:3] == want[:3] and got[3] == (None if want[3] is None else pytest.approx(want[3]))
    assert cohort_changes(merged, batch, t.assessments, t.roster).count() == 0
