"""Streaming jobs stopped and restarted part-way end with the same tables as
the batch jobs over the same rows. The results table is split into three files
that land one at a time."""

import os
import tempfile

from pyspark.sql import functions as F

from markbook.plans.dataset import joined_results
from markbook.plans.inputs import Tables
from markbook.plans import reports
from markbook.operators import quality, scores
from markbook.operators.selection import report_rows
from markbook.streaming import cohort, ingest, quarantine


def _land(spark, rows, landing, i):
    rows.write.mode("overwrite").parquet(os.path.join(landing, f"part{i}"))
    # Move the part file up as its own result file, as an export would land it.
    part_dir = os.path.join(landing, f"part{i}")
    name = [f for f in os.listdir(part_dir) if f.endswith(".parquet")][0]
    os.rename(os.path.join(part_dir, name),
              os.path.join(landing, f"assessment_results_by_standard_{i}.parquet"))


def test_ingest_and_cohort_survive_restarts(spark, tiny):
    t = Tables(spark, tiny)
    chunks = t.results.randomSplit([1.0, 1.0, 1.0], seed=7)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    for i, chunk in enumerate(chunks[:2]):
        _land(spark, chunk, landing, i)
    # First run sees two files, stops; the third file lands; a restart resumes.
    ingest.start_ingest(spark, landing, t.assessments, out).awaitTermination()
    cohort.start_cohort(spark, landing, t.assessments, t.roster, out + "/c").awaitTermination()
    quarantine.start_quarantine(spark, landing, t.assessments, t.roster,
                                out + "/q").awaitTermination()
    _land(spark, chunks[2], landing, 2)
    ingest.start_ingest(spark, landing, t.assessments, out).awaitTermination()
    ingest.start_ingest(spark, landing, t.assessments, out).awaitTermination()
    cohort.start_cohort(spark, landing, t.assessments, t.roster, out + "/c").awaitTermination()
    quarantine.start_quarantine(spark, landing, t.assessments, t.roster,
                                out + "/q").awaitTermination()

    everything = spark.read.parquet(*[os.path.join(landing, f) for f in os.listdir(landing)
                                      if f.endswith(".parquet")])
    want = joined_results(everything, t.assessments)
    got = ingest.stored_results(spark, out, want)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0

    live = cohort.current_mastery(spark, out + "/c")
    batch = scores.mastery_rollup(scores.student_standard_scores(
        report_rows(everything, t.assessments, t.roster)))
    assert live.exceptAll(batch).count() == 0 and batch.exceptAll(live).count() == 0

    tagged = quality.tag_results(everything, t.assessments, t.roster)
    q = quarantine.quarantined(spark, out + "/q")
    bad = tagged.where(F.col("reason").isNotNull())
    assert q.exceptAll(bad).count() == 0 and bad.exceptAll(q).count() == 0


def test_streaming_queries_equal_batch(spark, tiny):
    got = cohort.streaming_cohort_mastery(spark, tiny)
    want = reports.cohort_mastery(spark, tiny)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_backlog_of_small_files_is_one_batch(spark, tiny):
    t = Tables(spark, tiny)
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    for i, chunk in enumerate(t.results.randomSplit([1.0] * 3, seed=7)):
        _land(spark, chunk, landing, i)
    runs = [ingest.start_ingest(spark, landing, t.assessments, out + "/i"),
            cohort.start_cohort(spark, landing, t.assessments, t.roster, out + "/c"),
            quarantine.start_quarantine(spark, landing, t.assessments, t.roster, out + "/q")]
    for run in runs:
        run.awaitTermination()
    for rows in ("i/results", "c/partials", "q/rows"):
        assert [f for f in os.listdir(f"{out}/{rows}") if f.startswith("batch=")] == ["batch=0"]
    # Partial sums carry short keys, not the texts of names and standards.
    assert "string" not in dict(spark.read.parquet(f"{out}/c/partials").dtypes).values()
    landed = spark.read.parquet(f"{landing}/*.parquet").count()
    assert quarantine.clean(spark, out + "/q").count() + quarantine.quarantined(spark, out + "/q").count() == landed
