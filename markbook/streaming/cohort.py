"""Live cohort mastery: per school, assessment and standard, kept current as
results stream in.

Mastery is a two-level aggregate (pooled score per student and standard, then
the share of students at mastery), which a single streaming aggregation cannot
express. Each micro-batch is therefore reduced to partial sums per student and
standard (points, possible points, and how many of each were NULL) and stored
idempotently. The current report merges the partial sums, which is exact for
the NULL-strict pooled score, then rolls them up as the batch report does.
The partial store holds one row per student, standard and batch, far fewer
than the result rows. It has short keys in place of names and descriptions; each
batch stores the texts behind its keys beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from markbook.functions import is_mastered, pct
from markbook.operators import scores
from markbook.operators.selection import (LABEL_KEYS, NAME, STANDARD, assessment_texts, report_rows,
                                          standard_texts, with_labels)
from markbook.plans.inputs import Tables
from markbook.streaming.common import (read_batches, results_stream, run_to_end, stream_dir,
                                       write_batch)

PARTIALS = "partials"
STANDARDS = "standards"
NAMES = "names"
KEY = ("schoolid", "student_number", *LABEL_KEYS)
PARTIAL_SCHEMA = StructType(
    [StructField("schoolid", IntegerType()), *[StructField(k, LongType()) for k in KEY[1:]]]
    + [StructField(n, t) for n, t in (("points", DoubleType()), ("possible", DoubleType()),
                                      ("null_points", LongType()), ("null_possible", LongType()))]
)


def _texts_schema(texts: tuple[str, ...], key: str) -> StructType:
    return StructType([*[StructField(c, StringType()) for c in texts], StructField(key, LongType())])


def partial_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(
        F.sum("points").alias("points"), F.sum("points_possible").alias("possible"),
        F.count_if(F.col("points").isNull()).alias("null_points"),
        F.count_if(F.col("points_possible").isNull()).alias("null_possible"))


def cohort_batch(batch: DataFrame, batch_id: int, assessments: DataFrame, roster: DataFrame,
                 out_dir: str) -> None:
    # The texts are written first: partial sums never lack theirs.
    write_batch(standard_texts(batch), f"{out_dir}/{STANDARDS}", batch_id)
    write_batch(assessment_texts(assessments), f"{out_dir}/{NAMES}", batch_id)
    write_batch(partial_sums(report_rows(batch, assessments, roster)), f"{out_dir}/{PARTIALS}",
                batch_id)


def start_cohort(spark: SparkSession, landing_dir: str, assessments: DataFrame,
                 roster: DataFrame, out_dir: str, available_now: bool = True):
    writer = (results_stream(spark, landing_dir).writeStream
              .foreachBatch(lambda df, bid: cohort_batch(df, bid, assessments, roster, out_dir))
              .option("checkpointLocation", f"{out_dir}/_progress"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_mastery(spark: SparkSession, out_dir: str) -> DataFrame:
    """Cohort mastery over everything committed so far."""
    parts = read_batches(spark, f"{out_dir}/{PARTIALS}", PARTIAL_SCHEMA)
    merged = parts.groupBy(*KEY).agg(
        F.when(F.sum("null_points") == 0, F.sum("points")).alias("points"),
        F.when(F.sum("null_possible") == 0, F.sum("possible")).alias("points_possible"))
    student = (merged.withColumn("percent_correct", pct(F.col("points"), F.col("points_possible")))
               .withColumn("is_mastered", is_mastered(F.col("percent_correct"))))
    labels = tuple(read_batches(spark, f"{out_dir}/{table}", _texts_schema(texts, key)).distinct()
                   for table, texts, key in ((NAMES, NAME, LABEL_KEYS[0]), (STANDARDS, STANDARD, LABEL_KEYS[1])))
    rollup = scores.mastery_rollup(student, keys=LABEL_KEYS)
    return with_labels(rollup, labels).select("schoolid", *scores.STANDARD_KEYS, *rollup.columns[3:])


def streaming_cohort_mastery(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = stream_dir(spark, "streaming_cohort_mastery", base_dir)
    run_to_end(start_cohort(spark, base_dir, t.assessments, t.roster, out))
    return current_mastery(spark, out)
