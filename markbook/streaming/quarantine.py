"""Streaming quarantine: tag each arriving result row with its first failing
check; usable rows go to the clean table, tagged rows to the quarantine table. One
write fills both, so each row is checked once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from markbook.operators.quality import tag_results
from markbook.plans.inputs import Tables
from markbook.sources.tables import RESULTS
from markbook.streaming.common import (read_batches, results_stream, run_to_end, stream_dir,
                                       write_batch)

ROWS = "rows"
TABLE = "table"
CLEAN = "clean"
QUARANTINE = "quarantine"
QUARANTINE_COLUMNS = ("assessment_id", "local_student_id", "custom_code", "points",
                      "points_possible", "percent_correct", "reason")


def quarantine_batch(batch: DataFrame, batch_id: int, assessments: DataFrame, roster: DataFrame,
                     out_dir: str) -> None:
    table = F.when(F.col("reason").isNull(), CLEAN).otherwise(QUARANTINE)
    write_batch(tag_results(batch, assessments, roster).withColumn(TABLE, table), f"{out_dir}/{ROWS}",
                batch_id, [TABLE])


def start_quarantine(spark: SparkSession, landing_dir: str, assessments: DataFrame,
                     roster: DataFrame, out_dir: str, available_now: bool = True):
    writer = (results_stream(spark, landing_dir).writeStream
              .foreachBatch(lambda df, bid: quarantine_batch(df, bid, assessments, roster,
                                                             out_dir))
              .option("checkpointLocation", f"{out_dir}/_progress"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    schema = StructType(RESULTS.fields + [StructField(c, StringType(), True) for c in ("reason", TABLE)])
    return read_batches(spark, f"{out_dir}/{ROWS}", schema).where(F.col(TABLE) == table).drop(TABLE)


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    return _table(spark, out_dir, QUARANTINE)


def clean(spark: SparkSession, out_dir: str) -> DataFrame:
    return _table(spark, out_dir, CLEAN).drop("reason")


def streaming_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's results through the checks; return the quarantine table."""
    t = Tables(spark, base_dir)
    out = stream_dir(spark, "streaming_quarantine", base_dir)
    run_to_end(start_quarantine(spark, base_dir, t.assessments, t.roster, out))
    return quarantined(spark, out).select(*QUARANTINE_COLUMNS)


