"""Streaming ingest: decode and join each arriving result row, append it to the
stored results table, and send rows of unknown assessments to quarantine.

The assessment dimension is decoded once and joined to every micro-batch as a
static side, which Spark broadcasts when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.operators.selection import decode_assessments
from markbook.plans.dataset import joined_results
from markbook.plans.inputs import Tables
from markbook.sources.tables import REQUIRED, RESULTS, conform, require_columns
from markbook.streaming.common import (BATCH_SIZE, read_batches, results_stream, run_to_end,
                                       stream_dir, write_batch)

STORED = "results"
UNKNOWN = "unknown_assessment"


def ingest_batch(batch: DataFrame, batch_id: int, assessments: DataFrame, out_dir: str) -> None:
    """Validate one micro-batch, store its decoded rows, quarantine the rest."""
    require_columns(batch, REQUIRED["assessment_results_by_standard"], "results batch")
    rows = conform(batch, RESULTS)
    write_batch(joined_results(rows, assessments), f"{out_dir}/{STORED}", batch_id)
    known = decode_assessments(assessments).select("assessment_id")
    write_batch(rows.join(known, "assessment_id", "left_anti"), f"{out_dir}/{UNKNOWN}",
                batch_id)


def start_ingest(spark: SparkSession, landing_dir: str, assessments: DataFrame, out_dir: str,
                 available_now: bool = True, max_bytes_per_trigger: int = BATCH_SIZE):
    stream = results_stream(spark, landing_dir, max_bytes_per_trigger=max_bytes_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, assessments, out_dir))
              .option("checkpointLocation", f"{out_dir}/_progress"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stored_results(spark: SparkSession, out_dir: str, template: DataFrame) -> DataFrame:
    return read_batches(spark, f"{out_dir}/{STORED}", template.schema)


def streaming_results_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's results table through ingest and return the stored table."""
    t = Tables(spark, base_dir)
    out = stream_dir(spark, "streaming_results_ingest", base_dir)
    run_to_end(start_ingest(spark, base_dir, t.assessments, out))
    template = joined_results(t.results, t.assessments)
    return stored_results(spark, out, template).select(
        "assessment_id", "local_student_id", "custom_code", "standard_description", "points",
        "points_possible", "percent_correct", "mastered", "local_assessment_id",
        "academic_year", "assm_type", "assm_name")
