"""Shared pieces of the streaming jobs.

Results arrive as Parquet files in a landing folder. Each micro-batch is
written to its own `batch=<id>` folder with overwrite, and Spark's checkpoint
records which files each batch read. A batch takes files up to a total size, not a
number of them: each batch joins whole dimension tables, so a backlog of many small
files must not become as many batches. A batch replayed after a crash therefore
rewrites the same folder from the same files: nothing is lost or doubled, and
a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from markbook.session import job_dir
from markbook.sources.tables import RESULTS

BATCH = "batch"
# Files one micro-batch takes at most, unless a single file is larger.
BATCH_SIZE = 16 * 1024**3


def results_stream(spark: SparkSession, landing_dir: str,
                   file_glob: str = "assessment_results_by_standard*.parquet",
                   max_bytes_per_trigger: int = BATCH_SIZE) -> DataFrame:
    """Result tables of a landing folder as a stream, with the declared schema.

    A table is a file or a folder of part files. Fails when there is none.
    """
    source = f"{landing_dir.rstrip('/')}/{file_glob}"
    spark.read.schema(RESULTS).parquet(source)  # raises where no path matches
    return (spark.readStream.schema(RESULTS)
            .option("maxBytesPerTrigger", str(max_bytes_per_trigger))
            .parquet(source))


def write_batch(df: DataFrame, root: str, batch_id: int, split_by: Sequence[str] = ()) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").partitionBy(*split_by).parquet(f"{root}/{BATCH}={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All committed micro-batches of a table, without the batch column."""
    full = StructType(schema.fields + [StructField(BATCH, LongType(), True)])
    try:
        df = spark.read.schema(full).parquet(root)
    except Exception as exc:  # nothing committed yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    return df.drop(BATCH)


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """A folder per job and source, so two landing folders never share state."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return job_dir(spark, f"{job}/{digest}")


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
