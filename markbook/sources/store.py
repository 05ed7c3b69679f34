"""Stored datasets: results partitioned by academic year, roster beside them.

Writes overwrite, so rerunning a job leaves one copy. Each task writes a file for each of
its few years: dealing whole rows out by year first would move all their texts once more. Reads pin the type
of the partition column, so a NULL year comes back as NULL and the year stays an integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RESULTS_DIR = "results"
ROSTER_DIR = "roster"
YEAR = "academic_year"


# A task keeps a file open for each of so many years. Without this setting it would first
# sort its rows by year, texts and all.
OPEN_FILES = ("spark.sql.maxConcurrentOutputFileWriters", "32")


def _write_years(results: DataFrame, path: str, replace: str) -> None:
    conf, (setting, files) = results.sparkSession.conf, OPEN_FILES
    before = conf.get(setting)
    conf.set(setting, files)
    try:
        _write(results, path, replace)
    finally:
        conf.set(setting, before)


def _write(results: DataFrame, path: str, replace: str) -> None:
    (results.write.mode("overwrite").option("partitionOverwriteMode", replace)
     .partitionBy(YEAR).parquet(f"{path}/{RESULTS_DIR}"))


def save_dataset(results: DataFrame, roster: DataFrame, path: str) -> None:
    _write_years(results, path, "static")
    roster.write.mode("overwrite").parquet(f"{path}/{ROSTER_DIR}")


def replace_years(results: DataFrame, path: str) -> None:
    """Replace the stored years that occur in `results`; other years stay untouched."""
    _write_years(results, path, "dynamic")


def read_results(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{path}/{RESULTS_DIR}")


def read_dataset(spark: SparkSession, path: str):
    from markbook.plans.dataset import Dataset

    results = spark.read.parquet(f"{path}/{RESULTS_DIR}")
    # Partition discovery infers the year's type from folder names; pin it.
    results = results.withColumn(YEAR, results[YEAR].cast("int"))
    return Dataset(results, spark.read.parquet(f"{path}/{ROSTER_DIR}"))
