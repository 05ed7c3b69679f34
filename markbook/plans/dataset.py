"""Loading a dataset: the results joined to decoded assessments, and the roster.

`load_dataset` reads the three tables with declared schemas (failing fast on a
missing required column), decodes each assessment code once, joins, and stores
the results partitioned by academic year so later jobs prune whole years. A
rerun overwrites the earlier output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.operators.selection import (DECODED_COLUMNS, assessment_dates, decode_assessments,
                                          join_assessments)
from markbook.plans.inputs import Tables
from markbook.session import job_dir
from markbook.sources import store
from markbook.sources.tables import lowercase_columns, read_table, require_columns, table_path

LOADED_COLUMNS = (
    "assessment_id", "local_student_id", "custom_code", "standard_description", "points",
    "points_possible", "percent_correct", "mastered", "local_assessment_id",
    "assessment_description", "administered_at", "academic_year", *DECODED_COLUMNS,
)


@dataclass(frozen=True)
class Dataset:
    """The two tables reports run on."""

    results: DataFrame
    roster: DataFrame


def load_roster(spark: SparkSession, roster: DataFrame | str, table_name: str | None = None
                ) -> DataFrame:
    """The roster from a DataFrame, a Parquet path, or a named table of a
    JDBC source; column names lower-cased, all columns passed through."""
    from markbook.sources.jdbc import JdbcSource, read_jdbc_table

    if isinstance(roster, JdbcSource):
        if not table_name:
            raise ValueError("a roster read from a warehouse needs its table name")
        df = read_jdbc_table(spark, roster, table_name)
    elif isinstance(roster, DataFrame):
        df = roster
    elif table_name:
        df = spark.table(table_name)
    else:
        df = spark.read.parquet(roster)
    df = lowercase_columns(df)
    require_columns(df, ("student_number", "schoolid"), "roster")
    return df


def joined_results(results: DataFrame, assessments: DataFrame, single_digit: bool = False
                   ) -> DataFrame:
    """Results of known assessments with their decoded code, in stored column order."""
    return join_assessments(results, decode_assessments(assessments, single_digit)).select(
        *LOADED_COLUMNS)


def load_dataset_from(spark: SparkSession, results: DataFrame | str, assessments: DataFrame | str,
                      roster: DataFrame | str, out_dir: str, single_digit: bool = False
                      ) -> Dataset:
    """Decode and join, store both tables under `out_dir`, and return them as stored."""
    res = read_table(spark, results, "assessment_results_by_standard")
    asm = read_table(spark, assessments, "assessments")
    ros = load_roster(spark, read_table(spark, roster, "roster", pass_through=True))
    store.save_dataset(joined_results(res, asm, single_digit), ros, out_dir)
    return store.read_dataset(spark, out_dir)


def load_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the folder's tables into the stored dataset and return its results."""
    t = Tables(spark, base_dir)
    ds = load_dataset_from(spark, t.results, t.assessments, t.roster,
                           job_dir(spark, "load_dataset", base_dir))
    return ds.results.select(*LOADED_COLUMNS)


def save_and_reload_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the loaded tables, replacing an earlier run's, and read them back."""
    t = Tables(spark, base_dir)
    out = job_dir(spark, "save_and_reload_dataset", base_dir)
    results = joined_results(t.results, t.assessments)
    roster = load_roster(spark, t.roster)
    store.save_dataset(results, roster, out)
    return store.read_dataset(spark, out).results.select(*LOADED_COLUMNS)


def decode_assessment_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return decode_assessments(Tables(spark, base_dir).assessments).select(
        "assessment_id", "local_assessment_id", *DECODED_COLUMNS)


def load_roster_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_roster(spark, read_table(spark, table_path(base_dir, "roster"), "roster",
                                         pass_through=True))


def parse_assessment_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return assessment_dates(Tables(spark, base_dir).assessments).select(
        "assessment_id", "administered_date", "is_dated", "in_year")


def select_active_year_from(results: DataFrame, assessments: DataFrame, roster: DataFrame,
                            year: int = 2016) -> Dataset:
    """One academic year of results (with its year) and the enrolled roster."""
    years = assessments.where(F.col("academic_year") == year).select("assessment_id",
                                                                     "academic_year")
    return Dataset(results.join(years, "assessment_id", "inner"),
                   roster.where(F.col("enroll_status") == 0))


def select_active_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active year's results; the enrolled roster is stored in the job's folder."""
    t = Tables(spark, base_dir)
    ds = select_active_year_from(t.results, t.assessments, t.roster)
    ds.roster.write.mode("overwrite").parquet(
        f"{job_dir(spark, 'select_active_year', base_dir)}/{store.ROSTER_DIR}")
    return ds.results.select("assessment_id", "local_student_id", "custom_code", "points",
                             "points_possible", "academic_year")
