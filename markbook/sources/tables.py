"""Declared schemas of the warehouse tables and a reader that enforces them.

A table can be given as a DataFrame, a Parquet path or a catalog table name.
Required columns are checked against the schema before any data is read
(footer metadata only); declared columns are cast to their declared types, and
undeclared columns may pass through.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RESULTS = _schema(
    ("assessment_id", LongType()), ("local_student_id", StringType()),
    ("custom_code", StringType()), ("description", StringType()), ("points", DoubleType()),
    ("points_possible", DoubleType()), ("percent_correct", DoubleType()),
    ("mastered", BooleanType()),
)
ASSESSMENTS = _schema(
    ("assessment_id", LongType()), ("local_assessment_id", StringType()),
    ("description", StringType()), ("administered_at", StringType()),
    ("academic_year", IntegerType()),
)
ROSTER = _schema(
    ("student_number", LongType()), ("lastfirst", StringType()), ("schoolid", IntegerType()),
    ("grade_level", IntegerType()), ("home_room", StringType()), ("enroll_status", IntegerType()),
    ("gender", StringType()), ("ethnicity", StringType()),
)
SCHOOLS = _schema(("schoolid", IntegerType()), ("school_name", StringType()), ("city", StringType()))
PERSON_NAMES = _schema(("name_id", LongType()), ("kind", StringType()), ("gender", StringType()),
                       ("name", StringType()))
ALIAS_POOL = _schema(("alias_id", LongType()), ("pool", StringType()), ("alias", StringType()))

SCHEMAS: dict[str, StructType] = {
    "assessment_results_by_standard": RESULTS,
    "assessments": ASSESSMENTS,
    "roster": ROSTER,
    "schools": SCHOOLS,
    "person_names": PERSON_NAMES,
    "alias_pool": ALIAS_POOL,
}

# Columns without which a table cannot be used at all.
REQUIRED: dict[str, tuple[str, ...]] = {
    "assessment_results_by_standard": ("assessment_id", "local_student_id", "custom_code",
                                       "points", "points_possible"),
    "assessments": ("assessment_id", "local_assessment_id"),
    "roster": ("student_number", "schoolid"),
    "schools": ("schoolid", "school_name"),
    "person_names": ("kind", "gender", "name"),
    "alias_pool": ("pool", "alias"),
}


class MissingColumnsError(ValueError):
    """A table lacks columns an operator needs."""


def require_columns(df: DataFrame, columns: Iterable[str], table: str = "input") -> None:
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{table} lacks required column(s): {', '.join(missing)}")


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def conform(df: DataFrame, schema: StructType, pass_through: bool = False) -> DataFrame:
    """Cast declared columns to their declared types; absent optional columns
    become typed NULLs. Undeclared columns follow when `pass_through`."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        cols.append((F.col(src).cast(f.dataType) if src else F.lit(None).cast(f.dataType))
                    .alias(f.name))
    if pass_through:
        declared = {f.name.lower() for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c.lower() not in declared]
    return df.select(*cols)


def table_path(base_dir: str, name: str) -> str:
    """Location of a table stored as `<base_dir>/<name>.parquet`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: DataFrame | str, name: str,
               pass_through: bool = False) -> DataFrame:
    """Read one warehouse table with its declared schema.

    `source` is a DataFrame, a Parquet path, or a catalog table name.
    """
    if isinstance(source, DataFrame):
        df = source
    elif "/" in source or source.endswith(".parquet"):
        df = spark.read.parquet(source)
    else:
        df = spark.table(source)
    require_columns(df, REQUIRED.get(name, ()), name)
    return conform(df, SCHEMAS[name], pass_through) if name in SCHEMAS else df


# Tables whose rows carry the per-row work of the reports, with the columns
# that spread them evenly (no single value of the combination is common).
FACT_TABLES = {"assessment_results_by_standard": ("assessment_id", "local_student_id",
                                                  "custom_code")}


def widen(df: DataFrame, spread_by: tuple[str, ...]) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A file written as one large row group is read by one task, which would do
    all per-row work of a report alone. Large tables stored as many files or
    row groups scan wide already and pass through unchanged. Hashing a
    fine-grained key spreads rows evenly without the sort a round-robin
    repartition needs to stay repeatable.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *spread_by)
    return df


def read_base(spark: SparkSession, base_dir: str, name: str, pass_through: bool = False,
              spread: bool = True) -> DataFrame:
    """Read `<base_dir>/<name>.parquet` with its declared schema; a narrow scan
    of a fact table is spread over the cluster unless `spread` is off."""
    df = read_table(spark, table_path(base_dir, name), name, pass_through)
    if spread and name in FACT_TABLES:
        return widen(df, FACT_TABLES[name])
    return df
